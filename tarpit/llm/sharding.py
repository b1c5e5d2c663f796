"""Sharding by a hierarchical weighted hash tree.

A row descends from the region to the rack to the shard. At each level every
child draws ``-ln(u) / weight`` with ``u`` hashed from the row's key and the
child's name, and the smallest draw wins: a child gets rows in proportion to
its weight, and its draw does not depend on its siblings. When a weight
changes, only rows that enter or leave that child's subtree move.

Everything is built from SQL expressions over the key, so assigning shards
needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.llm.columns import number_within


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(count: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """``count`` shards of equal weight, filled rack by rack and region by region."""
    per_region = per_rack * racks_per_region
    return [Shard(f"region{i // per_region}", f"rack{i // per_rack}", i) for i in range(count)]


def _draw(key: Column, path: str, weight: float) -> Column:
    hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11)
    unit = (hashed + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(unit) / F.lit(weight)


def _pick(key: Column, children: dict[str, float], value: dict[str, object]) -> Column:
    """The value of the child with the smallest draw."""
    draws = [F.struct(_draw(key, path, w).alias("draw"), F.lit(value[path]).alias("child")) for path, w in children.items()]
    return F.array_min(F.array(*draws))["child"]


def shard_of(df: DataFrame, tree: list[Shard], key: str, name: str) -> DataFrame:
    """Add the shard number that the tree gives to each row's key.

    Shards of weight 0 get no rows. Rows with a null key draw like any other
    value and share one shard; equal keys always share one.
    """
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    leaves: dict[str, dict[str, float]] = {}
    numbers: dict[str, int] = {}
    for s in live:
        rack, leaf = f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.number}"
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
        racks.setdefault(s.region, {})[rack] = racks.get(s.region, {}).get(rack, 0.0) + s.weight
        leaves.setdefault(rack, {})[leaf] = s.weight
        numbers[leaf] = s.number

    def branch(at: str, options: dict[str, Column]) -> Column:
        out = F.lit(None)
        for path, chosen in options.items():
            out = F.when(F.col(at) == path, chosen).otherwise(out)
        return out

    k = F.col(key)
    return (
        df.withColumn("__region", _pick(k, regions, {r: r for r in regions}))
        .withColumn("__rack", branch("__region", {r: _pick(k, c, {p: p for p in c}) for r, c in racks.items()}))
        .withColumn(name, branch("__rack", {r: _pick(k, c, numbers) for r, c in leaves.items()}).cast("int"))
        .drop("__region", "__rack")
    )


def shard_manifest(docs: DataFrame, count: int = 16) -> DataFrame:
    """Where each document goes: shard, place in the shard, and its shard once one more is added.

    The added shard opens a region of its own, so rows move only into it.
    Size is the UTF-8 length of the text plus 1; a null text counts as
    empty. Rows repeated in the input get a place each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tree = even_tree(count)
    grown = [*tree, Shard("added", "added", count)]
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = shard_of(shard_of(rows, tree, "doc_id", "shard"), grown, "doc_id", "grown_shard")
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
