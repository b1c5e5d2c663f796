"""SimHash near-duplicates by covering locality-sensitive hashing.

Each of the 64 fingerprint bits is given one of the 15 nonzero vectors of four
bits. Table ``v`` compares the bits whose vector has an odd product with
``v``. Three differing bits span at most three dimensions, so some nonzero
``v`` is orthogonal to all of them and its table ignores every difference:
each pair within three bits meets in a table, without exception.

Equal fingerprints are collapsed first. Buckets are sorted runs that a task
reads as a stream. Of the links in a bucket only a spanning forest is
returned, never all pairs; buckets that hold too many fingerprints are split
again by another family of masks with the same guarantee.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RADIUS = 3
SHINGLE = 3
SEED = 42
# Fingerprints one bucket may hold before it is split again.
BUCKET_ROWS = 20_000
_CHUNK = 65_536


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over word shingles; 0 without words. The result is signed."""
    words = (text or b"").lower().split()
    parts = [b" ".join(words)] if len(words) < shingle else list(map(b" ".join, zip(*(words[i:] for i in range(shingle)))))
    if not words:
        return 0
    ones = np.zeros(64, np.int64)
    for i in range(0, len(parts), _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts[i : i + _CHUNK]), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_hash and fingerprint (signed long) of every row."""

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["fingerprint"] = [fingerprint(t, shingle) for t in frame["text"]]
            yield frame[["doc_id", "text_hash", "fingerprint"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(hashed, f"doc_id {kind}, text_hash bigint, fingerprint bigint")


def covering_masks(depth: int = 0) -> list[int]:
    """15 signed masks; a pair within three bits agrees on all bits of at least one."""
    vectors = [1 + i % 15 for i in range(64)]
    random.Random(depth).shuffle(vectors)
    masks = [sum(1 << bit for bit, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 16)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _dealt(rows: DataFrame, depth: int) -> DataFrame:
    """Each row once per mask, in the bucket of the bits that the mask keeps."""
    keys = [F.xxhash64("bucket", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(depth))]
    return rows.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint", "id")


def forest(prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Positions of links within the radius that span every group of linked fingerprints."""
    group, links = np.arange(len(prints)), []
    for step in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[step:] ^ prints[:-step]) <= radius)
        for i in near[group[near] != group[near + step]]:
            if group[i] != group[i + step]:
                group[group == group[i + step]] = group[i]
                links.append((i, i + step))
        if (group == group[0]).all():
            break
    return links


def _bucket_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of each bucket; rows come sorted by bucket, and a bucket may cross frames."""
    held = None
    for frame in _with_end(frames):
        last = frame is None
        rows = held if last else frame if held is None else pd.concat([held, frame], ignore_index=True)
        if rows is None or rows.empty:
            continue
        bucket = rows["bucket"].to_numpy()
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        ends = np.r_[starts[1:], len(bucket)]
        if not last:
            held, starts, ends = rows.iloc[starts[-1] :], starts[:-1], ends[:-1]
        prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        found = [(ids[s + i], ids[s + j]) for s, e in zip(starts, ends) if e - s > 1 for i, j in forest(prints[s:e])]
        yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from frames
    yield None


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within three bits; input: fingerprint, id."""
    rows = _dealt(prints.withColumn("bucket", F.lit(0).cast("long")), 0)
    ready = []
    for depth in range(1, 5):
        large = rows.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS).select("bucket").checkpoint()
        if large.isEmpty():
            break
        ready.append(rows.join(large, "bucket", "left_anti"))
        rows = _dealt(rows.join(large, "bucket", "left_semi"), depth)
    rows = reduce(DataFrame.unionByName, [*ready, rows])
    return rows.repartition("bucket").sortWithinPartitions("bucket", "fingerprint").mapInPandas(_bucket_links, "a bigint, b bigint")


def connected(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id, where root is the smallest id it is connected to.

    Alternates two steps until nothing changes: link every larger neighbour
    of a node to the smallest one, then every smaller neighbour. Links only
    ever become fewer or point lower, so no node gathers its neighbours.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()


def _with_component(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_hash, fingerprint and component_id of every row."""
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")).checkpoint()
    roots = connected(near_links(distinct.where("id is not null")))
    named = distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every row.

    component_id is the smallest doc_id reachable over links of at most three
    bits. Texts without words (null, empty) share fingerprint zero. A row
    without a doc_id is in a component but never names one.
    """
    return _with_component(docs, shingle).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group, all columns kept: the one whose doc_id names the group.

    Of rows repeated under that doc_id one of each fingerprint stays, so texts
    that merely share a doc_id are not lost. Where no row of a fingerprint has
    a doc_id, one of them stays as well.
    """
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id")
    kept = (
        _with_component(docs, shingle).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy(name, "fingerprint").agg(F.min("text_hash").alias("__hash"))
    )
    row = ["__id", "__hash"]
    marked = docs.select("*", name, F.xxhash64("text").alias("__hash"))
    return marked.join(kept, row, "left_semi").dropDuplicates(row).select(*docs.columns)
