"""What an address was known as when an event happened: an as-of join.

A provider's held entries become validity intervals. An entry counts from the
moment it was fetched until it expires, and only then can another one replace
it, so the intervals of an address never overlap. The intervals of all
providers are cut at each other's ends into one timeline per address.

Events find their interval by address and time slot: a timeline row stands in
every slot that it touches, so an event meets the few rows of its slot, however
long the history of its address is. Slots also spread a busy address over tasks,
and adaptive execution can split what still stands out, since no later step
needs the rows grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarpit.functions.times import MICROS_PER_DAY
from tarpit.operators.enrich import GEO_FIELDS, GEO_TTL_DAYS, REPUTATION_TTL_DAYS, is_usable
from tarpit.operators.normalize import RAW_IP

SLOT_DAYS = 7


def held_intervals(entries: DataFrame, ttl_days: int) -> DataFrame:
    """Every entry that an address ever held, with valid_from and valid_to (exclusive).

    An entry replaces the held one only once that is at least ``ttl_days`` old.
    The held entries of an address lie that far apart, so a year has few of them.
    """
    values = [c for c in entries.columns if c not in ("src_ip", "fetched_at")]
    ttl = int(ttl_days) * MICROS_PER_DAY
    walked = entries.groupBy("src_ip").agg(F.array_sort(F.collect_list(F.struct("fetched_at", *values))).alias("es"))
    held = F.aggregate(
        F.slice("es", 2, F.greatest(F.size("es") - 1, F.lit(0))),
        F.slice("es", 1, 1),
        lambda kept, e: F.when(
            F.unix_micros(e["fetched_at"]) - F.unix_micros(F.element_at(kept, -1)["fetched_at"]) >= ttl, F.concat(kept, F.array(e))
        ).otherwise(kept),
    )
    return walked.select("src_ip", F.explode(held).alias("e")).select(
        "src_ip", F.col("e.fetched_at").alias("valid_from"),
        F.timestamp_micros(F.unix_micros("e.fetched_at") + ttl).alias("valid_to"),
        *[F.col(f"e.{c}").alias(c) for c in values],
    )


def address_timeline(primary: DataFrame, fallback: DataFrame, reputation: DataFrame) -> DataFrame:
    """Per address and interval, the location and reputation in force: no two rows of an address overlap.

    ``primary`` and ``fallback`` are location records, ``reputation`` reputation
    records, each one row per response. A usable primary entry wins over the
    fallback while both are valid. Gaps without any entry have no row.
    """
    geo = ["src_ip", "fetched_at", *GEO_FIELDS]

    def entries(records: DataFrame, ttl_days: int, rank: int) -> DataFrame:
        held = held_intervals(records, ttl_days)
        place = F.struct(*[F.col(c) if c in records.columns else F.lit(None).cast("string").alias(c) for c in GEO_FIELDS])
        score = F.col("score") if "score" in records.columns else F.lit(None).cast("int")
        return held.select("src_ip", F.struct(F.lit(rank).alias("rank"), "valid_from", "valid_to", place.alias("geo"), score.alias("score")).alias("e"))

    usable = entries(primary.select(*geo), GEO_TTL_DAYS, 0).filter(is_usable(F.col("e.geo")))
    every = usable.unionByName(entries(fallback.select(*geo), GEO_TTL_DAYS, 1)).unionByName(
        entries(reputation.select("src_ip", "fetched_at", "score"), REPUTATION_TTL_DAYS, 2)
    )
    lists = every.groupBy("src_ip").agg(F.array_sort(F.collect_list("e")).alias("es"))
    cuts = F.array_sort(F.array_distinct(F.concat(F.col("es.valid_from"), F.col("es.valid_to"))))

    def in_force(at: Column, kind: Column) -> Column:
        # Sorted by rank: the first location that covers the moment is the primary one if there is any.
        return F.get(F.filter("es", lambda e: ((e["rank"] == 2) == kind) & (e["valid_from"] <= at) & (at < e["valid_to"])), F.lit(0))

    parts = lists.select("src_ip", "es", F.posexplode(cuts).alias("n", "valid_from"), cuts.alias("cuts")).select(
        "src_ip", "valid_from", F.get("cuts", F.col("n") + 1).alias("valid_to"),
        in_force(F.col("valid_from"), F.lit(False)).alias("g"), in_force(F.col("valid_from"), F.lit(True)).alias("r"),
    )
    return parts.filter("g is not null or r is not null").select(
        "src_ip", "valid_from", "valid_to", *[F.col(f"g.geo.{c}").alias(f"geo_{c}") for c in GEO_FIELDS],
        F.col("g.valid_from").alias("geo_fetched_at"), F.col("r.score").alias("abuse_score"), F.col("r.valid_from").alias("rep_fetched_at"),
    )


def join_as_of(events: DataFrame, timeline: DataFrame, ip_col: str = RAW_IP, slot_days: int = SLOT_DAYS) -> DataFrame:
    """Each event with the timeline row of its address at its own ``ts``; nulls where there is none.

    No event is lost or doubled. ``timeline`` has src_ip, valid_from, valid_to
    (exclusive) and any further columns, and no two rows of an address overlap.
    """
    width = slot_days * MICROS_PER_DAY

    def slot(micros: Column) -> Column:
        return F.floor(micros / F.lit(width))

    slots = F.sequence(slot(F.unix_micros("valid_from")), slot(F.unix_micros("valid_to") - 1))
    values = [c for c in timeline.columns if c not in ("src_ip", "valid_from", "valid_to")]
    spread = timeline.select(
        F.col("src_ip").alias("__ip"), F.explode(slots).alias("__slot"), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"), *values
    )
    match = (
        (F.col(ip_col) == F.col("__ip")) & (slot(F.unix_micros("ts")) == F.col("__slot"))
        & (F.col("ts") >= F.col("__from")) & (F.col("ts") < F.col("__to"))
    )
    return events.join(spread, match, "left").drop("__ip", "__slot", "__from", "__to")
