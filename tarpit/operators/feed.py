"""The live feed over the rolling buffer.

The buffer is bounded (10,000 rows by default), so windows over the whole
buffer are single-task by design and cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.functions.times import parse_iso, utc_clock

FEED_DEFAULT = 100
FEED_MAX = 500

# Display class and label per event type.
FEED_CLASSES = [
    (ev.LOGIN_OK, "success"),
    (ev.LOGIN_FAIL, "fail"),
    (ev.COMMAND, "cmd"),
    (ev.COMMAND_FAIL, "cmd"),
]
FEED_LABELS = [
    (ev.CONNECT, "CONNECT"),
    (ev.CLOSED, "CLOSED"),
    (ev.VERSION, "CLIENT"),
    (ev.LOGIN_OK, "AUTH OK"),
    (ev.LOGIN_FAIL, "AUTH FAIL"),
    (ev.COMMAND, "COMMAND"),
    (ev.UPLOAD, "UPLOAD"),
    (ev.DOWNLOAD, "DOWNLOAD"),
    (ev.TUNNEL, "TUNNEL"),
]
DETAIL_COMMAND_CHARS = 50


def feed_limit(limit: int | None) -> int:
    if limit is None:
        return FEED_DEFAULT
    limit = int(limit)
    if limit < 1:
        raise ValueError("limit must be at least 1")
    return min(limit, FEED_MAX)


def live_feed(buffer: DataFrame, since: str | None = None, limit: int | None = FEED_DEFAULT) -> DataFrame:
    """The last min(limit, 500) buffer entries after ``since``, in arrival order.

    total, oldest and newest describe the whole filtered set; oldest and
    newest are by position, not by time.
    """
    n = feed_limit(limit)
    rows = buffer
    if since:
        rows = rows.filter(F.col("ts") > parse_iso(F.lit(since)))
    numbered = rows.withColumn("__fpos", F.row_number().over(Window.orderBy("pos")).cast("long"))
    whole = Window.partitionBy()
    described = (
        numbered.withColumn("total", F.count(F.lit(1)).over(whole))
        .withColumn("oldest", F.min_by("ts", "__fpos").over(whole))
        .withColumn("newest", F.max_by("ts", "__fpos").over(whole))
    )
    out = described.filter(F.col("__fpos") > F.col("total") - n)
    return out.select(
        F.col("__fpos").alias("pos"), "id", "ts", "eventid", "src_ip", "total", "oldest", "newest"
    ).orderBy("pos")


def _lookup(pairs, default):
    expr = None
    for k, v in pairs:
        c = F.col("eventid") == k
        expr = F.when(c, F.lit(v)) if expr is None else expr.when(c, F.lit(v))
    return expr.otherwise(default)


def feed_rows(buffer: DataFrame, n: int = 8) -> DataFrame:
    """The n newest buffer entries as display rows, newest first."""
    last = buffer.orderBy(F.col("pos").desc()).limit(n)
    label_default = F.upper(F.substring_index(F.coalesce(F.col("eventid"), F.lit("")), ".", -1))
    q = F.lit("?")
    detail = (
        F.when(
            F.col("eventid").isin(*ev.LOGINS),
            F.concat(F.coalesce("username", q), F.lit(" / "), F.coalesce("password_hash", q)),
        )
        .when(F.col("eventid") == ev.COMMAND, F.substring(F.coalesce("input", F.lit("")), 1, DETAIL_COMMAND_CHARS))
        .when(F.col("eventid") == ev.UPLOAD, F.coalesce("filename", F.lit("")))
        .when(F.col("eventid") == ev.VERSION, F.coalesce("version", F.lit("")))
        .otherwise(F.lit(""))
    )
    out = last.select(
        F.row_number().over(Window.orderBy(F.col("pos").desc())).cast("int").alias("pos"),
        "id",
        F.coalesce(utc_clock(F.col("ts")), F.lit("")).alias("time"),
        _lookup(FEED_CLASSES, F.lit("")).alias("class"),
        _lookup(FEED_LABELS, label_default).alias("label"),
        detail.alias("detail"),
    )
    return out.orderBy("pos")


def feed_by_session(buffer: DataFrame) -> DataFrame:
    """Buffer entries grouped by session: one entry per attacker session."""
    rows = buffer.filter(F.col("session").isNotNull())
    grouped = rows.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("pos").alias("last_pos"),
        F.max_by("src_ip", "pos").alias("src_ip"),
        F.array_sort(F.collect_list(F.struct("pos", "ts", "eventid"))).alias("events"),
    )
    return grouped.select(
        "session",
        "n",
        F.col("last_pos").cast("long").alias("last_pos"),
        "src_ip",
        F.col("events").cast("array<struct<pos:bigint,ts:timestamp,eventid:string>>").alias("events"),
    )
