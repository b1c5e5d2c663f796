"""Trends, coverage and distribution analytics over the archive and the raw log.

Exact statistics use partial + final aggregation. The approximate ones use
mergeable sketches, so their cost stays flat as ranges grow: HyperLogLog++
(``approx_count_distinct``) for distinct sources, Greenwald-Khanna
(``percentile_approx``) for quantiles, and per-partition Misra-Gries
summaries merged by a small aggregate for frequent commands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.functions.times import iso_week_monday, parse_iso, utc_date
from tarpit.operators.ordering import number_within_groups


def technique_weekly_trend(archive: DataFrame) -> DataFrame:
    """Per ISO week (Monday, UTC) and technique: events, sessions and prefixes."""
    rows = archive.filter(F.col("attack_id").isNotNull())
    return rows.groupBy(iso_week_monday(utc_date(F.col("ts"))).alias("week"), "attack_id").agg(
        F.max("attack_tactic").alias("attack_tactic"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session").alias("sessions"),
        F.countDistinct("src_ip").alias("prefixes"),
    )


def command_transitions(archive: DataFrame) -> DataFrame:
    """Counts of (previous command, next command) pairs within sessions.

    Commands are numbered within their session by (ts, id) without sending
    a whole session to one task; each row then joins its successor on
    (session, position).
    """
    cmds = archive.filter(
        F.col("session").isNotNull() & (F.col("eventid") == ev.COMMAND) & F.col("input").isNotNull()
    ).select("session", "ts", "id", "input")
    numbered = number_within_groups(cmds, "session", ["ts", "id"], "seq")
    prev = numbered.select("session", F.col("seq").alias("__p"), F.col("input").alias("prev"))
    nxt = numbered.select("session", (F.col("seq") - 1).alias("__p"), F.col("input").alias("next"))
    pairs = prev.join(nxt, ["session", "__p"])
    return pairs.groupBy("prev", "next").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("session").alias("sessions")
    )


def sensor_daily_coverage(archive: DataFrame) -> DataFrame:
    """Every (sensor, day) of the archive's day range, zeros on silent days."""
    day = utc_date(F.col("ts"))
    daily = archive.groupBy("sensor", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session").alias("sessions"),
        F.countDistinct("src_ip").alias("prefixes"),
    )
    bounds = archive.agg(F.min(day).alias("d0"), F.max(day).alias("d1"))
    sensors = archive.select("sensor").distinct()
    # One row of bounds per sensor; the day grid is generated per sensor row.
    grid = sensors.crossJoin(bounds).select(
        "sensor", F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    out = grid.join(daily, ["sensor", "day"], "left")
    return out.select(
        "sensor",
        "day",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("prefixes", F.lit(0)).cast("long").alias("prefixes"),
        (F.coalesce("events", F.lit(0)) == 0).alias("silent"),
    )


def ioc_severity_daily(archive: DataFrame) -> DataFrame:
    """Per UTC day and severity: IoC occurrences, events and sessions."""
    entries = archive.filter(F.col("iocs").isNotNull()).select(
        utc_date(F.col("ts")).alias("day"), "id", "session", F.explode("iocs").alias("ioc")
    )
    return entries.groupBy("day", F.col("ioc.severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("id").alias("events"),
        F.countDistinct("session").alias("sessions"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per (sensor, days between the event and its landing day)."""
    ts = parse_iso(F.col("timestamp"))
    landing = F.try_to_date(F.try_element_at(F.split(F.col("source_file"), "/"), F.lit(3)))
    rows = raw.select("sensor", ts.alias("ts"), landing.alias("landing")).filter(F.col("ts").isNotNull())
    lag = F.datediff(F.col("landing"), utc_date(F.col("ts")))
    return rows.groupBy("sensor", lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def country_dwell_time(archive: DataFrame) -> DataFrame:
    """Per country: closed sessions, exact median and 90th percentile of durations."""
    rows = archive.filter((F.col("eventid") == ev.CLOSED) & F.col("duration").isNotNull()).withColumn(
        "country", F.coalesce(F.nullif(F.col("geo_country"), F.lit("")), F.lit("??"))
    )
    # Ranks are picked from running counts of distinct durations, so no task holds a country's sessions.
    totals = rows.groupBy("country").agg(F.countDistinct("session").alias("sessions"), F.count(F.lit(1)).alias("closed"))
    upto = Window.partitionBy("country").orderBy("duration").rowsBetween(Window.unboundedPreceding, 0)
    steps = rows.groupBy("country", "duration").count().withColumn("upto", F.sum("count").over(upto))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("duration")))

    n = F.col("closed")
    return steps.join(totals, "country").groupBy("country", "sessions", "closed").agg(
        ((at(F.floor((n + 1) / 2)) + at(F.ceil((n + 1) / 2))) / 2).alias("median"), at(F.ceil(n * 9 / 10)).alias("p90")
    )


def approx_daily_sources(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw source addresses per UTC day (HyperLogLog++)."""
    ts = parse_iso(F.col("timestamp"))
    rows = raw.filter(F.col("src_ip").isNotNull() & (F.col("src_ip") != "")).select(
        ts.alias("ts"), "src_ip"
    ).filter(F.col("ts").isNotNull())
    return rows.groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("approx_sources")
    )


def approx_duration_quantiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate q50, q90, q99 of closed-session duration per sensor."""
    rows = archive.filter((F.col("eventid") == ev.CLOSED) & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("sensor").agg(q.alias("q")).select(
        "sensor", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def approx_top_commands(archive: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent commands; which of the commands tied at the end get in is arbitrary.

    Commands are counted by a 64-bit hash, so their texts are not shuffled;
    the texts of the n hashes are looked up afterwards.
    """
    cmds = archive.filter((F.col("eventid") == ev.COMMAND) & F.col("input").isNotNull()).select(
        F.col("input").alias("cmd"), F.xxhash64("input").alias("hash")
    )
    top = cmds.groupBy("hash").count().orderBy(F.col("count").desc(), "hash").limit(n)
    return (
        cmds.join(F.broadcast(top), "hash").groupBy("hash").agg(F.min("cmd").alias("cmd"), F.first("count").alias("count"))
        .select("cmd", F.col("count").cast("double").alias("est_count")).orderBy(F.col("est_count").desc(), "cmd")
    )


# DuckDB statement of late_arrivals over the raw log table, for tests.
LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT sensor, source_file,
    CASE WHEN regexp_full_match(timestamp,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp
                        ELSE timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM honeypot_events
)
SELECT sensor,
       CAST(date_diff('day', CAST(timezone('UTC', ts) AS DATE),
                      TRY_CAST(split_part(source_file, '/', 3) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM t WHERE ts IS NOT NULL
GROUP BY ALL
"""
