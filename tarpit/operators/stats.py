"""Dashboard statistics over the archive.

Every panel is one aggregate: Spark plans a partial aggregate before the
shuffle and a final one after, so a hot source or session never funnels
its rows into one task. Top-k panels end in ``orderBy(...).limit(n)``,
which Spark runs as a per-partition top-k (TakeOrderedAndProject), never
a global sort. Ties are broken by the group key ascending so results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit import DEFAULT_AS_OF
from tarpit.functions import eventtypes as ev
from tarpit.functions.rules import BOT_CLASSES, client_class
from tarpit.functions.times import minus_days, ts_literal, utc_date


def trailing_window(events: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7, strict: bool = False) -> DataFrame:
    """Rows with ts >= as_of - days (strict: >); days = 0 keeps everything.

    There is no upper bound. The matching event_date bound lets Spark prune
    archive partitions.
    """
    if not days:
        return events
    cutoff = minus_days(ts_literal(as_of), days)
    cond = F.col("ts") > cutoff if strict else F.col("ts") >= cutoff
    if "event_date" in events.columns:
        cond = cond & (F.col("event_date") >= utc_date(cutoff))
    return events.filter(cond)


def _is(eventid: str) -> Column:
    return F.col("eventid") == eventid


def headline_counters(events: DataFrame) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("src_ip").alias("unique_ips"),
        F.count_if(_is(ev.CONNECT)).alias("sessions"),
        F.count_if(_is(ev.LOGIN_OK)).alias("logins_ok"),
        F.count_if(_is(ev.LOGIN_FAIL)).alias("logins_fail"),
        F.count_if(_is(ev.COMMAND)).alias("commands"),
        F.count_if(_is(ev.UPLOAD)).alias("uploads"),
    ]


def overall_stats(events: DataFrame) -> DataFrame:
    """One row of headline counters and the time bounds of the archive."""
    return events.agg(*headline_counters(events), F.min("ts").alias("oldest"), F.max("ts").alias("newest"))


def window_summary(window: DataFrame) -> DataFrame:
    return window.agg(F.countDistinct("session").alias("sessions"), F.count(F.lit(1)).alias("events"))


def daily_volume(window: DataFrame, n: int = 90) -> DataFrame:
    """Per UTC day: distinct sessions and events; the n oldest days."""
    return (
        window.groupBy(utc_date(F.col("ts")).alias("day"))
        .agg(F.countDistinct("session").alias("sessions"), F.count(F.lit(1)).alias("events"))
        .orderBy("day")
        .limit(n)
    )


def top_sources(window: DataFrame, n: int = 10) -> DataFrame:
    """Masked prefixes ranked by distinct sessions of their connect events."""
    return (
        window.filter(_is(ev.CONNECT))
        .groupBy(F.col("src_ip").alias("ip"))
        .agg(
            F.coalesce(F.max("geo_country"), F.lit("??")).alias("country"),
            F.countDistinct("session").alias("sessions"),
        )
        .orderBy(F.col("sessions").desc(), F.col("ip").asc_nulls_first())
        .limit(n)
    )


def top_commands(window: DataFrame, n: int = 10) -> DataFrame:
    """Exact command texts ranked by how often they ran."""
    return (
        window.filter(_is(ev.COMMAND) & F.col("input").isNotNull())
        .groupBy(F.col("input").alias("cmd"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("cmd").asc())
        .limit(n)
    )


def top_credentials(window: DataFrame, n: int = 12) -> DataFrame:
    """(username, masked password) pairs of successful logins, ranked."""
    return (
        window.filter(_is(ev.LOGIN_OK) & F.col("username").isNotNull())
        .groupBy("username", "password_hash")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("username").asc_nulls_first(), F.col("password_hash").asc_nulls_first())
        .limit(n)
        .select(
            F.col("username").alias("user"),
            F.coalesce(F.col("password_hash"), F.lit("")).alias("pass"),
            "count",
        )
    )


def client_versions(window: DataFrame, n: int = 50) -> DataFrame:
    """Banners ranked by the distinct sessions that announced them."""
    return (
        window.filter(_is(ev.VERSION) & F.col("version").isNotNull())
        .groupBy("version")
        .agg(F.countDistinct("session").alias("sessions"))
        .orderBy(F.col("sessions").desc(), F.col("version").asc())
        .limit(n)
    )


def bot_vs_human(versions: DataFrame) -> DataFrame:
    """Bot and human session totals over client_versions rows, with per-family counts."""
    classed = versions.withColumn("class", client_class(F.col("version")))

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("sessions")).otherwise(F.lit(0))), F.lit(0)).cast("long")

    signals = []
    for c in BOT_CLASSES:
        signals += [F.lit(c), total(F.col("class") == c)]
    return classed.agg(
        total(F.col("class") != "human").alias("bot"),
        total(F.col("class") == "human").alias("human"),
        F.map_filter(F.create_map(*signals), lambda k, v: v > 0).alias("bot_signals"),
    )


def _panel(df: DataFrame, order: list[Column], fields: list[str], name: str) -> DataFrame:
    """Collect a small ranked panel (at most n rows) into one ordered array."""
    ranked = df.withColumn("__rank", F.row_number().over(Window.orderBy(*order)))
    packed = F.struct(F.col("__rank"), *[F.col(f) for f in fields])
    arr = F.array_sort(F.collect_list(packed))
    return ranked.agg(F.transform(arr, lambda s: F.struct(*[s[f].alias(f) for f in fields])).alias(name))


def dashboard_snapshot(events: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The dashboard record: every panel over one shared trailing window."""
    window = trailing_window(events, as_of, days)
    summary = window_summary(window)
    volume = _panel(daily_volume(window), [F.col("day")], ["day", "sessions", "events"], "volume")
    ips = _panel(
        top_sources(window), [F.col("sessions").desc(), F.col("ip")], ["ip", "country", "sessions"], "top_ips"
    )
    cmds = _panel(top_commands(window), [F.col("count").desc(), F.col("cmd")], ["cmd", "count"], "top_commands")
    creds = _panel(
        top_credentials(window),
        [F.col("count").desc(), F.col("user").asc_nulls_first(), F.col("pass")],
        ["user", "pass", "count"],
        "top_credentials",
    )
    split = bot_vs_human(client_versions(window))
    head = summary.select(
        ts_literal(as_of).alias("updated_at"),
        F.lit("all" if not days else str(days)).alias("window_days"),
        "sessions",
        "events",
    )
    out = head.crossJoin(volume).crossJoin(ips).crossJoin(cmds).crossJoin(creds).crossJoin(split)
    return out.select(
        "updated_at", "window_days", "sessions", "events", "volume", "top_ips", "top_commands",
        "top_credentials", "bot", "human", "bot_signals",
    )


def stats_with_fallback(archive: DataFrame, buffer: DataFrame, min_rows: int = 100) -> DataFrame:
    """Archive counters when it holds at least min_rows, else buffer counters.

    Both candidates are one-row aggregates; the choice is a CASE on the
    archive's row count, so nothing is collected to the driver.
    """
    a = overall_stats(archive).select(F.lit("d1").alias("source"), "*")
    b = buffer.agg(
        *headline_counters(buffer),
        F.min_by("ts", "pos").alias("oldest"),
        F.max_by("ts", "pos").alias("newest"),
    ).select(F.lit("kv").alias("source"), "*")
    use_archive = a.select(F.col("total_events").alias("__archive_rows"))
    a_ok = a.crossJoin(use_archive).filter(F.col("__archive_rows") >= min_rows).drop("__archive_rows")
    b_ok = (
        b.crossJoin(use_archive)
        .filter((F.col("__archive_rows") < min_rows) & (F.col("total_events") > 0))
        .drop("__archive_rows")
    )
    return a_ok.unionByName(b_ok)


def top_talkers_by_asn(window: DataFrame) -> DataFrame:
    """Networks and their cloud label ranked by sessions; equal sessions share a rank.

    Unknown networks form a group of their own. Ranks are given to distinct
    session counts, of which there are few, and not to networks.
    """
    asn = F.nullif(F.col("geo_asn"), F.lit(""))
    per = window.groupBy(asn.alias("asn"), F.col("geo_cloud").alias("cloud")).agg(
        F.countDistinct("session").alias("sessions"), F.count(F.lit(1)).alias("events")
    )
    above = Window.orderBy(F.desc("sessions")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per.groupBy("sessions").agg(F.count(F.lit(1)).alias("__n")).select(
        "sessions", (F.coalesce(F.sum("__n").over(above), F.lit(0)) + 1).cast("long").alias("rank")
    )
    return per.join(ranks, "sessions").select("asn", "cloud", "sessions", "events", "rank")


def strict_password_hint() -> Column:
    """The stored hint, but '***' for passwords of up to three characters, which it would spell out."""
    return F.when(F.col("password_len").between(1, 3), F.lit("***")).otherwise(F.col("password_hash"))


def login_release(archive: DataFrame) -> DataFrame:
    """Login events with a mask that spells out no password."""
    return archive.filter(F.col("eventid").isin(*ev.LOGINS)).select(
        "id", "ts", "session", "src_ip", "username", strict_password_hint().alias("password_hash"), "password_len"
    )
