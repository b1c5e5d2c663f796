"""Alerts on sessions that show a critical indicator once they are logged in.

The result must not depend on the order in which log files land, so nothing is
decided for good. Two tables hold the state:

- ``seen``: which copy of each event id counts, the first in log order. It is
  partitioned by day; an id fixes its day, so a batch reads its own days only.
- ``facts``: what counting events say about their session (its source, a login,
  a critical indicator), as signed counts. If an earlier copy of an event lands
  late, the facts of the later copy are taken back with a count of -1. Rows are
  partitioned by a hash of the session.

Each batch rebuilds the alerts of the sessions it touches and adds them under its
own number. A repeated batch reads earlier batches only and replaces its own
rows, so a restart loses and doubles nothing. No row is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.operators.classify import PROFILES, match_iocs
from tarpit.operators.normalize import first_arrival_by_day, normalize_events
from tarpit.sources.compaction import read_live
from tarpit.streaming.ingest import ARRIVAL, compact_key_tables, table_exists

BUCKETS = 64
_EVENT = "source_file STRING, byte_offset BIGINT, ts TIMESTAMP, session STRING, src_ip STRING, login BOOLEAN, labels ARRAY<STRING>"
# Tables of the state, by name: their columns and the one that merged files are kept by.
TABLES = {
    "seen": (f"id STRING, {_EVENT}, event_date DATE, batch_id BIGINT", "event_date"),
    "facts": ("session STRING, kind STRING, ts TIMESTAMP, text STRING, n BIGINT, bucket INT, batch_id BIGINT", "bucket"),
    "alerts": (
        "session STRING, src_ip STRING, login_at TIMESTAMP, alert_at TIMESTAMP, labels ARRAY<STRING>, bucket INT, batch_id BIGINT",
        "bucket",
    ),
}
_COLUMNS = ["source_file", "byte_offset", "ts", "session", "src_ip", "login", "labels"]


def marked_events(raw: DataFrame) -> DataFrame:
    """Normalized events with whether they are a login and which critical indicators they show.

    Reputation describes a source, not what it did, and is no such indicator.
    """
    events = match_iocs(normalize_events(raw, carry=ARRIVAL), PROFILES["live"][1])
    critical = F.filter("iocs", lambda i: (i["severity"] == "critical") & (i["type"] != "reputation"))
    labels = F.coalesce(F.array_distinct(F.transform(critical, lambda i: i["label"])), F.array().cast("array<string>"))
    return events.select("id", "event_date", (F.col("eventid") == ev.LOGIN_OK).alias("login"), labels.alias("labels"), "ts", "session", "src_ip", *ARRIVAL)


def session_facts(events: DataFrame, sign: int) -> DataFrame:
    """What events say about their sessions, with ``sign`` for each event that says it."""
    def fact(kind: str, ts, text):
        return F.struct(F.lit(kind).alias("kind"), ts.cast("timestamp").alias("ts"), text.cast("string").alias("text"))

    nothing = F.lit(None)
    said = F.concat(
        F.array(fact("source", nothing, F.col("src_ip"))),
        F.when(F.col("login"), F.array(fact("login", F.col("ts"), nothing))).otherwise(F.array().cast("array<struct<kind:string,ts:timestamp,text:string>>")),
        F.transform("labels", lambda label: fact("critical", F.col("ts"), label)),
    )
    return events.filter("session is not null").select("session", F.explode(said).alias("f"), F.lit(sign).cast("long").alias("n")).select("session", "f.*", "n")


def breaches(facts: DataFrame) -> DataFrame:
    """session, src_ip, login_at, alert_at and labels of sessions with a critical indicator at or after their first login.

    Sessions that have, or once seemed to have, a login but no such indicator come with null ``alert_at``.
    """
    valid = facts.groupBy("session", "kind", "ts", "text").agg(F.sum("n").alias("n"))
    logins = valid.filter("kind = 'login'").groupBy("session").agg(F.min(F.when(F.col("n") > 0, F.col("ts"))).alias("login_at"))
    counts = F.col("n") > 0
    after = counts & (F.col("kind") == "critical") & (F.col("ts") >= F.col("login_at"))
    return valid.join(logins, "session").groupBy("session").agg(
        F.max(F.when(counts & (F.col("kind") == "source"), F.col("text"))).alias("src_ip"),
        F.first("login_at").alias("login_at"),
        F.min(F.when(after, F.col("ts"))).alias("alert_at"),
        F.array_sort(F.collect_set(F.when(after, F.col("text")))).alias("labels"),
    )


class BreachAlertsBatch:
    """foreachBatch handler that keeps the alerts below ``out`` up to date."""

    def __init__(self, out: str):
        self.out = out

    def _earlier(self, spark: SparkSession, name: str, batch_id: int, values: list) -> DataFrame | None:
        """Rows of earlier batches in the given partitions."""
        schema, part = TABLES[name]
        if not table_exists(spark, f"{self.out}/{name}"):
            return None
        return read_live(spark, f"{self.out}/{name}", schema).filter((F.col("batch_id") < batch_id) & F.col(part).isin(values))

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write this batch's rows, replacing what an interrupted try left, and return them."""
        schema, part = TABLES[name]
        path = f"{self.out}/{name}"
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(part, "batch_id").parquet(path)
        return rows.sparkSession.read.schema(schema).parquet(path).filter(F.col("batch_id") == batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch's days, and below the fixed number of buckets; as literals they prune partitions.
        first = first_arrival_by_day(marked_events(batch), ARRIVAL).checkpoint()
        days = [r[0] for r in first.select("event_date").distinct().collect()]
        stored = self._earlier(spark, "seen", batch_id, days)
        if stored is None:
            won, lost = first, None
        else:
            held = first_arrival_by_day(stored.drop("batch_id").join(first.select("event_date", "id"), ["event_date", "id"], "left_semi"), ARRIVAL)
            pairs = first.join(held.select("event_date", "id", F.struct(*_COLUMNS).alias("was")), ["event_date", "id"], "left")
            earlier = F.struct(*ARRIVAL) < F.struct(*[F.col(f"was.{c}").alias(c) for c in ARRIVAL])
            pairs = pairs.filter(F.col("was").isNull() | earlier).checkpoint()
            won, lost = pairs.drop("was"), pairs.filter("was is not null").select("was.*")
        self._write(won.select("id", *_COLUMNS, "event_date"), "seen", batch_id)
        facts = session_facts(won, 1)
        if lost is not None:
            facts = facts.unionByName(session_facts(lost, -1))
        summed = facts.groupBy("session", "kind", "ts", "text").agg(F.sum("n").alias("n")).filter("n <> 0")
        bucket = F.pmod(F.xxhash64("session"), F.lit(BUCKETS)).cast("int")
        new = self._write(summed.withColumn("bucket", bucket), "facts", batch_id)
        touched = new.select("session", "bucket").distinct()
        known = self._earlier(spark, "facts", batch_id, [r[0] for r in touched.select("bucket").distinct().collect()])
        every = new if known is None else new.unionByName(known.join(touched, ["session", "bucket"], "left_semi"))
        self._write(breaches(every).withColumn("bucket", bucket), "alerts", batch_id)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per session that broke in and then showed a critical indicator, as known now."""
    schema, _ = TABLES["alerts"]
    columns = ["session", "src_ip", "login_at", "alert_at", "labels"]
    latest = read_live(spark, f"{out}/alerts", schema).groupBy("session").agg(F.max_by(F.struct(*columns[1:]), "batch_id").alias("a"))
    return latest.select("session", "a.*").filter("alert_at is not null").select(*columns)


def compact_alerts(spark: SparkSession, out: str) -> None:
    """Merge the small files of the state; may run beside the stream."""
    compact_key_tables(spark, out, TABLES)
