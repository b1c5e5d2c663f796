"""Streaming jobs run to completion over a folder of tables.

Each job starts its stream with ``availableNow`` (process everything
present, then stop) under a fresh folder below ``spark.checkpoint.dir``
and returns the table the stream maintains. In service the same handlers
run with the default 30-second processing-time trigger and a fixed
output folder, so a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarpit import DEFAULT_AS_OF
from tarpit.operators.waves import SLOT_MINUTES, waves
from tarpit.plans import inputs as I
from tarpit.session import run_folder
from tarpit.sources import sinks
from tarpit.sources.compaction import MAX_ROWS
from tarpit.sources.tables import table_path
from tarpit.streaming import breaches
from tarpit.streaming import ingest as SI

RUN_TO_END = {"availableNow": True}


def run_stream_ingest(
    spark: SparkSession,
    folder: str,
    out: str,
    as_of: str = DEFAULT_AS_OF,
    trigger: dict | None = None,
    files_per_trigger: int | None = None,
    **handler_options,
) -> SI.IngestBatch:
    """Run the ingest stream over the folder's sensor log into ``out``.

    ``trigger`` defaults to running everything present and stopping; pass
    ``SI.DEFAULT_TRIGGER`` (every 30 seconds) for a long-running service.
    ``files_per_trigger`` bounds the files each micro-batch takes.
    """
    handler = SI.IngestBatch(
        out, I.geo_lookup(spark, folder, as_of), I.reputation_lookup(spark, folder, as_of), **handler_options
    )
    stream = SI.read_log_stream(spark, table_path(folder, "honeypot_events"), files_per_trigger)
    q = SI.start_ingest(stream, handler, f"{out}/_checkpoint", trigger or RUN_TO_END)
    q.awaitTermination()
    return handler


def stream_ingest_log(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    out = run_folder(spark, "stream-ingest")
    handler = run_stream_ingest(spark, folder, out, as_of)
    return sinks.read_archive(spark, handler.archive_path)


def arrival_parts(log: DataFrame, parts: int) -> list[DataFrame]:
    """The log cut between its files into at most ``parts`` parts of about equal size, first arrivals first."""
    # One row per file that the collectors delivered.
    files = log.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("source_file"))
    share = F.floor((upto - F.col("n")) * parts / F.sum("n").over(Window.partitionBy()))
    last = files.select("source_file", share.alias("part")).groupBy("part").agg(F.max("source_file")).collect()
    ends = sorted(end for _, end in last if end is not None)
    bounds, name, found = [None, *ends[:-1], None], F.col("source_file"), []
    for low, high in zip(bounds, bounds[1:]):
        inside = F.lit(True) if high is None else name <= high
        found.append(log.filter(F.coalesce(inside, F.lit(True)) if low is None else inside & (name > low)))
    return found


def compact_archive(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, batches: int = 4, max_rows: int = MAX_ROWS) -> DataFrame:
    """Ingest the log in several micro-batches, then merge the small files that they leave.

    The log lands in ``batches`` parts in arrival order, as collectors deliver
    it, and the ingest goes on after each. A part has many files, so that all
    tasks share it. Returns each day's events and its number of data files
    before and after.
    """
    out = run_folder(spark, "stream-compaction")
    handler = SI.IngestBatch(
        out, I.geo_lookup(spark, folder, as_of), I.reputation_lookup(spark, folder, as_of), keep_buffer=False
    )
    for part in arrival_parts(I.log(spark, folder), batches):
        part.write.mode("append").parquet(f"{out}/landing")
        stream = SI.read_log_stream(spark, f"{out}/landing")
        SI.start_ingest(stream, handler, f"{out}/_checkpoint", RUN_TO_END).awaitTermination()
    return SI.compact_tables(spark, out, max_rows).withColumnRenamed("rows", "events")


def stream_rolling_buffer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    out = run_folder(spark, "stream-buffer")
    run_stream_ingest(spark, folder, out, as_of)
    snap = SI.latest_snapshot(spark, f"{out}/buffer")
    if snap is None:
        return spark.createDataFrame(
            [],
            "pos long, id string, ts timestamp, eventid string, session string, src_ip string, sensor string, "
            "attack_id string, iocs array<struct<type:string,label:string,severity:string,reports:int>>",
        )
    return snap.select("pos", "id", "ts", "eventid", "session", "src_ip", "sensor", "attack_id", "iocs")


def stream_daily_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    out = run_folder(spark, "stream-daily")
    run_stream_ingest(spark, folder, out, as_of, keep_buffer=False, daily_counts=True)
    return SI.latest_snapshot(spark, f"{out}/daily_counts").select("day", "eventid", "events", "sessions")


def stream_new_prefixes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    out = run_folder(spark, "stream-prefixes")
    run_stream_ingest(spark, folder, out, as_of, keep_buffer=False, prefixes=True)
    snap = SI.latest_snapshot(spark, f"{out}/prefixes")
    return snap.select("src_ip", "first_seen", "last_seen", "events", "sessions", "first_sensor")


def stream_attack_waves(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, gap_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Each source's waves of activity: who attacks, from when to when, and how hard."""
    out = run_folder(spark, "stream-waves")
    run_stream_ingest(spark, folder, out, as_of, keep_buffer=False, activity=True)
    return waves(SI.stored_activity(spark, out), gap_minutes)


def stream_breach_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that showed a critical indicator at or after their first login."""
    out = run_folder(spark, "stream-breaches")
    run_breach_alerts(spark, table_path(folder, "honeypot_events"), out)
    return breaches.current_alerts(spark, out)


def run_breach_alerts(
    spark: SparkSession, log: str, out: str, trigger: dict | None = None, files_per_trigger: int | None = None
) -> None:
    """Keep alerts below ``out`` while the log at ``log`` grows; a restart resumes from its checkpoint."""
    stream = SI.read_log_stream(spark, log, files_per_trigger)
    SI.start_ingest(stream, breaches.BreachAlertsBatch(out), f"{out}/_checkpoint", trigger or RUN_TO_END).awaitTermination()


def stream_lookup_state(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    out = run_folder(spark, "stream-lookups")
    handler = SI.LookupStateBatch(
        out, I.geo_lookup(spark, folder, as_of), I.reputation_lookup(spark, folder, as_of), as_of
    )
    stream = SI.read_log_stream(spark, table_path(folder, "honeypot_events"))
    SI.start_ingest(stream, handler, f"{out}/_checkpoint", RUN_TO_END).awaitTermination()
    return SI.lookup_state(spark, out, as_of)


__all__ = [
    "compact_archive",
    "run_breach_alerts",
    "run_stream_ingest",
    "stream_attack_waves",
    "stream_breach_alerts",
    "stream_daily_counts",
    "stream_ingest_log",
    "stream_lookup_state",
    "stream_new_prefixes",
    "stream_rolling_buffer",
]
