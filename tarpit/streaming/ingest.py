"""Structured Streaming ingest of the sensor log.

The log is read as a file stream with its explicit schema. Each
micro-batch goes through ``foreachBatch`` handlers that reuse the batch
operators: normalize, pick the first arrival per id, enrich with static
lookup tables (stream-static joins), classify, then insert only new ids
into the Parquet archive. State lives in tables, never in memory:

- the archive itself (insert-if-absent, so a replayed batch adds nothing),
  with the rows each batch inserts staged under its batch id first;
- one rolling-buffer snapshot per batch id (a replay rewrites its own
  snapshot, built from the previous batch's snapshot);
- per-day counts and per-prefix activity, merged from the inserted rows
  into a new version per batch; exact distinct sessions use key tables
  partitioned by (day or prefix bucket, batch id), so a batch reads only
  what it touches and a replay rewrites only its own partitions;
- sums of each source's activity by half hour, which its waves are told from;
- per-address lookup state, refreshed for the addresses a batch brings.

No watermark is used: late rows are always accepted and counted toward
their own day, which exact distinct aggregation in Spark's streaming
state could not do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarpit.operators import archive as A
from tarpit.operators.enrich import GEO_TTL_DAYS, REPUTATION_TTL_DAYS
from tarpit.operators.normalize import distinct_sources, normalize_events
from tarpit.operators.waves import activity_slots
from tarpit.functions.times import minus_days, ts_literal, utc_date
from tarpit.session import bounded_tasks
from tarpit.sources import sinks
from tarpit.sources.compaction import MAX_ROWS, compact, read_live
from tarpit.sources.tables import LOG_SCHEMA_DDL

ARRIVAL = ("source_file", "byte_offset")
STREAM_ORDER = ("batch_id", "source_file", "byte_offset")
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
PREFIX_BUCKETS = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The sensor log as a file stream; ``path`` is a folder, a glob, or a single file."""
    reader = spark.readStream.schema(LOG_SCHEMA_DDL)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if any(ch in path for ch in "*?["):
        return reader.parquet(path)
    p, fs = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def table_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    return sinks.versions(spark, folder, "batch_id=")


# Tables that every batch adds its keys or sums to, by name: their columns and the one that merged files are kept by.
KEY_TABLES = {
    "daily_sessions": ("eventid STRING, session STRING, day DATE, batch_id BIGINT", "day"),
    "prefix_sessions": ("src_ip STRING, session STRING, bucket INT, batch_id BIGINT", "bucket"),
    "activity": (
        "src_ip STRING, slot BIGINT, session STRING, sensor STRING, started TIMESTAMP, ended TIMESTAMP, "
        "events BIGINT, logins_ok BIGINT, bucket INT, batch_id BIGINT",
        "bucket",
    ),
}


def compact_key_tables(spark: SparkSession, out: str, tables: dict[str, tuple[str, str]], max_rows: int = MAX_ROWS) -> None:
    """Merge the small files of tables that every batch adds to.

    The newest batch's rows are left alone, since a restart may write them again.
    """
    for name, (schema, part) in tables.items():
        path = f"{out}/{name}"
        if table_exists(spark, path):
            newest = spark.read.schema(schema).parquet(path).agg(F.max("batch_id")).first()[0]
            compact(spark, path, schema, part, max_rows, settled=F.col("batch_id") < F.lit(newest))


def compact_tables(spark: SparkSession, out: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Merge the small files of an ingest's archive and key tables; may run beside the ingest.

    Returns the archive's days with their rows, files_before and files_after.
    """
    compact_key_tables(spark, out, KEY_TABLES, max_rows)
    return compact(spark, f"{out}/archive", A.ARCHIVE_SCHEMA_DDL, "event_date", max_rows)


def _not_stored(keys: DataFrame, path: str, part: str, batch_id: int) -> DataFrame:
    """The keys that no earlier batch stored; only the partitions that the keys fall in are read."""
    spark = keys.sparkSession
    if not table_exists(spark, path):
        return keys
    # A batch's days or the fixed number of buckets; as literals they prune partitions.
    touched = [r[0] for r in keys.select(part).distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in keys.schema) + ", batch_id BIGINT"
    stored = read_live(spark, path, schema).filter((F.col("batch_id") < batch_id) & F.col(part).isin(touched))
    return keys.join(stored, keys.columns, "left_anti")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    ids = _snapshots(spark, folder)
    if not ids:
        return None
    return spark.read.parquet(f"{folder}/batch_id={ids[-1]}")


class IngestBatch:
    """foreachBatch handler: archive insert, rolling buffer snapshot, derived tables.

    Output layout under ``out``: ``archive`` (partitioned by event_date),
    ``buffer/batch_id=N`` snapshots, and optionally ``daily_counts``
    (partitioned by day) and ``prefixes/batch_id=N`` versions.

    Snapshots, versions and staged rows of the last ``keep_batches`` batches
    stay; older ones are deleted if this handler wrote them. A restart repeats
    at most the last batch, which needs the one before it.
    """

    def __init__(
        self,
        out: str,
        geo: DataFrame,
        reputation: DataFrame,
        buffer_size: int = 10_000,
        keep_buffer: bool = True,
        daily_counts: bool = False,
        prefixes: bool = False,
        activity: bool = False,
        keep_batches: int = 10,
    ):
        if keep_batches < 2:
            raise ValueError("keep_batches must be at least 2")
        self.out = out
        self.geo = geo
        self.reputation = reputation
        self.buffer_size = buffer_size
        self.keep_buffer = keep_buffer
        self.daily_counts = daily_counts
        self.prefixes = prefixes
        self.activity = activity
        self.keep_batches = keep_batches
        self.written: dict[str, list[int]] = {}  # batch ids this handler wrote, by folder

    @property
    def archive_path(self) -> str:
        return f"{self.out}/archive"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with bounded_tasks(batch.sparkSession):
            self._ingest(batch, batch_id)

    def _ingest(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = normalize_events(batch, carry=ARRIVAL, keep_raw_ip=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
        # As in the batch archive, the days of a batch stay together, so that it adds few files.
        rows = A.build_archive(events, self.geo, self.reputation, STREAM_ORDER)
        # When derived tables are kept, the rows this batch inserts are
        # staged under its batch id before the archive append. A replay
        # after a failure reuses a complete stage, so the derived tables
        # see the same rows; the append itself skips ids already stored.
        if self.daily_counts or self.prefixes or self.activity:
            stage = f"{self.out}/inserted/batch_id={batch_id}"
            if not table_exists(spark, f"{stage}/_SUCCESS"):
                self._write_version(sinks.new_rows(rows, self.archive_path), "inserted", batch_id)
            fresh = spark.read.schema(A.ARCHIVE_SCHEMA_DDL).parquet(stage).select(*A.ARCHIVE_COLUMNS)
            sinks.append_archive(fresh, self.archive_path, stored_batch=True)
        else:
            # Without derived tables nothing else needs the inserted rows.
            fresh = None
            sinks.append_archive(rows, self.archive_path)
        if self.keep_buffer:
            self._buffer(spark, events, batch_id)
        if self.daily_counts:
            self._daily_counts(spark, fresh, batch_id)
        if self.prefixes:
            self._prefixes(spark, fresh, batch_id)
        if self.activity:
            self._activity(fresh, batch_id)
        self._retire(spark)

    def _write_version(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's version of a table; a repeated batch replaces its own."""
        rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={batch_id}")
        ids = self.written.setdefault(name, [])
        if batch_id not in ids:
            ids.append(batch_id)

    def _retire(self, spark: SparkSession) -> None:
        for name, ids in self.written.items():
            while len(ids) > self.keep_batches:
                p, fs = _fs(spark, f"{self.out}/{name}/batch_id={ids.pop(0)}")
                fs.delete(p, True)

    def _buffer(self, spark: SparkSession, events: DataFrame, batch_id: int) -> None:
        folder = f"{self.out}/buffer"
        earlier = [i for i in _snapshots(spark, folder) if i < batch_id]
        tail = A.last_arrivals(events, STREAM_ORDER, self.buffer_size)
        fresh = A.enrich_and_classify(tail, self.geo, self.reputation).select(
            *STREAM_ORDER, *A.ARCHIVE_COLUMNS
        )
        if earlier:
            prev = spark.read.parquet(f"{folder}/batch_id={earlier[-1]}").drop("pos")
            fresh = A.merge_events(prev.select(*fresh.columns), fresh)
        # The buffer is bounded, so numbering it in one window is cheap.
        last = fresh.orderBy(*[F.col(c).desc() for c in STREAM_ORDER]).limit(self.buffer_size)
        snap = last.withColumn("pos", F.row_number().over(Window.orderBy(*STREAM_ORDER)).cast("long"))
        self._write_version(snap, "buffer", batch_id)

    def _daily_counts(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        """Add the inserted rows to per-(day, event type) counts.

        Distinct sessions stay exact with a (day, eventid, session) table
        partitioned by (day, batch_id): a batch reads only the days it
        touches and only earlier batches, so a replay rewrites exactly its
        own partitions. The counts table (days x event types) is written as
        a new version per batch.
        """
        triples_path = f"{self.out}/daily_sessions"
        triples = (
            fresh.filter(F.col("session").isNotNull())
            .select(F.col("event_date").alias("day"), "eventid", "session")
            .distinct()
        )
        triples = _not_stored(triples, triples_path, "day", batch_id)
        (
            triples.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(triples_path)
        )
        added = spark.read.parquet(triples_path).filter(F.col("batch_id") == batch_id)
        delta = (
            fresh.groupBy(F.col("event_date").alias("day"), "eventid")
            .agg(F.count(F.lit(1)).alias("d_events"))
            .join(added.groupBy("day", "eventid").agg(F.count(F.lit(1)).alias("d_sessions")), ["day", "eventid"], "full")
        )
        self._merge_version(spark, "daily_counts", batch_id, delta, ["day", "eventid"], {
            "events": "d_events", "sessions": "d_sessions"})

    def _prefixes(self, spark: SparkSession, fresh: DataFrame, batch_id: int) -> None:
        """Merge the inserted rows into per-prefix activity.

        first_seen, last_seen, events and the first sensor merge directly;
        distinct sessions use a (prefix, session) table partitioned by a
        hash bucket of the prefix and the batch id, read only for the
        buckets a batch touches and earlier batches.
        """
        pairs_path = f"{self.out}/prefix_sessions"
        bucket = F.pmod(F.xxhash64("src_ip"), F.lit(PREFIX_BUCKETS)).cast("int")
        pairs = (
            fresh.filter(F.col("session").isNotNull()).select("src_ip", "session").distinct()
            .withColumn("bucket", bucket)
        )
        pairs = _not_stored(pairs, pairs_path, "bucket", batch_id)
        (
            pairs.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(pairs_path)
        )
        added = spark.read.parquet(pairs_path).filter(F.col("batch_id") == batch_id)
        delta = fresh.groupBy("src_ip").agg(
            F.min("ts").alias("d_first"),
            F.max("ts").alias("d_last"),
            F.count(F.lit(1)).alias("d_events"),
            F.min(F.struct("ts", "id", "sensor")).alias("d_key"),
        ).join(added.groupBy("src_ip").agg(F.count(F.lit(1)).alias("d_sessions")), "src_ip", "full")
        folder = f"{self.out}/prefixes"
        earlier = [i for i in _snapshots(spark, folder) if i < batch_id]
        if earlier:
            prev = spark.read.parquet(f"{folder}/batch_id={earlier[-1]}")
            merged = prev.join(delta, "src_ip", "full")
        else:
            merged = delta
            for c, t in (("first_seen", "timestamp"), ("last_seen", "timestamp"), ("events", "long"),
                         ("sessions", "long"), ("first_key", "struct<ts:timestamp,id:string,sensor:string>")):
                merged = merged.withColumn(c, F.lit(None).cast(t))
        out = merged.select(
            "src_ip",
            F.least("first_seen", "d_first").alias("first_seen"),
            F.greatest("last_seen", "d_last").alias("last_seen"),
            (F.coalesce("events", F.lit(0)) + F.coalesce("d_events", F.lit(0))).alias("events"),
            (F.coalesce("sessions", F.lit(0)) + F.coalesce("d_sessions", F.lit(0))).alias("sessions"),
            F.least("first_key", "d_key").alias("first_key"),
        ).withColumn("first_sensor", F.col("first_key.sensor"))
        self._write_version(out, "prefixes", batch_id)

    def _activity(self, fresh: DataFrame, batch_id: int) -> None:
        """Add the inserted rows' sums by source and half hour; a repeated batch replaces its own."""
        bucket = F.pmod(F.xxhash64("src_ip"), F.lit(PREFIX_BUCKETS)).cast("int")
        (
            activity_slots(fresh).withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "batch_id")
            .parquet(f"{self.out}/activity")
        )

    def _merge_version(self, spark, name, batch_id, delta, keys, sums) -> None:
        folder = f"{self.out}/{name}"
        earlier = [i for i in _snapshots(spark, folder) if i < batch_id]
        if earlier:
            prev = spark.read.parquet(f"{folder}/batch_id={earlier[-1]}")
            merged = prev.join(delta, keys, "full")
        else:
            merged = delta
            for c in sums:
                merged = merged.withColumn(c, F.lit(None).cast("long"))
        out = merged.select(
            *keys, *[(F.coalesce(c, F.lit(0)) + F.coalesce(d, F.lit(0))).alias(c) for c, d in sums.items()]
        )
        self._write_version(out, name, batch_id)


def stored_activity(spark: SparkSession, out: str) -> DataFrame:
    """The sums by source and half hour that an ingest with ``activity`` has stored so far."""
    return read_live(spark, f"{out}/activity", KEY_TABLES["activity"][0])


def prefix_activity(archive: DataFrame) -> DataFrame:
    """Per masked prefix: first and last seen, events, sessions, first sensor."""
    return archive.groupBy("src_ip").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session").alias("sessions"),
        F.min_by("sensor", F.struct("ts", "id")).alias("first_sensor"),
    )


def daily_counts(archive: DataFrame) -> DataFrame:
    """Per (UTC day, event type): events and distinct sessions (batch form)."""
    return archive.groupBy(utc_date(F.col("ts")).alias("day"), "eventid").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session").alias("sessions")
    )


def start_ingest(
    stream: DataFrame,
    handler,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query; the checkpoint makes restarts resume where they stopped."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or DEFAULT_TRIGGER)).start()


class LookupStateBatch:
    """foreachBatch handler keeping per-address lookup state in tables.

    Each batch finds its lookup candidates (distinct_sources), keeps those
    without an unexpired stored entry at ``as_of``, and stores the entries
    the providers answered (successful ones only) for them.
    """

    def __init__(self, out: str, geo: DataFrame, reputation: DataFrame, as_of: str):
        self.out = out
        self.geo = geo
        self.reputation = reputation
        self.as_of = as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sources = distinct_sources(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sources.write.mode("overwrite").parquet(f"{self.out}/sources/batch_id={batch_id}")
        for name, table, ttl in (("geo", self.geo, GEO_TTL_DAYS), ("reputation", self.reputation, REPUTATION_TTL_DAYS)):
            state_path = f"{self.out}/{name}_state"
            p, fs = _fs(spark, state_path)
            missing = sources.select("src_ip")
            if fs.exists(p):
                live = spark.read.parquet(state_path).filter(
                    F.col("fetched_at") > minus_days(ts_literal(self.as_of), ttl)
                )
                missing = missing.join(live.select("src_ip"), "src_ip", "left_anti")
            fetched = table.join(missing, "src_ip", "left_semi").select("src_ip", "fetched_at")
            fetched.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(state_path)


def lookup_state(spark: SparkSession, out: str, as_of: str) -> DataFrame:
    """Final per-address lookup state: every seen address with its unexpired entries."""
    sources = spark.read.parquet(f"{out}/sources").select("src_ip").distinct()

    def latest(name: str, ttl: int) -> DataFrame:
        path = f"{out}/{name}_state"
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            return spark.createDataFrame([], "src_ip string, fetched_at timestamp")
        return (
            spark.read.parquet(path)
            .filter(F.col("fetched_at") > minus_days(ts_literal(as_of), ttl))
            .groupBy("src_ip")
            .agg(F.max("fetched_at").alias("fetched_at"))
        )

    g = latest("geo", GEO_TTL_DAYS).withColumnRenamed("fetched_at", "geo_fetched_at")
    r = latest("reputation", REPUTATION_TTL_DAYS).withColumnRenamed("fetched_at", "rep_fetched_at")
    out_df = sources.join(g, "src_ip", "left").join(r, "src_ip", "left")
    return out_df.select(
        "src_ip",
        F.col("geo_fetched_at").isNotNull().alias("has_geo"),
        "geo_fetched_at",
        F.col("rep_fetched_at").isNotNull().alias("has_reputation"),
        "rep_fetched_at",
    )
