"""Derived inputs shared by the jobs: normalized log, lookups, archive, buffer.

In service the archive and the rolling buffer are stored tables written by
the ingest jobs. Here they are derived from a folder of raw tables, stored
once under the shared checkpoint folder (Parquet, archive partitioned by
``event_date``) and read back, so every job plans against a Parquet scan
with partition pruning instead of re-deriving the archive in each branch
of its plan. The lookups in force at a time are stored the same way, as
the ingest service keeps them. A stored copy is reused while the input
files are unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarpit import DEFAULT_AS_OF
from tarpit.operators import archive as A
from tarpit.operators import enrich as E
from tarpit.operators.normalize import normalize_events
from tarpit.session import bounded_tasks, checkpoint_root, run_folder
from tarpit.sources.tables import read_log, read_table, table_path

INPUT_TABLES = ("honeypot_events", "geo_responses", "geo_fallback_responses", "reputation_responses")
BUFFER_SCHEMA_DDL = "pos BIGINT, " + A.ARCHIVE_SCHEMA_DDL

_stored: dict[tuple, str] = {}


def log(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder)


def normalized(spark: SparkSession, folder: str, keep_raw_ip: bool = False) -> DataFrame:
    return normalize_events(log(spark, folder), keep_raw_ip=keep_raw_ip)


GEO_LOOKUP_DDL = (
    "src_ip STRING, country STRING, city STRING, asn STRING, isp STRING, rdns STRING, cloud STRING, "
    "fetched_at TIMESTAMP, source STRING"
)
REPUTATION_LOOKUP_DDL = "src_ip STRING, score INT, reports INT, categories ARRAY<INT>, fetched_at TIMESTAMP"


def derive_geo_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    primary = E.geo_from_primary(read_table(spark, folder, "geo_responses"), keep_hosting=True)
    fallback = E.geo_from_fallback(read_table(spark, folder, "geo_fallback_responses"))
    return E.build_geo_lookup(primary, fallback, as_of)


def derive_reputation_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    entries = E.reputation_from_responses(read_table(spark, folder, "reputation_responses"))
    return E.build_reputation_lookup(entries, as_of)


def geo_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, keep_hosting: bool = False) -> DataFrame:
    """The stored geolocation lookup in force at ``as_of``, on request with the hosting flag that backfills use."""
    df = _stored_table(
        spark, folder, as_of, "geo-lookup", lambda: derive_geo_lookup(spark, folder, as_of), None,
        f"{GEO_LOOKUP_DDL}, hosting BOOLEAN",
    )
    return df.select("src_ip", *E.GEO_FIELDS, "fetched_at", "source", *(["hosting"] if keep_hosting else []))


def reputation_lookup(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored reputation lookup in force at ``as_of``."""
    df = _stored_table(
        spark, folder, as_of, "reputation-lookup", lambda: derive_reputation_lookup(spark, folder, as_of), None,
        REPUTATION_LOOKUP_DDL,
    )
    return df.select("src_ip", "score", "reports", "categories", "fetched_at")


def derive_archive(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The live-profile archive as a lazy plan over the raw tables."""
    return A.build_archive(
        normalized(spark, folder, keep_raw_ip=True),
        geo_lookup(spark, folder, as_of),
        reputation_lookup(spark, folder, as_of),
    )


def derive_buffer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, size: int = 10_000) -> DataFrame:
    """The rolling buffer of the last ``size`` normalized events, repeats kept, as a lazy plan."""
    return A.rolling_buffer(
        normalized(spark, folder, keep_raw_ip=True),
        geo_lookup(spark, folder, as_of),
        reputation_lookup(spark, folder, as_of),
        size=size,
    ).select("pos", *A.ARCHIVE_COLUMNS)


def _inputs_signature(spark: SparkSession, folder: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in INPUT_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            sig.append((name, None))
            continue
        st = fs.getFileStatus(p)
        summary = fs.getContentSummary(p)
        sig.append((name, summary.getLength(), summary.getFileCount(), st.getModificationTime()))
    return tuple(sig)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored_table(spark, folder, as_of, kind, build, partition_by, schema) -> DataFrame:
    key = (kind, folder, as_of, checkpoint_root(spark), _inputs_signature(spark, folder))
    path = _stored.get(key)
    if path is None or not _path_exists(spark, path):
        path = run_folder(spark, kind)
        with bounded_tasks(spark):
            w = build().write.mode("errorifexists")
            if partition_by:
                w = w.partitionBy(partition_by)
            w.parquet(path)
        _stored[key] = path
    return spark.read.schema(schema).parquet(path)


def archive(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored live-profile archive for the folder's raw tables."""
    df = _stored_table(
        spark, folder, as_of, "archive", lambda: derive_archive(spark, folder, as_of), "event_date", A.ARCHIVE_SCHEMA_DDL
    )
    return df.select(*A.ARCHIVE_COLUMNS)


def buffer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored rolling buffer (last 10,000 normalized events, repeats kept)."""
    df = _stored_table(
        spark, folder, as_of, "buffer", lambda: derive_buffer(spark, folder, as_of), None, BUFFER_SCHEMA_DDL
    )
    return df.select("pos", *A.ARCHIVE_COLUMNS)
