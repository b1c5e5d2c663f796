"""Readers for the input tables of a folder (one Parquet dataset per table).

Table names are fixed by the collection layer: ``honeypot_events`` (sensor
log rows), ``log_lines`` (raw historical lines), ``ingest_requests``
(posted bodies), ``geo_responses``, ``geo_fallback_responses``,
``reputation_responses``, ``posts`` and ``post_drafts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Explicit schema of the sensor log, as the tables and the streaming reader use it.
LOG_SCHEMA_DDL = (
    "source_file STRING, byte_offset BIGINT, uuid STRING, timestamp STRING, eventid STRING, "
    "session STRING, src_ip STRING, protocol STRING, sensor STRING, dst_port STRING, "
    "duration STRING, version STRING, username STRING, password STRING, input STRING, "
    "filename STRING, shasum STRING, url STRING, hassh STRING, kexalgs ARRAY<STRING>"
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The sensor log table with its explicit schema."""
    return spark.read.schema(LOG_SCHEMA_DDL).parquet(table_path(folder, "honeypot_events"))
