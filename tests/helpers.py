"""Builders for small hand-made event tables used by the tests."""

from pyspark.sql import SparkSession

LOG_FIELDS = [
    "source_file", "byte_offset", "uuid", "timestamp", "eventid", "session", "src_ip", "protocol", "sensor",
    "dst_port", "duration", "version", "username", "password", "input", "filename", "shasum", "url", "hassh",
]
LOG_DDL = ", ".join(f"{f} {'BIGINT' if f == 'byte_offset' else 'STRING'}" for f in LOG_FIELDS) + ", kexalgs ARRAY<STRING>"


def log_rows(spark: SparkSession, rows: list[dict]):
    """A raw log frame; missing fields are NULL, offsets follow list order."""
    out = []
    for i, r in enumerate(rows):
        base = {"source_file": "landing/s/2026-04-20/c000.jsonl", "byte_offset": i * 100, "uuid": f"u{i}",
                "timestamp": "2026-04-20T10:00:00Z", "session": "sess00000001", "src_ip": "203.0.113.9",
                "sensor": "s1"}
        base.update(r)
        out.append(tuple(base.get(f) for f in LOG_FIELDS) + (base.get("kexalgs"),))
    return spark.createDataFrame(out, LOG_DDL)
