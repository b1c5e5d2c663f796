"""Registered jobs on the sf0.01 tables, compared with DuckDB statements."""

import duckdb
import pytest
from tarpit.operators.classify import CLIENT_CLASSES_SQL
from tarpit.operators.enrich import (
    CLOUD_PROVIDERS_SQL,
    GEO_FROM_BACKFILL_SQL,
    GEO_FROM_FALLBACK_SQL,
    GEO_FROM_PRIMARY_SQL,
    KNOWN_IPS_SQL,
    REPUTATION_FROM_RESPONSES_SQL,
)
from tarpit.operators.normalize import DISTINCT_SOURCES_SQL, REJECTED_SOURCES_SQL, REPRESENTATIVE_IPS_SQL
from tarpit.operators.trends import LATE_ARRIVALS_SQL
from tarpit.plans import jobs
from tarpit.streaming import jobs as stream_jobs

TABLES = ["honeypot_events", "geo_responses", "geo_fallback_responses", "reputation_responses"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.distinct_sources, DISTINCT_SOURCES_SQL),
        (jobs.rejected_sources, REJECTED_SOURCES_SQL),
        (jobs.known_ips, KNOWN_IPS_SQL),
        (jobs.late_arrivals, LATE_ARRIVALS_SQL),
        (jobs.geo_from_primary, GEO_FROM_PRIMARY_SQL),
        (jobs.geo_from_backfill, GEO_FROM_BACKFILL_SQL),
        (jobs.geo_from_fallback, GEO_FROM_FALLBACK_SQL),
        (jobs.cloud_providers, CLOUD_PROVIDERS_SQL),
        (jobs.representative_ips, REPRESENTATIVE_IPS_SQL),
        (jobs.client_classes, CLIENT_CLASSES_SQL),
    ],
)
def test_matches_duckdb(spark, duck, sf001, job, sql):
    got = [tuple(r) for r in job(spark, sf001).collect()]
    want = duck.execute(sql).fetchall()
    assert _norm(got) == _norm(want)


def test_reputation_matches_duckdb(spark, duck, sf001):
    got = [(r.src_ip, r.score, r.reports, list(r.categories)) for r in jobs.reputation_from_responses(spark, sf001).collect()]
    want = [(r[0], r[2], r[3], list(r[4])) for r in duck.execute(REPUTATION_FROM_RESPONSES_SQL).fetchall()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_archive_has_one_row_per_id_and_no_secrets(spark, sf001):
    archive = stream_jobs.stream_ingest_log(spark, sf001)
    batch = jobs.nest_events(spark, sf001)
    assert archive.count() == archive.select("id").distinct().count() == batch.count()
    assert "password" not in archive.columns and "raw_ip" not in archive.columns
    assert archive.filter("src_ip NOT LIKE '%x%'").count() == 0


def test_stream_equals_batch(spark, sf001):
    from tarpit.plans import inputs

    stream = stream_jobs.stream_ingest_log(spark, sf001)
    batch = inputs.archive(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_odd_tables_run(spark, odd):
    for job in (jobs.normalize_events, jobs.dedup_events, jobs.parse_log_lines, jobs.parse_envelopes,
                jobs.weekly_notable_sessions, jobs.dashboard_snapshot, jobs.list_posts, jobs.post_blocks):
        job(spark, odd).collect()


def test_normalize_matches_duckdb(spark, duck, sf001):
    from pyspark.sql import functions as F

    from tarpit.operators.normalize import NORMALIZE_EVENTS_SQL

    got = jobs.normalize_events(spark, sf001).withColumn(
        "id", F.when(~F.col("id").startswith("anon-"), F.col("id"))
    ).collect()
    want = duck.execute(NORMALIZE_EVENTS_SQL).fetchall()
    assert len(got) == len(want)
    assert _norm([tuple(r) for r in got]) == _norm(want)


def test_run_report_totals(spark, sf001):
    from pyspark.sql import functions as F

    rep = jobs.ingest_run_report(spark, sf001)
    totals = rep.agg(F.sum("inserted"), F.max("buffer_size")).first()
    assert totals[0] == jobs.dedup_events(spark, sf001).count()
    assert totals[1] == 10_000
