"""Repeated ingest runs over small inputs made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from helpers import log_rows
from tarpit.operators import archive as A
from tarpit.plans import inputs
from tarpit.plans.ingest import Lookups, run_import_normalized, run_ingest_requests
from tarpit.streaming import ingest as SI

T0 = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)
REQUESTS = "request_id bigint, received_at timestamp, route string, sensor string, body string"


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups(
        spark.createDataFrame([("203.0.113.9", "NL", None, None, None, None, None, T0, "primary")], inputs.GEO_LOOKUP_DDL),
        spark.createDataFrame([], inputs.REPUTATION_LOOKUP_DDL),
    )


def _event(number, **fields):
    return {"uuid": "u", "timestamp": f"2026-04-20T10:00:{number:02d}Z", "eventid": "cowrie.command.input",
            "session": "s1", "src_ip": "203.0.113.9", "input": f"cmd{number}", **fields}


def _requests(spark, *requests):
    rows = [(i, T0 + dt.timedelta(minutes=i), route, "edge", body if isinstance(body, str) else json.dumps({"events": body}))
            for i, route, body in requests]
    return spark.createDataFrame(rows, REQUESTS)


def test_nested_form_and_back(spark):
    base = spark.createDataFrame([], A.ARCHIVE_SCHEMA_DDL)
    values = {"id": "a", "ts": T0, "eventid": "e", "geo_city": "Ede", "dst_port": 0, "username": "", "input": "ls",
              "attack_id": "T1", "attack_name": "n", "attack_tactic": "t"}
    rows = [tuple(values.get(c) for c in base.columns), tuple({"id": "b", "ts": T0, "eventid": "e"}.get(c) for c in base.columns)]
    a, b = A.nest_events(spark.createDataFrame(rows, A.ARCHIVE_SCHEMA_DDL)).orderBy("id").collect()
    assert (a.geo.city, a.geo.country, a.attack.id, a.dst_port, a.username, a.input) == ("Ede", None, "T1", None, None, "ls")
    assert (b.geo, b.attack, b.input) == (None, None, None)


def test_old_versions_go_and_a_restart_repeats_the_last_batch(spark, lookups, tmp_path):
    out = str(tmp_path)

    def handler():
        return SI.IngestBatch(out, lookups.geo, lookups.reputation, daily_counts=True, keep_batches=2)

    def batch(number):
        return log_rows(spark, [{"uuid": f"u{number}", "eventid": "cowrie.session.connect", "session": f"s{number}",
                                 "source_file": f"landing/s/2026-04-20/c{number}.jsonl"}])

    running = handler()
    for number in range(4):
        running(batch(number), number)
    for table in ("buffer", "daily_counts", "inserted"):
        assert SI._snapshots(spark, f"{out}/{table}") == [2, 3]
    handler()(batch(3), 3)
    counts = SI.latest_snapshot(spark, f"{out}/daily_counts").agg(F.sum("events"), F.sum("sessions")).first()
    assert tuple(counts) == (4, 4)
    assert SI.latest_snapshot(spark, f"{out}/buffer").count() == 4
