"""Jobs on small inputs made up for the tests, with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarpit.operators import search, stats, trends
from tarpit.operators.archive import ARCHIVE_SCHEMA_DDL

T0 = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Archive rows from partial dicts; the day follows from ts."""
    base = spark.createDataFrame([], ARCHIVE_SCHEMA_DDL)
    full = [tuple({"ts": T0, "event_date": r.get("ts", T0).date(), **r}.get(c) for c in base.columns) for r in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA_DDL)


def test_accents_fold_in_every_latin_block(spark):
    df = spark.createDataFrame([("Ế ḉa Ñ ü",)], "t string")
    assert df.select(search.fold(F.col("t"))).first()[0] == "e ca n u"


def test_short_landing_paths_have_no_lag(spark):
    df = spark.createDataFrame([("a/b", "s", "2026-04-20T00:00:00Z"), ("l/s/2026-04-22/x", "s", "2026-04-20T00:00:00Z")], "source_file string, sensor string, timestamp string")
    assert {tuple(r) for r in trends.late_arrivals(df).collect()} == {("s", None, 1), ("s", 2, 1)}


@pytest.mark.parametrize("durations, median, p90", [([1.0], 1, 1), ([1.0, 2.0, 2.0, 9.0], 2, 9), ([float(i) for i in range(1, 11)], 5.5, 9)])
def test_dwell_time_ranks(spark, durations, median, p90):
    rows = [{"id": str(i), "eventid": "cowrie.session.closed", "duration": d, "session": "s", "geo_country": ""} for i, d in enumerate(durations)]
    assert tuple(trends.country_dwell_time(events(spark, rows)).first()) == ("??", 1, len(durations), median, p90)


def test_top_commands_are_twenty_even_without_repeats(spark):
    rows = [{"id": str(i), "eventid": "cowrie.command.input", "input": f"c{i}"} for i in range(1500)]
    rows += [{"id": f"x{i}", "eventid": "cowrie.command.input", "input": "uname"} for i in range(3)]
    found = trends.approx_top_commands(events(spark, rows)).collect()
    assert len(found) == 20 and tuple(found[0]) == ("uname", 3.0)


def test_networks_share_ranks_and_logins_hide_short_passwords(spark):
    rows = [
        {"id": "1", "session": "a", "geo_asn": "AS1", "eventid": "cowrie.login.failed", "password_hash": "ab***c", "password_len": 3},
        {"id": "2", "session": "b", "geo_asn": "", "eventid": "cowrie.login.success", "password_hash": "ro***t", "password_len": 4},
        {"id": "3", "session": "c", "geo_asn": None, "eventid": "cowrie.session.connect"},
        {"id": "4", "session": "d", "geo_asn": "AS2"},
    ]
    found = {tuple(r) for r in stats.top_talkers_by_asn(events(spark, rows)).collect()}
    assert found == {(None, None, 2, 2, 1), ("AS1", None, 1, 1, 2), ("AS2", None, 1, 1, 2)}
    assert {(r.id, r.password_hash) for r in stats.login_release(events(spark, rows)).collect()} == {("1", "***"), ("2", "ro***t")}
