"""Archive semantics: first arrival, idempotent inserts, paging, search, fallbacks."""

import os
import uuid

from pyspark.sql import functions as F

from helpers import log_rows
from tarpit.functions import eventtypes as ev
from tarpit.operators import archive as A
from tarpit.operators import feed as FD
from tarpit.operators import search as S
from tarpit.operators import stats as ST
from tarpit.operators.normalize import normalize_events


def _archive(spark, rows):
    events = normalize_events(log_rows(spark, rows), keep_raw_ip=True)
    geo = spark.createDataFrame([], "src_ip string, country string, city string, asn string, isp string, rdns string, cloud string")
    rep = spark.createDataFrame([], "src_ip string, score int, reports int")
    return events, A.build_archive(events, geo, rep), geo, rep


def test_first_arrival_and_buffer_keeps_repeats(spark):
    rows = [{"eventid": ev.COMMAND, "input": "first", "uuid": "u"}, {"eventid": ev.COMMAND, "input": "second", "uuid": "u"}]
    events, archive, geo, rep = _archive(spark, rows)
    got = archive.collect()
    assert len(got) == 1 and got[0].input == "first"
    buf = A.rolling_buffer(events, geo, rep).collect()
    assert [r.input for r in sorted(buf, key=lambda r: r.pos)] == ["first", "second"]


def test_page_cursor(spark):
    rows = [{"eventid": ev.CONNECT, "uuid": f"u{i}", "timestamp": f"2026-04-20T10:00:0{i}Z"} for i in range(5)]
    _, archive, _, _ = _archive(spark, rows)
    page = A.archive_page(archive, limit=2).collect()
    assert [r.id[:2] for r in page] == ["u4", "u3"] and str(page[0].next_before) == "2026-04-20 10:00:03"
    last = A.archive_page(archive, limit=10).collect()
    assert len(last) == 5 and last[0].next_before is None
    ranged = A.archive_page(archive, limit=10, date_from="2026-04-20", date_to="2026-04-20", before="2026-04-20T10:00:01Z").collect()
    assert len(ranged) == 5


def test_search_modes(spark):
    # Made-up attacker commands for the test.
    rows = [{"eventid": ev.COMMAND, "uuid": "a", "input": "uname -a"},
            {"eventid": ev.COMMAND, "uuid": "b", "input": "rm -rf .ssh; echo KEY mdrfckr >> .ssh/authorized_keys"}]
    _, archive, _, _ = _archive(spark, rows)
    assert [r.input for r in S.search_substring(archive, "unam").collect()] == ["uname -a"]
    assert S.search_phrase(archive, "unam").count() == 0
    assert S.search_phrase(archive, "authorized keys").count() == 1
    assert S.search_substring(archive, "authorized keys").count() == 0
    assert S.search_substring(archive, "UNAME%A").count() == 1


def test_stats_fallback_threshold(spark):
    for n, source in ((99, "kv"), (100, "d1")):
        rows = [{"eventid": ev.CONNECT, "uuid": f"u{i}"} for i in range(n)]
        events, archive, geo, rep = _archive(spark, rows)
        buf = A.rolling_buffer(events, geo, rep)
        got = ST.stats_with_fallback(archive, buf).collect()
        assert [r.source for r in got] == [source] and got[0].total_events == n


def test_daily_volume_keeps_oldest_days(spark):
    rows = [{"eventid": ev.CONNECT, "uuid": f"u{i}", "timestamp": f"2026-01-{i + 1:02d}T00:00:00Z"} for i in range(3)]
    _, archive, _, _ = _archive(spark, rows)
    days = [str(r.day) for r in ST.daily_volume(archive, n=2).collect()]
    assert days == ["2026-01-01", "2026-01-02"]


def test_feed_rows_labels(spark):
    rows = [{"eventid": ev.LOGIN_FAIL, "uuid": "a", "username": "root", "password": None},
            {"eventid": ev.COMMAND_FAIL, "uuid": "b", "input": "x"}]
    events, _, geo, rep = _archive(spark, rows)
    got = FD.feed_rows(A.rolling_buffer(events, geo, rep)).collect()
    assert [(r.label, r.cls if hasattr(r, "cls") else r["class"], r.detail) for r in got] == [
        ("FAILED", "cmd", ""), ("AUTH FAIL", "fail", "root / ?")]
    assert got[0].time == "10:00:00"


def test_window_edges(spark):
    rows = [{"eventid": ev.CONNECT, "uuid": "a", "timestamp": "2026-04-20T00:00:00Z"},
            {"eventid": ev.CONNECT, "uuid": "b", "timestamp": "2026-04-19T23:59:59Z"}]
    _, archive, _, _ = _archive(spark, rows)
    assert ST.trailing_window(archive, "2026-04-27T00:00:00Z", 7).count() == 1
    assert ST.trailing_window(archive, "2026-04-27T00:00:00Z", 7, strict=True).count() == 0
    assert ST.trailing_window(archive, "2026-04-27T00:00:00Z", 0).filter(F.lit(True)).count() == 2
