"""Dashboard, campaign, trend and post jobs on three sessions made up for the tests, with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.operators import archive, feed, stats, trends
from tarpit.operators.archive import ARCHIVE_SCHEMA_DDL

DAY, NEXT = dt.date(2026, 4, 20), dt.date(2026, 4, 21)
ROOT = {"username": "root", "password_hash": "ro***t"}
SYSTEM_INFO = {"attack_id": "T1082", "attack_tactic": "Discovery"}
# Session, day, event type and fields of its own.
ROWS = [
    ("a", DAY, ev.CONNECT, {"geo_country": "DE"}),
    ("a", DAY, ev.VERSION, {"version": "SSH-2.0-Go"}),
    ("a", DAY, ev.LOGIN_FAIL, ROOT),
    ("a", DAY, ev.LOGIN_OK, ROOT),
    ("a", DAY, ev.COMMAND, {"input": "uname -a", "iocs": [("command", "recon", "low", None)], **SYSTEM_INFO}),
    ("a", DAY, ev.UPLOAD, {"filename": "x.sh", "shasum": "aa", "iocs": [("file", "dropper", "high", None)]}),
    ("b", DAY, ev.CONNECT, {}),
    ("b", DAY, ev.VERSION, {"version": "SSH-2.0-OpenSSH_9.6"}),
    ("b", DAY, ev.LOGIN_OK, ROOT),
    ("b", DAY, ev.COMMAND, {"input": "uname -a", **SYSTEM_INFO}),
    ("b", DAY, ev.COMMAND, {"input": "ls"}),
    ("b", DAY, ev.DOWNLOAD, {"url": "http://x/y", "shasum": "aa"}),
    ("c", NEXT, ev.CONNECT, {}),
    ("c", NEXT, ev.LOGIN_FAIL, {"username": "admin"}),
]
PLACES = {"a": ("1.2.x.x", "s1"), "b": ("3.4.x.x", "s2"), "c": ("1.2.x.x", "s1")}


@pytest.fixture(scope="module")
def events(spark):
    names = spark.createDataFrame([], ARCHIVE_SCHEMA_DDL).columns
    rows = []
    for i, (session, day, kind, fields) in enumerate(ROWS, 1):
        ts = dt.datetime(day.year, day.month, day.day, 13, i, tzinfo=dt.timezone.utc)
        ip, sensor = PLACES[session]
        row = {"id": f"{i:02d}", "ts": ts, "event_date": day, "eventid": kind, "session": session, "src_ip": ip, "sensor": sensor}
        rows.append(tuple((row | fields).get(n) for n in names))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA_DDL).cache()


@pytest.fixture(scope="module")
def kex(spark):
    rows = [("f", 0, "a", "h1", ["mlkem768x25519-sha256"], "1.2.x.x"), ("f", 1, "a", "h1", None, "1.2.x.x"), ("f", 2, "b", "h1", ["curve25519-sha256"], "3.4.x.x")]
    return spark.createDataFrame(rows, "source_file string, byte_offset bigint, session string, hassh string, kexalgs array<string>, src_ip string")


def values(df):
    return [tuple(r) for r in df.collect()]


def test_panels(events):
    assert values(stats.overall_stats(events))[0][:7] == (14, 2, 3, 2, 2, 3, 1)
    assert values(stats.window_summary(events)) == [(3, 14)]
    assert values(stats.top_sources(events)) == [("1.2.x.x", "DE", 2), ("3.4.x.x", "??", 1)]
    assert values(stats.top_commands(events)) == [("uname -a", 2), ("ls", 1)]
    assert values(stats.top_credentials(events)) == [("root", "ro***t", 2)]
    versions = stats.client_versions(events)
    assert values(versions) == [("SSH-2.0-Go", 1), ("SSH-2.0-OpenSSH_9.6", 1)]
    assert values(stats.bot_vs_human(versions)) == [(1, 1, {"golang": 1})]


def test_dashboard_record(events):
    week = stats.dashboard_snapshot(events, "2026-04-22T00:00:00Z", 7).first()
    assert (week.sessions, week.events, week.bot, week.human) == (3, 14, 1, 1)
    assert [tuple(v) for v in week.volume] == [(DAY, 2, 12), (NEXT, 1, 2)]
    assert [tuple(v) for v in week.top_commands] == [("uname -a", 2), ("ls", 1)]
    last = stats.dashboard_snapshot(events, "2026-04-22T00:00:00Z", 1).first()
    assert (last.sessions, last.events, last.top_commands, last.top_credentials, last.bot_signals) == (1, 2, [], [], {})
    none = stats.dashboard_snapshot(events.limit(0), "2026-04-22T00:00:00Z", 7).first()
    assert (none.sessions, none.events, none.volume, none.bot) == (0, 0, [], 0)


def test_archive_checks_and_feed(events):
    assert archive.archive_meta(events, has_attack=True).first().total == 2
    assert [(r.id, r.archive_rows) for r in archive.latest_events(events, 2).collect()] == [("14", 14), ("13", 14)]
    buffer = events.withColumn("pos", F.col("id").cast("long"))
    assert [(r.pos, r.id, r.total) for r in feed.live_feed(buffer, limit=2).collect()] == [(13, "13", 14), (14, "14", 14)]
    assert [(r.pos, r.id, r.total) for r in feed.live_feed(buffer, since="2026-04-21T00:00:00Z").collect()] == [(1, "13", 2), (2, "14", 2)]
    grouped = {r.session: (r.n, r.last_pos, r.src_ip, [e.pos for e in r.events]) for r in feed.feed_by_session(buffer).collect()}
    assert grouped["c"] == (2, 14, "1.2.x.x", [13, 14]) and grouped["a"][:2] == (6, 6)


def test_trends(events):
    assert values(trends.technique_weekly_trend(events)) == [(DAY, "T1082", "Discovery", 2, 2, 2)]
    assert sorted(values(trends.ioc_severity_daily(events))) == [(DAY, "high", 1, 1, 1), (DAY, "low", 1, 1, 1)]
    assert sorted(values(trends.sensor_daily_coverage(events))) == [
        ("s1", DAY, 6, 1, 1, False), ("s1", NEXT, 2, 1, 1, False), ("s2", DAY, 6, 1, 1, False), ("s2", NEXT, 0, 0, 0, True),
    ]
