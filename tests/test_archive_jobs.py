"""Paging, novelties, hosts, rebuilt and reclassified archives, snapshots and post checks, against plain versions."""

import json
import re
from datetime import date, datetime

import duckdb
import pytest
from helpers import log_rows

from tarpit.operators import archive as A
from tarpit.operators import enrich as E
from tarpit.operators import fact_check, novelty, search
from tarpit.plans import ingest, inputs, jobs, rebuild
from tarpit.sources import lookups

COMMAND = "cowrie.command.input"


def archive_rows(spark, *rows):
    """Made-up archive rows; what a row does not name is null."""
    base = {"ts": datetime(2026, 4, 20, 10), "event_date": date(2026, 4, 20), "eventid": COMMAND, "session": "s1", "src_ip": "1.2.x.x"}
    columns = A.ARCHIVE_COLUMNS
    table = [tuple((base | {"id": f"e{n}"} | row).get(c) for c in columns) for n, row in enumerate(rows)]
    return spark.createDataFrame(table, A.ARCHIVE_SCHEMA_DDL)


@pytest.fixture(scope="module")
def archive_view(spark, sf001):
    con = duckdb.connect()
    con.register("rows", inputs.archive(spark, sf001).drop("iocs").toArrow())
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE archive AS SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM rows")
    return con


def same(got, want):
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(key, got)) == sorted(map(key, want)) and len(want) > 0


def test_novelties_and_shared_credentials_equal_sql(spark, sf001, archive_view):
    same(jobs.weekly_novelties(spark, sf001).collect(), archive_view.execute(novelty.WEEKLY_NOVELTIES_SQL).fetchall())
    same(jobs.credential_dictionary_overlap(spark, sf001).collect(), archive_view.execute(novelty.CREDENTIAL_OVERLAP_SQL).fetchall())


def test_every_row_is_on_one_page(spark):
    # 57 rows, most of which share one of two times.
    rows = archive_rows(spark, *[{"id": f"{'aBé'[n % 3]}{n}", "ts": datetime(2026, 4, 20, 10, 0, min(n % 7, 2))} for n in range(57)])
    got = A.archive_pages(rows.repartition(5), limit=10).collect()
    want = sorted(((r.ts, r.id) for r in rows.collect()), reverse=True)
    assert [(r.ts, r.id) for r in sorted(got, key=lambda r: (r.page, r.pos))] == want
    pages = {(r.page, r.next_ts, r.next_id) for r in got}
    assert pages == {(p, *(want[p * 10 - 1] if p < 6 else (None, None))) for p in range(1, 7)}
    assert {r.pos for r in got if r.page == 6} == set(range(1, 8))
    assert A.archive_pages(rows, limit=10, eventid="none").count() == 0
    assert A.archive_pages(rows.limit(20), limit=10).filter("next_id is null").count() == 0  # a full last page has a cursor


def test_hosts_of_odd_addresses(spark):
    texts = [
        "curl -s HTTP://Files.example:8080/i.sh | sh", "wget http://a-b_c.d/x;wget https://A-B_C.d/y", "http:// ftp://", "xhttp://one ftp://two/é",
        "http://ahttp://b", "https://user@host/", "no address", "hTTps://ünicode", "http://1.2.3.4", None, "",
    ]
    want = {}
    for n, text in enumerate(texts):
        for at in re.finditer(r"(?i)(?=(?:https?|ftp)://([A-Za-z0-9._-]+))", text or ""):
            want.setdefault(at[1].lower(), set()).add(n)
    rows = archive_rows(spark, *[{"input": t, "url": texts[0] if t == "" else None, "session": f"s{n}", "shasum": "x"} for n, t in enumerate(texts)])
    got = {r.host: r for r in novelty.payload_hosts(rows).collect()}
    want["files.example"].add(texts.index(""))
    assert {h: r.events for h, r in got.items()} == {h: len(n) for h, n in want.items()}
    assert (got["files.example"].sessions, got["files.example"].payloads) == (2, 1)


def test_intakes_are_merged_by_rank(spark, tmp_path):
    path = f"{tmp_path}/archive"
    # The same id in several intakes; the later copy knows a country that the first one lacks.
    intakes = {
        "log": archive_rows(spark, {"id": "a", "input": "log"}, {"id": "b", "input": "log"}),
        "request": archive_rows(spark, {"id": "b", "input": "req", "geo_country": "NL"}, {"id": "c", "input": "req"}),
        "import": archive_rows(spark, {"id": "c", "input": "imp", "event_date": date(2026, 1, 1)}, {"id": "A", "input": "imp"}),
        "history": archive_rows(spark),
    }
    assert rebuild.merge_intakes(intakes, path) == {"log": 2, "request": 1, "import": 1, "history": 0}
    read = lambda: sorted((r.id, r.input, r.geo_country, r.origin) for r in spark.read.schema(rebuild.REBUILT_SCHEMA_DDL).parquet(path).collect())
    want = [("A", "imp", None, "import"), ("a", "log", None, "log"), ("b", "log", None, "log"), ("c", "req", None, "request")]
    assert read() == want
    assert sum(rebuild.merge_intakes(intakes, path).values()) == 0 and read() == want


def test_reclassified_rows(spark):
    reputation = ("reputation", "AbuseIPDB 80% confidence", "critical", 3)
    stored = archive_rows(
        spark,
        {"id": "moved", "input": "df -h", "attack_id": "T1059.004", "attack_name": "n", "attack_tactic": "t"},
        {"id": "kept", "input": "zzz", "eventid": "cowrie.session.closed", "iocs": [reputation]},
        {"id": "stale", "input": "zzz", "eventid": "cowrie.session.closed", "iocs": [("malware", "gone", "high", None), reputation]},
    )
    again = rebuild.reclassify(stored)
    got = {r.id: r for r in again.collect()}
    assert (got["moved"].attack_id, got["moved"].changed) == ("T1082", True)
    assert [tuple(i) for i in got["kept"].iocs] == [tuple(i) for i in got["stale"].iocs] == [reputation]
    assert (got["kept"].changed, got["stale"].changed) == (False, True)
    assert rebuild.reclassify(again.drop("changed")).filter("changed").count() == 0


def test_snapshot_keeps_failures_and_earlier_answers(spark, tmp_path):
    geo = "src_ip string, status string, country string, city string, as string, isp string, reverse string, hosting boolean, fetched_at timestamp"
    rep = "src_ip string, data struct<abuseConfidenceScore:int,totalReports:int>, fetched_at timestamp"
    t = lambda d: datetime(2026, 1, d)
    first = lookups.first_answers(
        spark.createDataFrame([("a", "fail", None, None, None, None, None, None, t(1)), ("a", "success", "NL", None, None, None, None, True, t(2)),
                               ("b", "success", "FR", "x", "AS1", "i", "", True, t(1))], geo),
        spark.createDataFrame([("a", None, t(1)), ("c", (None, 4), t(2)), ("c", (9, 9), t(3))], rep))
    as_rows = lambda df: {r.src_ip: tuple(r)[1:] for r in df.collect()}
    nothing = (None,) * 6
    want = {"a": (False, *nothing, None, None), "b": (True, "FR", "x", "AS1", "i", "", "hosting", None, None), "c": (None, *nothing, 0, 4)}
    assert as_rows(first) == want
    lookups.write_lookup(first, f"{tmp_path}/one")
    later = lookups.first_answers(
        spark.createDataFrame([("a", "success", "BE", None, None, None, None, None, t(9)), ("c", "success", "DE", None, None, None, None, None, t(9))], geo),
        spark.createDataFrame([("a", (7, 7), t(9)), ("c", (99, 99), t(9))], rep))
    merged = as_rows(lookups.merge_snapshots(lookups.read_snapshot(spark, f"{tmp_path}/one"), later))
    assert merged == {"a": (False, *nothing, 7, 7), "b": want["b"], "c": (True, "DE", None, None, None, None, None, 0, 4)}
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"made unreadable for this test")
    for path in (None, f"{tmp_path}/missing", f"{tmp_path}/bad"):
        assert lookups.read_snapshot(spark, path).count() == 0


def test_posts_are_checked_like_a_reader_would(spark):
    # Made-up posts and sessions.
    events = [("ABCDEF123456", COMMAND, "uname -a", "T1082"), ("abcdef999999", COMMAND, "ls ", None), ("abcdef123456", "other", "w", "T1021"),
              ("zz", COMMAND, "id", "T1033"), (None, COMMAND, "id", "T1033")]
    archive = archive_rows(spark, *[dict(zip(("session", "eventid", "input", "attack_id"), e)) for e in events])
    cites = ["abcdef12", "ABCDEF123456", "abcdef1", "abcdef123456789", "zz", "", None, "é" * 8, "abcdef99"]
    body = [{"type": "commands", "lines": [{"cmd": c} for c in ("uname -a", "uname -a", "ls", "ls ", "w", "", None, "id")]},
            {"type": "attacks", "attacks": [{"id": i} for i in ("T1082", "T1021", "T1033", None)]}, {"type": "commands"}, {"type": "text", "content": "x"}]
    table = [(f"p{n}", json.dumps({"session_id": c}), json.dumps(body)) for n, c in enumerate(cites)]
    table += [("object", "{}", json.dumps(body[0])), ("broken", "{}", "[{"), ("empty", "{}", "[]")]
    want = []
    for n, cite in enumerate(cites):
        own = [e for e in events if cite and len(cite) >= 8 and (e[0] or "").lower().startswith(cite.lower())]
        for c in ("uname -a", "ls", "ls ", "w", "id"):
            want.append((f"p{n}", "command", c, bool(own), any(e[1] == COMMAND and e[2] == c for e in own)))
        for i in ("T1082", "T1021", "T1033"):
            want.append((f"p{n}", "technique", i, bool(own), any(e[3] == i for e in own)))
    got = fact_check.post_fact_check(spark.createDataFrame(table, "id string, findings string, body string"), archive)
    same(got.collect(), want)


def test_run_report_counts_rows_with_a_bad_time_as_kept(spark):
    kind = "cowrie.session.connect"
    raw = log_rows(spark, [
        {"source_file": "a", "eventid": kind}, {"source_file": "a", "eventid": kind, "timestamp": "soon"}, {"source_file": "a", "eventid": None},
        {"source_file": "a", "eventid": kind, "src_ip": "10.0.0.1"}, {"source_file": "b", "eventid": kind, "src_ip": "bad-ip"},
    ])
    got = {r.source_file: tuple(r)[1:] for r in ingest.ingest_run_report(raw).collect()}
    assert got == {"a": (4, 3, 1, 1, 0, 1), "b": (1, 0, 0, 0, 0, 1)}


def test_repaired_places(spark):
    rows = archive_rows(spark, {"id": "a"}, {"id": "b", "geo_city": "Ede"}, {"id": "c", "src_ip": "9.9.x.x"}, {"id": "d", "geo_country": "", "src_ip": "5.6.x.x"})
    reps = spark.createDataFrame([("1.2.x.x", "1.2.3.4"), ("9.9.x.x", "9.9.9.9"), ("5.6.x.x", "5.6.7.8")], "prefix string, rep_ip string")
    answers = spark.createDataFrame([
        ("1.2.3.4", "success", "NL", "Ede", datetime(2026, 1, 1)), ("1.2.3.4", "success", "FR", None, datetime(2026, 2, 1)),
        ("1.2.3.4", "success", "XX", None, datetime(2027, 1, 1)), ("9.9.9.9", "fail", None, None, datetime(2026, 1, 1)),
        ("5.6.7.8", "success", "SE", "Lund", datetime(2026, 1, 1)),
    ], "src_ip string, status string, country string, city string, fetched_at timestamp")
    got = {r.id: (r.geo_country, r.geo_city, r.repaired) for r in E.repair_missing_geo(rows, reps, answers, "2026-04-27T00:00:00Z").collect()}
    assert got == {"a": ("FR", None, True), "b": (None, "Ede", False), "c": (None, None, False), "d": ("SE", "Lund", True)}
