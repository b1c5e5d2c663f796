"""Playbooks, surges, funnel, returns, feed, follow-up and public release against plain Python over made-up archives."""

import ipaddress
import json
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean, median, pstdev

import pytest
from pyspark.sql import functions as F

from tarpit.operators import archive as A
from tarpit.operators import fact_check, patterns, release
from tarpit.plans import jobs

CONNECT, FAILED, LOGIN, COMMAND, DOWNLOAD = (
    "cowrie.session.connect", "cowrie.login.failed", "cowrie.login.success", "cowrie.command.input", "cowrie.session.file_download")
KEY = "ssh-rsa " + "Ab1+/=" * 10
INPUTS = ["ls", "cd /tmp/.9f3ab2c1 && ls", "cd /tmp/.07dd && ls", f"echo {KEY} >> k", "wget http://Evil.example/x1; chmod 777 x1 && ./x1 now", None, ""]


@pytest.fixture(scope="module")
def rows():
    draw, out = random.Random(4), []
    for n in range(700):
        kind = draw.choice([CONNECT, FAILED, LOGIN, COMMAND, COMMAND, DOWNLOAD])
        ts = datetime(2026, 2, 4) + timedelta(days=min(draw.randint(0, 80), 60), minutes=draw.randint(0, 40))
        session = draw.choice([f"abcdef{s:06}" for s in range(60)] + [None])
        out.append({
            "id": f"e{n:03}", "ts": ts, "event_date": ts.date(), "eventid": kind, "session": session, "src_ip": f"1.{draw.randint(1, 9)}.x.x",
            "sensor": draw.choice(["a", "b"]), "input": draw.choice(INPUTS) if kind == COMMAND else None,
            "shasum": draw.choice(["h1", "h2", "", None]) if kind == DOWNLOAD else None, "username": "root" if kind in (LOGIN, FAILED) else None,
        })
    return out


@pytest.fixture(scope="module")
def archive(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in A.ARCHIVE_COLUMNS) for r in rows], A.ARCHIVE_SCHEMA_DDL).repartition(6).checkpoint()


def monday(ts):
    return ts.date() - timedelta(days=ts.weekday())


def compare(got, want):
    rounded = lambda row: tuple(round(v, 9) if isinstance(v, float) else v for v in row)
    assert sorted(map(rounded, got.collect()), key=str) == sorted(map(rounded, want), key=str) and want


def test_playbooks(archive, rows):
    def template(text):
        text = re.sub(r"[A-Za-z0-9+/=]{40,}", "*", text)
        return re.sub(r"[A-Za-z0-9]+", lambda m: "#" if re.search("[0-9]", m[0]) else m[0], text)

    sessions = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["ts"], r["id"])):
        if r["eventid"] == COMMAND and r["input"] is not None and r["session"]:
            sessions[r["session"]].append(r)
    books = defaultdict(list)
    for own in sessions.values():
        books["\n".join(template(r["input"]) for r in own)].append(own)
    want = []
    for script, groups in books.items():
        every = [r for own in groups for r in own]
        want.append((script, len(groups), len({r["src_ip"] for r in every}), len({r["sensor"] for r in every}), min(r["ts"] for r in every), max(r["ts"] for r in every)))
    compare(patterns.attack_playbooks(archive), want)


def test_surges(archive, rows):
    days = defaultdict(set)
    for r in rows:
        values = [("username", r["username"]), ("command", r["input"]), ("payload", r["shasum"])]
        for kind, value in values:
            if value and r["session"]:
                days[kind, value, r["ts"].date()].add(r["session"])
    start, want = min(r["ts"] for r in rows).date() + timedelta(days=28), []
    for (kind, value, day), sessions in days.items():
        before = [len(days.get((kind, value, day - timedelta(days=n)), ())) for n in range(1, 29)]
        if day >= start and len(sessions) >= 2 and len(sessions) > mean(before) + 3 * pstdev(before):
            want.append((kind, value, day, len(sessions), float(mean(before)), pstdev(before)))
    compare(patterns.attack_surges(archive, min_sessions=2), want)


def test_funnel(archive, rows):
    kinds = [(CONNECT,), (FAILED, LOGIN), (LOGIN,), (COMMAND,), (DOWNLOAD,)]
    times, sizes = defaultdict(list), Counter()
    for session in {r["session"] for r in rows} - {None}:
        at = start = None
        for stage, types in enumerate(kinds, 1):
            after = [r["ts"] for r in rows if r["session"] == session and r["eventid"] in types and (at is None or r["ts"] >= at)]
            if not after:
                break
            at = min(after)
            start = start or at
            times[monday(start), stage].append((at - start).total_seconds())
    weeks = {week for week, _ in times}
    want = []
    for week in weeks:
        for stage in range(1, 6):
            own = times.get((week, stage), [])
            want.append((week, stage, len(own), len(own) / len(times[week, 1]), float(median(own)) if own else None))
    compare(patterns.intrusion_funnel(archive), want)


def test_returns(archive, rows):
    first, seen = {}, defaultdict(set)
    for r in rows:
        first[r["src_ip"]] = min(first.get(r["src_ip"], monday(r["ts"])), monday(r["ts"]))
    for r in rows:
        seen[first[r["src_ip"]], monday(r["ts"])].add((r["src_ip"], r["session"]))
    want, last = [], monday(max(r["ts"] for r in rows))
    for cohort, size in Counter(first.values()).items():
        for age in range((last - cohort).days // 7 + 1):
            here = seen.get((cohort, cohort + timedelta(weeks=age)), set())
            active = len({ip for ip, _ in here})
            want.append((cohort, age, size, active, active / size, len({s for _, s in here if s})))
    compare(patterns.returning_sources(archive), want)


def test_feed(archive, rows):
    now, named = datetime(2026, 4, 10), defaultdict(list)
    for r in rows:
        if r["ts"] < now:
            found = {("payload", r["shasum"])} if r["shasum"] else set()
            found |= {("host", h.lower()) for h in re.findall(r"http://([A-Za-z0-9._-]+)", r["input"] or "")}
            found |= {("ssh_key", k) for k in re.findall(r"ssh-rsa ([A-Za-z0-9+/=]+)", r["input"] or "")}
            for i in found:
                named[i].append(r)
    want = []
    for i, own in named.items():
        held = [any(at - timedelta(days=30) <= r["ts"] < at for r in own) for at in (now, now - timedelta(days=7))]
        if any(held):
            status = {(True, False): "new", (False, True): "expired", (True, True): "kept"}[tuple(held)]
            want.append((*i, status, min(r["ts"] for r in own), max(r["ts"] for r in own), len({r["session"] for r in own} - {None}), len({r["src_ip"] for r in own})))
    compare(release.indicator_feed(archive, "2026-04-10T00:00:00Z"), want)


def test_followup(spark, archive, rows):
    posts = [("a", datetime(2026, 3, 1), "ABCDEF000001"), ("b", datetime(2026, 2, 1), "abcdef00000"), ("c", datetime(2026, 3, 1), "abcdef9999"), ("d", datetime(2026, 3, 1), "abc"),
             ("e", datetime(2027, 1, 1), "abcdef000002")]
    traits_of = lambda r: {v for v in (r["shasum"], r["input"] if len(r["input"] or "") >= 40 else None) if v is not None}
    want = []
    for post, created, cite in posts:
        cited = {r["session"] for r in rows if len(cite) >= 8 and (r["session"] or "").startswith(cite.lower())}
        traits = set().union(*(traits_of(r) for r in rows if r["session"] in cited)) if cited else set()
        later = [r for r in rows if r["ts"] > created and r["session"] and r["session"] not in cited and traits_of(r) & traits]
        if cited:
            want.append((post, len(traits), len({r["session"] for r in later}), len({r["src_ip"] for r in later}), max((r["ts"] for r in later), default=None)))
    table = spark.createDataFrame([(p, t, json.dumps({"session_id": c})) for p, t, c in posts], "id string, created_at timestamp, findings string")
    compare(fact_check.post_followup(table, archive), want)


def test_addresses_in_texts(spark):
    given = {
        "198.51.100.7:8080": "198.51.x.x:8080", "1.2.3.4.5": "1.2.x.x.5", "999.1.1.1000 1.2.3": "999.1.x.x 1.2.3", "std::cout": "std:x:x:x:x:x:x:xout",
        "http://[2001:db8::1]/": "http://[2001:x:x:x:x:x:x:x]/", "12:34:56": "12:34:56", None: None, "": "",
    }
    draw = random.Random(3)
    for _ in range(2000):  # runs of hex digits and colons, valid or not
        run = ":".join(draw.choice(["a1", "F", "0", "1234", "9", draw.choice(["", "12345"])]) for _ in range(draw.randint(2, 9)))
        try:
            ipaddress.IPv6Address(run)
            given[f"<{run}>"] = f"<{run.split(':')[0]}:x:x:x:x:x:x:x>"
        except ValueError:
            given[f"<{run}>"] = f"<{run}>"
    assert sum(":x:x" in (v or "") for v in given.values()) > 100
    once = spark.createDataFrame([(t,) for t in given], "t string").select("t", release.mask_addresses(F.col("t")).alias("m"))
    assert {r.t: r.m for r in once.collect()} == given
    assert once.filter(~release.mask_addresses(F.col("m")).eqNullSafe(F.col("m"))).count() == 0


def test_published_drafts_stay_in_one_table(spark, sf001, tmp_path):
    table = f"{tmp_path}/posts"
    spark.read.parquet(f"{sf001}/posts.parquet").write.parquet(table)
    before = spark.read.parquet(table).count()
    published = jobs.publish_drafts(spark, sf001, table).count()
    jobs.publish_drafts(spark, sf001, table)
    assert published > 0 and spark.read.parquet(table).count() == before + published
