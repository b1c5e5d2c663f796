"""Waves of activity and overlapping credential lists against plain Python."""

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from tarpit.operators.wordlists import shared_wordlists
from tarpit.plans import inputs

LOGIN, FAILED, COMMAND = "cowrie.login.success", "cowrie.login.failed", "cowrie.command.input"


def walked(rows, gap=30):
    """Waves from one walk over each source's events in time order."""
    by_source, found = defaultdict(list), []
    for r in rows:
        by_source[r.src_ip].append(r)
    for source, own in by_source.items():
        own.sort(key=lambda r: r.ts)
        cuts = [0, *(i for i in range(1, len(own)) if own[i].ts - own[i - 1].ts > timedelta(minutes=gap)), len(own)]
        for a, b in itertools.pairwise(cuts):
            wave = own[a:b]
            found.append((source, wave[0].ts, wave[-1].ts, len(wave), len({r.session for r in wave} - {None}),
                          len({r.sensor for r in wave} - {None}), sum(r.eventid == LOGIN for r in wave)))
    return sorted(found)


def overlapping(rows, least, overlap):
    lists = defaultdict(set)
    for r in rows:
        if r.eventid in (LOGIN, FAILED) and r.username is not None:
            lists[r.src_ip].add((r.username, r.password_hash))
    lists = {s: c for s, c in lists.items() if len(c) >= least}
    pairs = ((a, b, len(lists[a] & lists[b]), len(lists[a] & lists[b]) / len(lists[a] | lists[b])) for a, b in itertools.combinations(sorted(lists), 2))
    return [p for p in pairs if p[3] >= overlap]


@pytest.mark.parametrize("overlap", [0.1, 0.3, 0.75, 1.0])
def test_wordlists_equal_all_pairs(spark, overlap):
    draw, rows = random.Random(7), []
    words = [(f"user{n}", p) for n in range(40) for p in ("a***b", None)] + [("u", ""), ("u", None), ("", "x"), ("1:u", "=")]
    books = [draw.sample(words, draw.randint(4, 30)) for _ in range(6)]
    for source in range(60):
        own = set(draw.choice(books)[: draw.randint(3, 30)]) | set(draw.sample(words, draw.randint(0, 4))) | {("root", "r***t")}
        rows += [(f"{source}.7.x.x", draw.choice([LOGIN, FAILED]), *c) for c in own for _ in range(draw.randint(1, 2))]
    rows += [("99.1.x.x", LOGIN, None, "x"), ("99.1.x.x", COMMAND, "root", "x")]
    archive = spark.createDataFrame(rows, "src_ip string, eventid string, username string, password_hash string")
    want = overlapping(archive.collect(), 5, overlap)
    assert len(want) > (3 if overlap == 1 else 50)
    assert sorted(map(tuple, shared_wordlists(archive, min_overlap=overlap).collect())) == want


def shuffled_rows(df):
    """Rows written to shuffles by the last stage plan of a DataFrame that has been collected."""
    def walk(plan):
        if "AdaptiveSparkPlan" in plan.nodeName():
            return walk(plan.executedPlan())
        if "QueryStage" in plan.nodeName():
            return walk(plan.plan())
        found = plan.metrics().get("shuffleRecordsWritten")
        below = plan.children()
        return (found.get().value() if found.isDefined() else 0) + sum(walk(below.apply(i)) for i in range(below.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_pairs_of_long_wordlists_are_not_moved_row_by_row(spark):
    """Made-up credentials: each of 80 sources shares half its list of 200 with every other: 3,160 pairs with 100 credentials each."""
    rows = [(f"{s}.7.x.x", LOGIN, f"user{n if n < 100 else 1000 * s + n}", None) for s in range(80) for n in range(200)]
    found = shared_wordlists(spark.createDataFrame(rows, "src_ip string, eventid string, username string, password_hash string"))
    assert {(r.shared, r.overlap) for r in found.collect()} == {(100, 1 / 3)}
    assert shuffled_rows(found) < 10 * len(rows)


def test_wordlists_of_the_archive(spark, sf001):
    archive = inputs.archive(spark, sf001)
    want = overlapping(archive.select("src_ip", "eventid", "username", "password_hash").collect(), 5, 0.3)
    assert sorted(map(tuple, shared_wordlists(archive).collect())) == want
    assert shared_wordlists(archive.limit(0)).count() == 0
