"""Benchmark overlap, shared lines and language profiles against plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts, prose

from tarpit.llm import decontamination, language, line_dedup

UPPER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


@pytest.mark.parametrize("shortest, few", [(1, 1000), (1, 0), (4, 1000), (12, 1000)])
def test_overlap_equals_brute_force(spark, monkeypatch, shortest, few):
    monkeypatch.setattr(decontamination, "FEW_SHORT", few)
    rng = random.Random(shortest)
    items = [(i, prose(rng, rng.randint(shortest, 40))) for i in range(12)] + [(90, None), (91, "-- !"), (92, None)]
    items.append((93, items[0][1]))
    texts = odd_texts() + [f"{prose(rng, 30)}\n{t.upper()}. {prose(rng, 9)}" for _, t in items[:12]] + [items[3][1][:60]]
    expected = []
    for i, text in enumerate(texts):
        doc, hit, found = words(text), set(), set()
        for item, content in items:
            w = words(content)
            n = min(10, len(w))
            for run in {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else ():
                for at in range(len(doc) - n + 1):
                    if tuple(doc[at : at + n]) == run:
                        hit.update(range(at, at + n))
                        found.add(str(item))
        expected.append((i, len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts)
    assert sorted(map(tuple, decontamination.contamination_report(docs, benchmark).collect())) == expected
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [e[0] for e in expected if not e[5]]
    assert decontamination.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_shared_lines_equal_brute_force(spark):
    rng = random.Random(8)
    shared = [prose(rng, 8) for _ in range(6)] + ["short line", "Straße ÜBER alles und noch mehr"]
    texts = odd_texts()
    for _ in range(30):
        lines = [prose(rng, 6) for _ in range(3)] + [f" {x.upper() if rng.random() < 0.3 else x}\t" for x in rng.choices(shared, k=4)]
        rng.shuffle(lines)
        texts.append("\n".join(lines))

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(UPPER)

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sum(e[2] for e in expected) > 20
    assert sorted(map(tuple, line_dedup.line_report(documents(spark, texts)).collect())) == expected
    assert line_dedup.line_report(documents(spark, [])).count() == 0
    named = documents(spark, texts).withColumns({"n_lines": F.lit(99), "n_dropped": F.lit("own")})
    kept = line_dedup.without_shared_lines(named)
    assert kept.columns == named.columns
    assert [tuple(r) for r in kept.select("n_lines", "n_dropped").distinct().collect()] == [(99, "own")]


def test_rows_repeated_under_one_id_are_one_document(spark):
    line = "a line of more than twenty characters"
    docs = documents(spark, [line] * 3)
    two = docs.where("doc_id < 2").unionByName(docs.where("doc_id = 0"))
    assert {r.n_dropped for r in line_dedup.line_report(two).collect()} == {0}
    nameless = two.where("doc_id = 0").selectExpr("cast(null as bigint) doc_id", "text")
    found = line_dedup.line_report(docs.where("doc_id < 2").select("doc_id", "text").unionByName(nameless)).collect()
    assert {(r.doc_id, r.n_dropped) for r in found} == {(0, 1), (1, 0), (None, 0)}


def test_runs_are_merged_by_level(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(i, 7, 7), (i, i, 8)], "doc_id bigint, h1 bigint, h2 bigint"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.h1, r.docs, r.last_id) for r in runs.totals().collect() if r.h2 == 7} == {(7, 5, 4)}


def test_copies_of_a_text_count_once_in_a_profile(spark):
    df = documents(spark, ["aaa bbb"] + ["zz"] * 50 + ["aaa bb"])
    assert language.learn_profiles(df, rows=52)["en"][:2] == [ord("a"), ord("b")]


def test_profiles_tell_languages_apart(spark):
    rng = random.Random(9)
    langs = [rng.choice(["en", "de"]) for _ in range(400)]
    df = documents(spark, [prose(rng, rng.randint(8, 40), x) for x in langs] + [None, "", "12 345 !?"], [*langs, "en", "en", None])
    found = language.languages(df).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(held) > 90
    assert sum(r.lang_pred == langs[r.doc_id] for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert {(r.lang_pred, r.score) for r in found if r.doc_id >= 400} == {("und", 0.0)}
    # Made up for the test: encoded data, and a language without a profile.
    other = documents(spark, ["4f2a9c" * 60, "кошка сидит на окне и смотрит на улицу"], [None, None])
    every = df.unionByName(other.withColumn("doc_id", F.col("doc_id") + 1000))
    assert {r.doc_id for r in language.with_language(every).collect()} == set(range(400))
    german = {r.doc_id for r in found if r.lang_pred == "de"}
    assert {r.doc_id for r in language.with_language(every, ["de"]).collect()} == german
    assert language.languages(df.limit(0)).count() == 0
