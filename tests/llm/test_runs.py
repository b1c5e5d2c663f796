"""Periodic runs against a search of every period at every place."""

import hashlib
import random

import numpy as np

from tarpit.llm import runs


def every_run(words, min_length=24, min_exponent=3):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(draw):
    """Made-up word numbers: random stretches, runs, and runs whose period itself repeats."""
    words, letters = [], draw.choice([1, 2, 3, 5, 50])
    for _ in range(draw.randint(0, 5)):
        period = draw.choice([1, 2, 5, 7, 8, 9, 12, 15, 16, 17, 31, 33, 40, 63, 64, 65, 70])
        unit = [draw.randint(0, letters) for _ in range(period)]
        if draw.random() < 0.4:
            unit = ([draw.randint(0, letters) for _ in range(draw.randint(1, 3))] * period)[: period - 1] + [99]
        words += (unit * 6)[: draw.randint(0, 5 * period)]
        words += [draw.randint(0, letters) for _ in range(draw.choice([0, 1, 30]))]
    return words


def test_all_runs_are_found():
    draw = random.Random(11)
    texts = [repetitive_words(draw) for _ in range(400)]
    want = [every_run(words) for words in texts]
    assert sum(map(len, want)) > 400
    assert [runs.find_runs(np.array(words, np.int64)) for words in texts] == want
    # The same texts searched together.
    assert runs.runs_of_texts([[str(w).encode() for w in words] for words in texts], 24, 3) == want


def test_summary_with_odd_rows(spark):
    rows = [
        (1, "a b c " * 10, "x"), (2, None, "x"), (3, "", "x"), (None, "z " * 30, "x"), (4, "one two three", "x"),
        (5, "p q " * 12 + "r " * 24, "x"), (5, "p q " * 12 + "r " * 24, "y"),  # equal exponents differ: 12 and 24
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = {r.doc_id: r for r in runs.run_summary(runs.periodic_runs(docs)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][1:] == (1, 0, 30, 3, 10_000, digest("0,30,3\n"), digest("a b c"))
    assert found[None][1:] == (1, 0, 30, 1, 30_000, digest("0,30,1\n"), digest("z"))
    assert found[2][1:] == found[3][1:] == (0, None, None, None, None, digest(""), digest(""))
    assert found[4][-1] == digest("one two three")
    assert found[5][1:6] == (2, 24, 24, 1, 24_000) and found[5][-1] == digest("p q r")
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_strongest_run_is_compared_exactly(spark):
    kind = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    rows = [(1, [(0, 3_000_001, 1_000_000), (5, 3_000_002, 1_000_000), (9, 6_000_004, 2_000_000)], "")]
    best = runs.run_summary(spark.createDataFrame(rows, kind)).first()
    assert (best.start, best.length, best.exponent_milli) == (5, 3_000_002, 3_000)
