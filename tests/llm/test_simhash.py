"""Fingerprints and groups against a brute-force version."""

import itertools
import random

import xxhash
from rows import documents, odd_texts, prose

from tarpit.llm import simhash


def brute_print(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def test_every_pair_within_three_bits_meets_in_a_table():
    rng = random.Random(2)
    for depth in (0, 1):
        masks = simhash.covering_masks(depth)
        for bits in itertools.chain(itertools.combinations(range(64), 2), (rng.sample(range(64), 3) for _ in range(20_000))):
            assert any(all(not m >> b & 1 for b in bits) for m in masks)


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = odd_texts()
    for _ in range(12):
        base = prose(rng, 300).split()
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    prints = [brute_print(t) for t in texts]
    expected = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, brute_groups(prints)))}
    assert len({e[2] for e in expected}) < len(texts) - 10
    found = simhash.near_duplicate_groups(documents(spark, texts))
    assert {tuple(r) for r in found.collect()} == expected
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 2)  # nearly every shared bucket is split again
    assert {tuple(r) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()} == expected


def test_chains_reach_their_smallest_id(spark):
    ids = list(range(60))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101), (101, 101)], "a bigint, b bigint")
    found = {(r.id, r.root) for r in simhash.connected(links).collect()}
    assert found == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


def test_one_document_of_each_group_stays(spark):
    df = documents(spark, ["a b c d", "A  b c d", "other words here now", None, ""])
    kept = simhash.one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert simhash.one_of_each_group(documents(spark, [])).count() == 0


def test_repeated_rows_and_rows_without_id_leave_one_each(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "quite another text here"), (None, "A b c d"), (None, "only here, no id"), (None, "only here, no id"), (2, None), (3, "")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    left = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert left == [(0, "only here, no id"), (1, "a b c d"), (1, "quite another text here"), (2, "")]
