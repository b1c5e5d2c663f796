"""Token counts against plain greedy matching; sharding laws and balance."""

import random
import zlib
from collections import Counter

from rows import documents, odd_texts

from tarpit.llm.sharding import Shard, even_tree, shard_manifest, shard_of
from tarpit.llm.token_counts import PieceCounter, count_tokens, sentencepiece_vocabulary


def greedy(word, vocabulary):
    n = 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in vocabulary), 0)
        word, n = word[size or 1 :], n + (1 if size else len(word[0].encode()))
    return n


def test_automaton_counts_as_greedy_matching_does():
    rng = random.Random(5)
    for _ in range(300):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 12))}
        counter = PieceCounter(vocabulary)
        for _ in range(30):
            word = "".join(rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randint(1, 14)))
            assert counter.count(word) == greedy(word, vocabulary), (word, vocabulary)


def test_uncovered_characters_count_as_bytes():
    counter = PieceCounter(["▁", "ab", "abcd", "x"])
    assert [counter.count(w) for w in ("▁ab", "▁é", "▁ab😀ab", "abcx", "日本語", "")] == [2, 3, 7, 3, 9, 0]


def test_counts_of_whole_documents(spark):
    vocabulary = set(sentencepiece_vocabulary())
    texts = odd_texts()
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents(spark, texts), vocabulary).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert found[i] == (len(words), sum(greedy("▁" + w, vocabulary) for w in words))
    assert count_tokens(documents(spark, []), ["a"]).count() == 0


def test_manifest_sizes_slots_and_growth(spark):
    texts = odd_texts() * 20
    rows = shard_manifest(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 16)
    held = Counter(r.shard for r in rows)
    assert set(held) == set(range(16)) and max(held.values()) < 2 * len(rows) / 16
    assert 0 < sum(r.grown_shard == 16 for r in rows) < 3 * len(rows) / 17
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(16) for i in range(held[s])]
    assert shard_manifest(documents(spark, [])).count() == 0


def test_weight_change_moves_rows_only_around_its_subtree(spark):
    keys = spark.range(4000).withColumnRenamed("id", "k")
    tree = even_tree(8, per_rack=2)
    heavier = [Shard(s.region, s.rack, s.number, 3.0 if s.number == 5 else 1.0) for s in tree]
    region = {s.number: s.region for s in tree}
    moved = shard_of(shard_of(keys, tree, "k", "a"), heavier, "k", "b").where("a <> b").collect()
    assert moved
    assert all(region[r.b] == "region1" for r in moved)
    # Within the region that grew, rows that were there before go only to the rack and shard that grew.
    assert all(r.b in (4, 5) for r in moved if r.a in (6, 7))
    assert all(r.b == 5 for r in moved if r.a == 4)


def test_repeated_and_missing_keys_get_their_own_slots(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (3, None), (3, None), (3, "b")], "doc_id bigint, text string")
    rows = shard_manifest(df).collect()
    assert len(rows) == 5 and len({(r.shard, r.slot) for r in rows}) == 5
