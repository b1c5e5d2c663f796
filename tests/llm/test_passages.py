"""Repeated passages: planted ones are found, clean documents stay out."""

import itertools
import random

from rows import documents, odd_texts

from tarpit.llm import passages


def unique(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n)]


def test_best_chain_equals_brute_force():
    rng = random.Random(1)
    cost, words = passages.GAP_COST, passages.SEED_WORDS
    for _ in range(60):
        places, sources = rng.sample(range(150), 7), rng.choices(range(150), k=7)

        def value(chain):
            steps = zip(chain, chain[1:])
            gaps = sum(places[b] - places[a] + sources[b] - sources[a] - 2 * words for a, b in steps)
            return words * len(chain) - cost * gaps

        rising = (
            c for n in range(1, 8) for s in itertools.combinations(range(7), n)
            if (c := sorted(s, key=lambda i: places[i])) and all(sources[a] < sources[b] for a, b in zip(c, c[1:]))
        )
        assert abs(value(passages.chains(places, sources)[0]) - max(map(value, rising))) < 1e-9


def test_planted_passages_are_found(spark):
    rng = random.Random(2)
    passage = unique(rng, 80)
    edited = [w if i % 17 else "changed" for i, w in enumerate(passage)]
    del edited[40]
    texts = [unique(rng, 200) for _ in range(12)]
    texts[2][50:50] = passage
    texts[5][10:10] = passage
    texts[7][90:90] = edited
    texts[9][0:0] = passage[:40]  # too short
    texts = [" ".join(t) for t in texts] + [None, "", " ".join(passage[:30])]
    rows = {r.doc_id: r for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert set(rows) == {5, 7}
    assert {r.source_id for r in rows.values()} == {2}
    assert (rows[5].start_word, rows[5].end_word, rows[5].source_start, rows[5].similarity) == (10, 90, 50, 1.0)
    assert abs(rows[7].start_word - 90) < 4 and abs(rows[7].end_word - 169) < 4 and 0.8 <= rows[7].similarity < 1


def test_alignment_goes_on_over_words_left_out_or_added():
    rng = random.Random(5)
    passage, other, known = unique(rng, 60), unique(rng, 80), passages._WordHash()
    for edited in ([w for i, w in enumerate(passage) if i not in (12, 47)], passage[:12] + ["added"] + passage[12:47] + ["more"] + passage[47:]):
        a, b = (passages.word_hashes(" ".join(t).encode(), known) for t in (other[:40] + edited + other[40:], passage))
        middle = 40 + edited.index(passage[30])
        assert passages.align(a, b, [middle], [30]) == (40, 40 + len(edited), 0, 60, min(len(edited), 60))


def test_copies_name_their_first_document(spark):
    texts = odd_texts() + [" ".join(unique(random.Random(3), 70))] * 30
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    first = len(texts) - 30
    assert {(r.doc_id, r.source_id) for r in rows if r.doc_id >= first} == {(i, first) for i in range(first + 1, first + 30)}
    assert passages.repeated_passages(documents(spark, [])).count() == 0


def test_edited_passages_are_found(spark):
    """Passages of 50 to 80 words with 5, 10 and 15 % of the words changed at random, and one with every eighth changed."""
    rng = random.Random(4)
    first, later = [], []
    for share in [0.05, 0.1, 0.15] * 40:
        passage = unique(rng, rng.randint(50, 80))
        edits = set(rng.sample(range(1, len(passage) - 1), int(share * len(passage))))
        first.append(unique(rng, 60) + passage + unique(rng, 60))
        later.append(unique(rng, 90) + [unique(rng, 1)[0] if i in edits else w for i, w in enumerate(passage)] + unique(rng, 30))
    passage = unique(rng, 60)
    first.append(unique(rng, 60) + passage)
    later.append([w if i % 8 != 7 else "changed" for i, w in enumerate(passage)] + unique(rng, 60))
    rows = passages.repeated_passages(documents(spark, [" ".join(t) for t in first + later])).collect()
    found = {r.doc_id - len(first) for r in rows if r.doc_id - r.source_id == len(first)}
    missed = [sum(i not in found for i in range(k, 120, 3)) for k in range(3)]
    assert len(rows) == len(found) and 120 in found
    assert missed[0] == 0 and missed[1] <= 1 and missed[2] <= 4, missed


def test_a_passage_of_lines_known_from_elsewhere_is_found(spark):
    rng = random.Random(6)
    x, y = unique(rng, 35), unique(rng, 35)
    parts = [x, y, x[-12:] + y[:12], x + y, x + y, x[-25:] + y[:25]]
    texts = [" ".join(unique(rng, 30) + part + unique(rng, 30)) for part in parts]
    rows = passages.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in rows} == {(4, 3, 30, 100), (5, 3, 30, 80)}


def test_edited_passages_of_parts_known_from_elsewhere_are_found(spark):
    """Every part of a passage stands in an earlier document already, but only two documents have nearly all of it."""
    rng = random.Random(7)
    parts, first, later = [], [], []
    for share in [0.05, 0.1] * 30:
        passage = unique(rng, 70)
        parts += [unique(rng, 20) + part + unique(rng, 20) for part in (passage[:35], passage[35:])]
        edits = set(rng.sample(range(1, 69), int(share * 70)))
        first.append(unique(rng, 30) + passage + unique(rng, 30))
        later.append(unique(rng, 50) + [unique(rng, 1)[0] if i in edits else w for i, w in enumerate(passage)] + unique(rng, 10))
    rows = passages.repeated_passages(documents(spark, [" ".join(t) for t in parts + first + later])).collect()
    found = {r.doc_id - len(parts) - 60 for r in rows if r.doc_id - r.source_id == 60}
    missed = [sum(i not in found for i in range(k, 60, 2)) for k in range(2)]
    assert len(rows) == len(found) and missed[0] == 0 and missed[1] <= 1, missed
