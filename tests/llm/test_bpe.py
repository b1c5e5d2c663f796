"""Byte-pair encoding against the tokenizers library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarpit.llm import bpe, jobs
from tarpit.llm.encoding import specification

ODD = [
    "", " ", "x", "I'LL do 12345 things", " lead\n\n trail  ", "<|endoftext|> a<|startoftext|>b <|endoftext|",
    "x\x1cy\x85z\xa0w　İstanbul ǅ ﬀ é é", "👩‍👩‍👧‍👦 x​", "日本語" * 500, "a" * 3000, "ab" * 2000, "\x00\x01",
]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(file):
    spec = specification(file)
    library, encoder, decoder = Tokenizer.from_str(spec), bpe.Encoder(spec), bpe.Decoder(spec)
    draw = random.Random(7)
    long = ["".join(draw.choice(letters) for _ in range(9000)) for letters in ("mojabicyclethe", "aeiou", "xy")]
    for text in ODD + long:
        want = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(encoder.encode(text), "<u4")
        assert ids.tolist() == want, text[:40]
        assert decoder.decode(ids) == library.decode(want, skip_special_tokens=False), text[:40]


def test_lookahead_of_a_worked_merge_list():
    # After "a", the pair (a, b) forms unless "bc" is made first; that takes "c", and "cd" would take that away before.
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert bpe.sufficient_lookahead([("a", "b"), ("b", "c")]) == 1


def test_tokens_of_a_long_piece_come_before_its_end():
    encoder = bpe.Encoder(specification("word_bpe_49k.json"))

    class Counted(str):
        furthest = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Counted.furthest = max(Counted.furthest, at.stop)
            return str.__getitem__(self, at)

    next(encoder.tokens(Counted("the" * 100_000)))
    assert Counted.furthest <= encoder.window


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "two words", "c"), (3, "same", "d"), (3, "same", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    spec = specification("word_bpe_49k.json")
    found = bpe.decode_texts(bpe.encode_texts(docs, spec), spec).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids), r.text) for r in found) == [
        (0, 2, "two</w> words</w>"), (1, 0, ""), (2, 0, ""), (3, 1, "same</w>"), (3, 1, "same</w>"),
    ]
    assert bpe.encode_texts(docs.limit(0), spec).count() == 0


def test_digests_of_all_documents(spark, sf001):
    import hashlib

    library = Tokenizer.from_str(specification("word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = jobs.round_trips(spark, sf001).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), text)]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *want]
