"""Exact round trips of the range coder and of token files."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, odd_texts
from tokenizers import Tokenizer

from tarpit.llm.encoding import specification
from tarpit.llm.range_coder import decode_ids, encode_ids
from tarpit.llm.token_files import read_token_files, token_manifest, write_token_files


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**31 - 1)), max_size=90), st.integers(1, 40))
def test_any_ids_come_back(ids, block):
    assert decode_ids(encode_ids(np.array(ids, np.int64), block), len(ids), block).tolist() == ids


def test_repetition_is_compressed_and_damage_is_found():
    rng = np.random.default_rng(1)
    phrase = rng.integers(0, 50_000, 40)
    ids = np.tile(phrase, 300)
    blocks = encode_ids(ids)
    assert (decode_ids(blocks, len(ids)) == ids).all()
    assert sum(map(len, blocks)) * 8 < 2 * len(ids)
    assert (decode_ids(blocks[1:2], 2048) == ids[2048:4096]).all()  # a block decodes alone
    bad = bytearray(blocks[2])
    bad[9] ^= 4
    with pytest.raises(ValueError):
        decode_ids([*blocks[:2], bytes(bad), *blocks[3:]], len(ids))


def test_files_give_back_every_document(spark, tmp_path):
    texts = odd_texts()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    write_token_files(documents(spark, texts).repartition(3), f"{tmp_path}/t", specification("byte_bpe_50k.json"), segment_ids=500)
    expected, start = [], 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_manifest(spark, f"{tmp_path}/t").collect())) == expected
    assert {r.doc_id: zlib.crc32(r.ids) for r in read_token_files(spark, f"{tmp_path}/t").collect()} == {e[0]: e[3] for e in expected}
    write_token_files(documents(spark, []), f"{tmp_path}/none", specification("byte_bpe_50k.json"))
    assert token_manifest(spark, f"{tmp_path}/none").count() == 0
