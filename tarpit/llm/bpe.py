"""Byte-pair encoding as a transducer with bounded lookahead, and its inverse.

A merge can only be prevented by an earlier merge that takes its last symbols
away, so how far a decision can depend on what follows is a property of the
merge list. :func:`sufficient_lookahead` computes that distance. The encoder
reads a piece of text window by window and emits every token that ends at
least that far before the end of what it has read: no later symbol can change
it. Its memory does not grow with the length of a piece.

Decoding feeds the bytes of each id to an incremental UTF-8 decoder, which
keeps the bytes of an unfinished character until the next id completes it.

Results equal those of the ``tokenizers`` library for the same file, which
also does the normalization and the split into pieces.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Characters of the text that is remembered with its ids; beyond that the memory starts afresh.
REMEMBERED_CHARS = 6_000_000
_NEVER = 1 << 40
_SEPARATORS = re.compile("[\x1c-\x1f]")  # Python splits at these, the tokenizers do not
_IDS_PER_STEP = 1 << 16
_ROWS = 1024


def sufficient_lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols after a token decide whether it stays as it is.

    A merge of a and b depends on what follows b in three ways: while a or b
    are formed, and if an earlier merge joins b with what comes next. Merges are
    in order of rank, so each one builds on distances already known.
    """
    def size(token: str) -> int:
        return len(token.removesuffix(suffix)) if suffix else len(token)

    reach: dict[str, int] = {}
    rivals: dict[str, list[int]] = {}  # by left part: how far the merges so far look beyond it
    furthest = 0
    for a, b in merges:
        needed = max(reach.get(a, 0) - size(b), reach.get(b, 0), *rivals.get(b, ()), 0)
        reach[a + b] = max(needed, reach.get(a + b, 0))
        rivals.setdefault(a, []).append(size(b) + reach[a + b])
        furthest = max(furthest, size(b) + reach[a + b])
    return furthest


class Encoder:
    """Texts to token ids, as the tokenizer file says, without special tokens being added."""

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        parsed = json.loads(specification)
        model = parsed["model"]
        library = Tokenizer.from_str(specification)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.lookahead = sufficient_lookahead(merges, self.suffix)
        self.ranks = {(self.vocabulary[a], self.vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = [self.vocabulary[a + b] for a, b in merges]
        self.sizes = {i: len(t.removesuffix(self.suffix)) if self.suffix else len(t) for t, i in self.vocabulary.items()}
        self.window = 2 * (self.lookahead + max(self.sizes.values()))
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.special_text = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        # Where white space leaves no trace, texts can be taken apart at it and their words remembered.
        self.white_is_dropped = self._pieces("a b") == self._pieces("a") + self._pieces("b")
        self.plain_is_lowered = self._pieces("Ab") == ["ab"]
        self.packed = {i: i.to_bytes(4, "little") for i in [*self.vocabulary.values(), *self.special.values()]}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.chars = 0

    def _pieces(self, text: str) -> list[str]:
        """What the merges work on: normalized pieces, one character a byte."""
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(normal)]

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply all merges, the lowest rank and then the leftmost first."""
        ranks = self.ranks
        open_ = [ranks.get(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while open_ and (rank := min(open_)) < _NEVER:
            at = open_.index(rank)
            ids[at : at + 2] = [self.made[rank]]
            del open_[at]
            if at:
                open_[at - 1] = ranks.get((ids[at - 1], ids[at]), _NEVER)
            if at < len(open_):
                open_[at] = ranks.get((ids[at], ids[at + 1]), _NEVER)
        return ids

    def tokens(self, piece: str) -> Iterator[int]:
        """The ids of one piece, each as soon as no later symbol can change it."""
        first, last = 0, len(piece)
        while first < last:
            end = min(first + self.window, last)
            symbols = [self.vocabulary[c] for c in piece[first:end]]
            if end == last:
                symbols[-1] = self.vocabulary[piece[-1] + self.suffix]
            stable = last if end == last else end - self.lookahead
            for token in self._merged(symbols):
                if first + self.sizes[token] > stable:
                    break
                first += self.sizes[token]
                yield token

    def _keep(self, known: dict[str, bytes], text: str, ids: bytes) -> bytes:
        if len(text) < self.window:
            if self.chars > REMEMBERED_CHARS:
                self.words.clear()
                self.pieces.clear()
                self.chars = 0
            known[text] = ids
            self.chars += len(text)
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers, remembered by its text."""
        ids = self.pieces.get(piece)
        return self._keep(self.pieces, piece, b"".join(map(self.packed.__getitem__, self.tokens(piece)))) if ids is None else ids

    def _word(self, word: str) -> bytes:
        """Ids of what stands between white space; words of plain letters need no splitting."""
        if self.plain_is_lowered and word.isascii() and word.isalpha():
            return self._piece(word.lower())
        ids = self.words.get(word)
        return self._keep(self.words, word, b"".join(map(self._piece, self._pieces(word)))) if ids is None else ids

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids; a special token's own text becomes its id."""
        parts = self.special_text.split(text) if self.special_text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.packed[self.special[part]])
            elif self.white_is_dropped and not _SEPARATORS.search(part):
                out.extend(map(self._word, part.split()))
            else:
                out.extend(map(self._piece, self._pieces(part)))
        return b"".join(out)


class Decoder:
    """Token ids back to text, as the tokenizer file says, special tokens included."""

    def __init__(self, specification: str):
        from tokenizers import Tokenizer, pre_tokenizers

        parsed = json.loads(specification)
        library = Tokenizer.from_str(specification)
        tokens = {i: t for t, i in library.get_vocab(with_added_tokens=True).items()}
        kind = (parsed["decoder"] or {}).get("type")
        if kind == "ByteLevel":
            # The alphabet of byte-level tokens: printable bytes stand for themselves, the others follow from U+0100 on.
            alphabet = set(pre_tokenizers.ByteLevel.alphabet())
            plain = [b for b in range(256) if chr(b) in alphabet]
            others = [b for b in range(256) if chr(b) not in alphabet]
            byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
            self.table = {i: bytes(byte[c] for c in t) if set(t) <= alphabet else t.encode() for i, t in tokens.items()}
            self.lead = 0
        elif kind is None:  # tokens as they are, with a space between
            self.table = {i: b" " + t.encode() for i, t in tokens.items()}
            self.lead = 1
        else:
            raise ValueError(f"decoder {kind} is not supported")

    def decode(self, ids: np.ndarray) -> str:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [
            machine.decode(b"".join(map(self.table.__getitem__, ids[at : at + _IDS_PER_STEP].tolist())))
            for at in range(0, len(ids), _IDS_PER_STEP)
        ]
        return ("".join(parts) + machine.decode(b"", True))[self.lead :]


@lru_cache(maxsize=2)
def encoder(specification: str) -> Encoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(specification)


@lru_cache(maxsize=2)
def decoder(specification: str) -> Decoder:
    return Decoder(specification)


def encode_texts(docs: DataFrame, specification: str) -> DataFrame:
    """Token ids of every row: doc_id and token_ids (array<int>).

    Rows stay apart even if they repeat; a null or empty text has no ids.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in _small(batches):
            rows = [own.encode(text or "") for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, rows)]) // 4
            values = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, token_ids array<int>")


def decode_texts(encoded: DataFrame, specification: str) -> DataFrame:
    """Texts of token ids: doc_id, token_ids and text. Null or no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(specification)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = decoder(shared.value)
        for batch in _small(batches):
            rows = batch.column("token_ids")
            texts = [own.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, f"doc_id {kind}, token_ids array<int>, text string")


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that long texts don't pile up in a worker."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield batch.slice(at, _ROWS)
