"""Token counts by a linear longest-match automaton.

Greedy word-piece tokenization takes the longest vocabulary piece at each
place of a word. The vocabulary is held as a trie. Where a character does not
continue the current path, the failure link leads to the longest rest that can
still go on, and a count stored with the link says how many pieces are popped
on the way. Each character is read once and no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

WORD_START = "▁"
# Words whose counts a task remembers; it starts afresh beyond that.
REMEMBERED = 500_000


def _bytes(char: str) -> int:
    return len(char.encode("utf-8", "surrogatepass"))


class PieceCounter:
    """Counts greedy longest-match pieces of a word.

    A character that no piece covers counts as its UTF-8 bytes, one token each.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = {0}
        for piece in vocabulary:
            at = 0
            for char in piece:
                step = self.next[at].get(char)
                if step is None:
                    step = self.next[at][char] = len(self.next)
                    self.next.append({})
                at = step
            ends.add(at)
        # fail[v]: where to go on once pops[v] tokens are taken off v's path; -1 at the root only.
        self.fail = [-1] * len(self.next)
        self.pops = [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                if node in ends:
                    self.fail[node], self.pops[node] = 0, 1
                else:
                    back, pops = self.fail[parent], self.pops[parent]
                    while back >= 0 and char not in self.next[back]:
                        pops += self.pops[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[node], self.pops[node] = self.next[back][char], pops
                    else:
                        self.fail[node], self.pops[node] = 0, pops + _bytes(char)
                queue.append(node)

    def count(self, word: str) -> int:
        at = total = 0
        for char in word:
            while at and char not in self.next[at]:
                total += self.pops[at]
                at = self.fail[at]
            if char in self.next[at]:
                at = self.next[at][char]
            else:
                total += _bytes(char)
        while at:
            total += self.pops[at]
            at = self.fail[at]
        return total


class _Remembered(dict):
    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = self.counter.count(WORD_START + word)
        return found


def sentencepiece_vocabulary(path: str | None = None) -> list[str]:
    """The text pieces of a SentencePiece model; by default the 32k model in $TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Per row: doc_id, n_words, n_tokens of the whole text.

    Words are separated by white space and begin with the word-start mark of
    the vocabulary. Null and empty texts have none. Rows are independent.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Remembered(shared.value)
        for frame in frames:
            words = [(text or "").split() for text in frame["text"]]
            frame["n_words"] = [len(w) for w in words]
            frame["n_tokens"] = [sum(map(known.__getitem__, w)) for w in words]
            yield frame[["doc_id", "n_words", "n_tokens"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(counted, f"doc_id {kind}, n_words bigint, n_tokens bigint")
