"""Token ids of whole texts, with each distinct word encoded once per worker process.

The tokenizers used here split text before white space and after letters, so a
text's ids are those of its words (each with the white space before it) in a row. Words repeat far more
often than not, and a remembered word costs a lookup. Texts with white space
other than the ASCII kinds go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# Latin letters, without U+0130: its lower case ends in a mark that is no letter.
_LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# White space with the letters after it, where something plain follows; else all up to the next white space.
WORD = re.compile(
    rf"[ \t\n\r\x0b\x0c]*+[{_LETTER}]++(?=[\x00-\x7f]|\Z)|[ \t\n\r\x0b\x0c]*[^ \t\n\r\x0b\x0c]+|[ \t\n\r\x0b\x0c]+"
)
OTHER_WHITE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
# Characters of the words that are remembered; beyond that the memory starts afresh.
REMEMBERED_CHARS = 6_000_000


class TextEncoder:
    """Encodes texts as bytes: little-endian unsigned 32-bit ids."""

    def __init__(self, specification: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(specification)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def _fresh(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [[] if OTHER_WHITE.search(t or "") else WORD.findall(t or "") for t in texts]
        if self.chars > REMEMBERED_CHARS:
            self.known, self.chars = {}, 0
        new = list({w for row in words for w in row if w not in self.known})
        self.known.update(zip(new, self._fresh(new)))
        self.chars += sum(map(len, new))
        return [
            b"".join(map(self.known.__getitem__, row)) if row or not text else self._fresh([text])[0]
            for row, text in zip(words, texts)
        ]


@lru_cache(maxsize=2)
def text_encoder(specification: str) -> TextEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return TextEncoder(specification)


def specification(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default from $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
