"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, with
word ends) of a language, most frequent first. A document's own list is
compared with each profile by the out-of-place distance: for each of its
n-grams, how far apart the two ranks are, or the largest distance if the
profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400
# Labelled documents per language that profiles are learned from, about.
TRAINING_ROWS = 5_000
UNKNOWN = "und"
# Prose of a learned language scores 0.4 or more; encoded data and languages without a profile stay below 0.25.
MIN_SCORE = 0.3


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (packed code points, ascending) and their counts; empty without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letters()[codes], codes, 32).astype(np.int64)
    codes = np.r_[32, codes, 32]
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    if len(codes) < 3:
        return codes[:0], codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.unique(np.concatenate([codes[codes != 32], pairs, pairs[:-1] << 21 | codes[2:]]), return_counts=True)


def learn_profiles(labelled: DataFrame, size: int = PROFILE, rows: int = TRAINING_ROWS) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, from about ``rows`` documents of each.

    Rows with a null text or lang are passed over. Documents are drawn by a
    hash of their text, so the same table gives the same profiles; copies of a
    text count once.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    texts = known.select("lang", F.xxhash64("text").alias("hash")).distinct()
    share = texts.groupBy("lang").agg((F.lit(float(rows)) / F.count("*")).alias("share"))  # one row per language
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = known.join(F.broadcast(share), "lang").where(draw < F.col("share")).select("text", "lang").distinct()

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                gram, n = ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    totals = drawn.mapInPandas(counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for r in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


class ProfileMatcher:
    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] + [-1], np.int64))
        self.ranks = np.full((len(self.grams), len(self.names)), -1, np.int64)
        for column, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), column] = np.arange(len(profiles[name]))

    def match(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 for equal rank order, 0 if nothing is shared."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.names[best], float(1 - apart[best] / (self.size * len(top)))


def predict(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, lang_pred and score of every row; ``und`` and 0 where a text is null or has no letter."""
    matcher = docs.sparkSession.sparkContext.broadcast(ProfileMatcher(profiles))

    def matched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [matcher.value.match(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(matched, f"doc_id {kind}, lang_pred string, score double")


def held_out() -> Column:
    """True for the third of documents that profiles are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from profiles of the labelled documents that are not held out."""
    found = predict(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def with_language(docs: DataFrame, keep: Collection[str] | None = None, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents, all columns kept, whose text is in one of the languages ``keep`` (None: any learned one).

    Rejected are texts that are null, have no letter, are nearest to another
    language, or score below ``min_score``, since they resemble none.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(ProfileMatcher(learn_profiles(docs.where(~held_out()))))

    def wanted(text: str | None) -> bool:
        lang, score = matcher.value.match(text)
        return lang != UNKNOWN and score >= min_score and (keep is None or lang in keep)

    def recognised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([wanted(t) for t in texts], pa.bool_()))

    return docs.mapInArrow(recognised, docs.schema)
