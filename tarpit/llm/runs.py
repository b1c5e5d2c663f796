"""Periodic runs of words, found with string synchronising sets.

A run is a stretch of words that repeats with some smallest period and cannot
be extended. Periods are searched by scale: at scale Q (8, 16, 32, ...) for
periods from Q to 2Q - 1.

At each scale a position is selected if the smallest hash among the windows of
Q/2 words that begin here and up to Q/2 words later is that of the first or the
last of them. Whether a position is selected depends on the Q words after it
alone, so a run of period p that selects position i also selects i + p. Two
selected positions with the same Q words, Q to 2Q - 1 words apart, therefore
propose their distance as a period. Windows inside highly periodic regions
(period at most a third of a window) take no part, which keeps equal contexts
rare; those regions are runs of small periods, which earlier scales or
:func:`_stretches` find on their own.

Proposals are compared word by word before they count, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_LENGTH = 24
MIN_EXPONENT = 3
# Periods below this are found by comparing all words with those so many places on.
_SMALL = 8
# Words searched together; longer texts are searched alone.
_WORDS = 500_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_32 = np.uint64(32)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring windows from their own hashes."""
    out = (left ^ (left >> _32)) * _A + right * _B
    return out ^ (out >> _32)


def _stretches(words: np.ndarray, period: int, least: int) -> list[tuple[int, int, int]]:
    """Maximal (start, end, period) of at least ``least`` words that equal the word ``period`` before."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(np.diff(same))
    starts, ends = edges[::2], edges[1::2] + period
    return [(int(a), int(b), period) for a, b in zip(starts, ends) if b - a >= least]


def _extended(words: np.ndarray, first: int, last: int, period: int) -> tuple[int, int, int]:
    """The maximal stretch of a period around words[first:last], or an empty one if they don't have it."""
    if not np.array_equal(words[first : last - period], words[first + period : last]):
        return first, first, period
    step = period
    while first:
        low = max(first - step, 0)
        differ = np.flatnonzero(words[low:first] != words[low + period : first + period])
        first = low + int(differ[-1]) + 1 if len(differ) else low
        if len(differ):
            break
        step *= 2
    step = period
    while last < len(words):
        high = min(last + step, len(words))
        differ = np.flatnonzero(words[last:high] != words[last - period : high - period])
        last = last + int(differ[0]) if len(differ) else high
        if len(differ):
            break
        step *= 2
    return first, last, period


def _proposals(hashes: np.ndarray, halves: np.ndarray, scale: int, regions: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(first, last, period) of stretches that repeat with a period from ``scale`` to 2 * scale - 1.

    ``hashes`` and ``halves`` are those of the windows of scale and scale / 2 words.
    """
    half = scale // 2
    ranks = halves.copy()
    for start, end, period in regions:
        if period <= half // 3 and end - start >= half:
            ranks[start : end - half + 1] = _NONE
    least, width = ranks, 1  # smallest rank among the half + 1 windows from here on
    while width < half:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], ranks[half:])[: len(hashes)]
    n = len(least)
    chosen = np.flatnonzero((least != _NONE) & ((least == ranks[:n]) | (least == ranks[half : half + n])))
    context = hashes[chosen]
    order = np.argsort(context, kind="stable")
    places, context = chosen[order], context[order]
    found, away = [], 1
    while away < len(places):
        distance = places[away:] - places[:-away]
        near = (context[away:] == context[:-away]) & (distance < 2 * scale)
        if not near.any():
            break
        take = np.flatnonzero(near & (distance >= scale))
        i, p = places[take], distance[take]
        # Both copies must be equal as a whole: their first and their last ``scale`` words.
        inside = i + 2 * p <= len(hashes) + scale - 1
        i, p = i[inside], p[inside]
        whole = hashes[i + p - scale] == hashes[i + 2 * p - scale]
        found.append(np.stack([p[whole], i[whole]]))
        away += 1
    if not found:
        return
    period, at = np.concatenate(found, axis=1)
    order = np.lexsort((at, period))
    period, at = period[order], at[order]
    # Within a run a selected position comes back after each period.
    breaks = np.flatnonzero((np.diff(period) != 0) | (np.diff(at) > period[:-1])) + 1
    for a, b in zip(np.r_[0, breaks], np.r_[breaks, len(at)]):
        if a < b:
            yield int(at[a]), int(at[b - 1] + 2 * period[a]), int(period[a])


def find_runs(
    words: np.ndarray, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT, longest: int | None = None
) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of at least ``min_length`` words and ``min_exponent`` periods.

    ``words`` holds one integer a word; ``min_exponent`` is 3 or more. No run is longer
    than ``longest``, by default all words. Sorted by start, then period.
    """
    if min_exponent < 3:
        raise ValueError("min_exponent must be at least 3")
    regions: list[tuple[int, int, int]] = []
    for period in range(1, min(_SMALL, len(words))):
        regions += _stretches(words, period, max(3 * period, 4))
    hashes, scale = _mixed(words.astype(np.uint64) * _B, words.astype(np.uint64)), 1
    while min_exponent * scale * 2 <= min(longest or len(words), len(words)):
        halves, scale = hashes, scale * 2
        hashes = _mixed(halves[: -scale // 2], halves[scale // 2 :])
        if scale >= _SMALL:
            for first, last, period in _proposals(hashes, halves, scale, regions):
                run = _extended(words, first, last, period)
                if run[1] - run[0] >= 3 * period:
                    regions.append(run)
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in regions:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    runs = [(start, end - start, p) for (start, end), p in smallest.items() if end - start >= max(min_length, min_exponent * p)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def runs_of_texts(texts: list[list[bytes]], min_length: int, min_exponent: int) -> list[list[tuple[int, int, int]]]:
    """find_runs of each list of words. Texts of about the same length are searched together."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    alike = defaultdict(list)
    for number, words in enumerate(texts):
        if len(words) >= min_length:
            alike[len(words).bit_length()].append(number)
    for numbers in alike.values():
        known: dict[bytes, int] = {}
        fresh = count()
        rows = []
        for number in numbers:
            rows.append(np.fromiter(map(known.setdefault, texts[number], fresh), np.int64, len(texts[number])))
            rows.append(np.array([next(fresh)]))  # occurs once, so no run crosses it
        starts = np.cumsum([0] + [len(texts[n]) + 1 for n in numbers])
        longest = max(len(texts[n]) for n in numbers)
        for start, length, period in find_runs(np.concatenate(rows), min_length, min_exponent, longest):
            own = int(np.searchsorted(starts, start, "right")) - 1
            out[numbers[own]].append((start - int(starts[own]), length, period))
    return out


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, without those that a run repeats after its first period."""
    if not runs:
        return words
    drop = np.zeros(len(words), bool)
    for start, length, period in runs:
        drop[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~drop)]


_RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Per row: doc_id, runs (by start, then period) and collapsed, the text without the repeats.

    Words are what stands between ASCII white space; collapsed joins the kept
    ones by single spaces. A null text has no words. Rows stay apart even if
    they repeat; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("runs", T._parse_datatype_string(_RUN)), T.StructField("collapsed", T.StringType())])

    def report(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
        runs = runs_of_texts(texts, min_length, min_exponent)
        kept = [b" ".join(without_repeats(w, r)).decode() for w, r in zip(texts, runs)]
        named = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
        return pd.DataFrame({"doc_id": pd.Series(ids, dtype=object), "runs": named, "collapsed": kept})

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, held = [], [], 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids.append(None if pd.isna(doc) else doc)
                texts.append((text or "").encode().split())
                held += len(texts[-1])
                if held >= _WORDS:
                    yield report(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield report(ids, texts)

    return docs.select("doc_id", "text").mapInPandas(searched, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of periodic_runs: the number of runs, the one repeated most often, and digests of runs and collapsed text.

    The strongest run has the greatest exact length / period; ties go to the
    smallest start, then period. Without runs its columns are null.
    """
    def stronger(a, b):
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(a.isNull() | (ahead > 0), b).otherwise(a)

    runs = F.col("runs")
    best = F.aggregate(runs, F.lit(None).cast(_RUN[6:-1]), stronger)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
