"""Sources that work from overlapping credential lists, as the nodes of one botnet do."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarpit.functions import eventtypes as ev
from tarpit.operators.ordering import number_within_groups

# Sources are compared by blocks of so many; a task counts one pair of blocks at a time.
BLOCK = 1024
# A credential held by more than this share of a pair of blocks is counted for all their pairs at once.
_COMMON = 1 / 64
# Takes up rounding where a bound is a product with the overlap.
_SLACK = 1e-6


def tried_credentials(archive: DataFrame) -> DataFrame:
    """Distinct (src_ip, credential); a credential is one text for username and password hint, null hints apart."""
    hint = F.coalesce(F.concat(F.lit("="), F.col("password_hash")), F.lit(""))
    credential = F.concat(F.char_length("username"), F.lit(":"), F.col("username"), hint)
    return archive.filter(F.col("eventid").isin(*ev.LOGINS) & F.col("username").isNotNull()).select("src_ip", credential.alias("credential")).distinct()


class _BlockPair:
    """Shared credentials of every source of one block with every source of another, from rows in credential order."""

    def __init__(self, first: int, second: int):
        self.first, self.second = first, second
        self.shared = np.zeros((BLOCK, BLOCK), np.int64)
        self.sizes = np.zeros((2, BLOCK), np.int64)

    def add(self, credential: np.ndarray, source: np.ndarray, size: np.ndarray) -> None:
        """Count the holders of whole credentials."""
        code = np.cumsum(np.r_[0, np.diff(credential) != 0])
        n, block, place = int(code[-1]) + 1, source // BLOCK, source % BLOCK
        a, b = block == self.first, block == self.second
        self.sizes[0, place[a]], self.sizes[1, place[b]] = size[a], size[b]
        held_a, held_b = np.bincount(code[a], minlength=n), np.bincount(code[b], minlength=n)
        common = held_a * held_b > _COMMON * BLOCK * BLOCK
        if common.any():
            at = np.cumsum(common) - 1
            left, right = (np.zeros((BLOCK, int(common.sum())), np.float32) for _ in "ab")
            for side, of in ((left, a), (right, b)):
                of = of & common[code]
                side[place[of], at[code[of]]] = 1
            self.shared += np.rint(left @ right.T).astype(np.int64)
        a = a & ~common[code]
        times = held_b[code[a]]  # each holder in the first block meets all those in the second
        begin = np.cumsum(held_b) - held_b
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        met = place[b][np.repeat(begin[code[a]], times) + step]
        self.shared += np.bincount(np.repeat(place[a], times) * BLOCK + met, minlength=BLOCK * BLOCK).reshape(BLOCK, BLOCK)

    def overlapping(self, min_overlap: float) -> pd.DataFrame:
        every = self.sizes[0][:, None] + self.sizes[1] - self.shared
        enough = (self.shared > 0) & (self.shared >= min_overlap * every - _SLACK)
        if self.first == self.second:
            enough = np.triu(enough, 1)
        a, b = np.nonzero(enough)
        return pd.DataFrame({"a": a + self.first * BLOCK, "b": b + self.second * BLOCK, "shared": self.shared[a, b]})


def _unsplit(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted frames cut anew, so that rows with the same keys stay together."""
    rest = None
    for frame in frames:
        if frame.empty:
            continue
        frame = frame if rest is None else pd.concat([rest, frame])
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1)
        rest = frame[last]
        yield frame[~last]
    if rest is not None:
        yield rest


def shared_wordlists(archive: DataFrame, min_credentials: int = 5, min_overlap: float = 0.3) -> DataFrame:
    """Pairs of sources whose lists overlap by ``min_overlap`` or more: shared credentials by all of both lists.

    Every pair is counted, but no pair is a row before it is known to overlap:
    sources are dealt into blocks, and each pair of blocks has one table of
    counts, through which its credentials pass one after the other. So a list is
    moved once for each block, whatever number of sources it has to be compared
    with, and never held in memory as a whole.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    tried = tried_credentials(archive)
    sizes = tried.groupBy("src_ip").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= min_credentials)
    sources = number_within_groups(sizes.withColumn("__all", F.lit(0)), "__all", ["src_ip"], "n").select(
        "src_ip", "size", (F.col("n") - 1).alias("n")
    ).checkpoint()
    lists = tried.join(sources, "src_ip").select("credential", "n", "size")
    # Numbers take the place of the texts; the checkpoint keeps them as they are.
    several = lists.groupBy("credential").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1").select(
        "credential", F.monotonically_increasing_id().alias("c")
    ).checkpoint()
    blocks = sources.select(F.floor(F.col("n") / BLOCK).alias("other")).distinct()
    own = F.floor(F.col("n") / BLOCK)
    dealt = lists.join(several, "credential").select("c", "n", "size", own.alias("own")).join(F.broadcast(blocks)).select(
        F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "c", "n", "size"
    )

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = None
        for frame in _unsplit(frames, ["first", "second", "c"]):
            for key, rows in frame.groupby(["first", "second"], sort=False):
                if pair is None or (pair.first, pair.second) != key:
                    if pair is not None:
                        yield pair.overlapping(min_overlap)
                    pair = _BlockPair(*key)
                pair.add(*(rows[c].to_numpy() for c in ("c", "n", "size")))
        if pair is not None:
            yield pair.overlapping(min_overlap)

    found = dealt.repartition("first", "second").sortWithinPartitions("first", "second", "c").mapInPandas(counted, "a bigint, b bigint, shared bigint")
    # Sources are numbered in the order of their text, so the smaller number is source_a.
    for s in "ab":
        found = found.join(sources.select(F.col("n").alias(s), F.col("src_ip").alias(f"source_{s}"), F.col("size").alias(f"size_{s}")), s)
    overlap = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return found.select("source_a", "source_b", "shared", overlap.alias("overlap")).filter(F.col("overlap") >= min_overlap)
