"""Passages that documents repeat, word for word or nearly, by collinear chaining.

Seeds are runs of five words. Of each four runs in a row the one with the
smallest hash is kept, so an exact repeat of eight words always shares a seed.
Each seed is joined with its first holder only (the smallest doc_id), which
keeps the work linear in groups of any size. One shared seed is enough for two
documents to be compared, if the words before or after it are alike too; a
small bitmap beside the seed tells that without the texts.

The seeds of one passage can have different first holders, none of which holds
all of it. Where shared seeds cover the least length of a passage but no
single holder does, every run of that length is looked up as a whole, and its
first holder is compared too. So no exact repeat is lost.

The shared seeds
of two documents are chained in the order of both texts, with a cost for gaps;
a Fenwick tree finds each seed's best predecessor. Chains are then aligned on
the words, which fixes their ends and their likeness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarpit.session import run_folder

SEED_WORDS, SEED_WINDOW = 5, 4
# Words on each side of a seed that its bitmap tells of, and the share of their bits that must agree on one side.
NEAR_WORDS, NEAR_SHARE = 12, 0.6
MIN_WORDS = 50
SIMILARITY = 0.8
# A seed adds its words to a chain; each skipped word of either text costs this much.
GAP_COST = 0.15
# How far apart the two seeds of a pair are that is looked up as one, as shares of the least length of a passage.
PAIR_APART = (0.6, 0.8)
# A chain is cut at longer gaps between seeds; the alignment of its parts goes on over them where the texts stay alike.
MAX_GAP = 8


class _WordHash(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def word_hashes(text: bytes | None, known: _WordHash) -> np.ndarray:
    """One hash per white-space separated word, A-Z lower-cased."""
    words = (text or b"").lower().split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


class _TextHashes:
    """Word hashes of the texts of a task, which compares many documents with few sources."""

    def __init__(self, room: int = 4_000_000):
        self.held: dict[int, np.ndarray] = {}
        self.room, self.words = room, 0

    def of(self, doc: int, text: bytes | None, known: _WordHash) -> np.ndarray:
        found = self.held.get(doc)
        if found is None:
            found = word_hashes(text, known)
            if self.words > self.room:
                self.held, self.words = {}, 0
            self.held[doc] = found
            self.words += len(found)
        return found


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the kept runs; texts shorter than a run have none."""
    n = len(words) - SEED_WORDS + 1
    if n < 1:
        return words[:0], np.zeros(0, np.int64)
    runs = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    windows = np.lib.stride_tricks.sliding_window_view(runs, min(SEED_WINDOW, n))
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[places], places


def near_bits(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Per seed a bitmap of the words before it (low half) and after it (high half); a side cut off by the text's end is 0."""
    bits = np.uint64(1) << (words >> np.uint64(59))
    n = len(bits) - NEAR_WORDS + 1
    if n < 1:
        return np.zeros(len(places), np.uint64)
    two = bits[:-1] | bits[1:]
    four = two[:-2] | two[2:]
    sides = four[:n] | four[4 : n + 4] | four[8 : n + 8]
    before, after = places - NEAR_WORDS, places + SEED_WORDS
    low = np.where(before >= 0, sides[np.maximum(before, 0)], np.uint64(0))
    return low | np.where(after < n, sides[np.minimum(after, n - 1)], np.uint64(0)) << np.uint64(32)


def _alike(a: str, b: str) -> Column:
    """Whether two bitmaps agree on one side of their seeds."""
    def side(bits: Column) -> Column:
        own = F.bit_count(F.col(a).bitwiseAND(bits))
        return (own > 0) & (F.bit_count(F.col(a).bitwiseAND(F.col(b)).bitwiseAND(bits)) >= own * NEAR_SHARE)

    return side(F.lit(0xFFFFFFFF)) | side(F.lit(-0x100000000))


def chains(places: list[int], sources: list[int]) -> list[list[int]]:
    """Chains of seeds (positions into the lists) that rise in both texts, best first; each seed is used once."""
    order = sorted(range(len(places)), key=lambda i: (places[i], -sources[i]))
    rank = {s: i + 1 for i, s in enumerate(sorted(set(sources)))}
    tree = [(-1.0, -1)] * (len(rank) + 1)  # Fenwick tree: best (score + cost of its end, seed) over smaller sources
    score, previous = [0.0] * len(places), [-1] * len(places)
    for i in order:
        end, at = GAP_COST * (places[i] + sources[i]), rank[sources[i]] - 1
        best = (-1.0, -1)
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - end + GAP_COST * 2 * SEED_WORDS if best[1] >= 0 else 0.0
        if gain > 0:
            previous[i] = best[1]
        score[i] = SEED_WORDS + max(gain, 0.0)
        entry, at = (score[i] + end, i), rank[sources[i]]
        while at < len(tree):
            tree[at] = max(tree[at], entry)
            at += at & -at
    used, found = [False] * len(places), []
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            found.append(chain[::-1])
    return found


def parts(chain: list[int], places: list[int], sources: list[int]) -> list[list[int]]:
    """A chain cut at its long gaps, longest part first."""
    found = [chain[:1]]
    for i, j in zip(chain, chain[1:]):
        if max(places[j] - places[i], sources[j] - sources[i]) > SEED_WORDS + MAX_GAP:
            found.append([])
        found[-1].append(j)
    return sorted(found, key=len, reverse=True)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Words two short stretches share in order."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == word))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts begin with in common."""
    n, size = min(len(a), len(b)), 16
    at = 0
    while at < n:
        differ = np.flatnonzero(a[at : min(n, at + size)] != b[at : min(n, at + size)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 2
    return n


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two texts go on alike, with words changed, added or left out: words of each, and how many match.

    The end is where matches (+1) against differences (-2) peak before a drop
    of more than ten. For each number of differences only the furthest place
    on each diagonal is kept, so the band is as wide as the drop allows.
    """
    best, differences = (0, 0, 0, 0), 0  # score, words of a, words of b, matches
    front = {0: (0, 0)}  # lead of b over a: words of a, matches
    while front:
        step: dict[int, tuple[int, int]] = {}
        for lead, (i, same) in front.items():
            if i < len(a) and i + lead < len(b) and a[i] == b[i + lead]:
                run = _equal(a[i:], b[i + lead :])
                i, same = i + run, same + run
            front[lead] = i, same
            best = max(best, (same - 2 * differences, i, i + lead, same))
        differences += 1
        for lead, (i, same) in front.items():
            if best[0] - (same - 2 * differences) > 10:
                continue
            for to, at in ((lead, i + 1), (lead - 1, i + 1), (lead + 1, i)):
                if at <= len(a) and at + to <= len(b):
                    step[to] = max(step.get(to, (0, 0)), (at, same))
        front = step
    return best[1:]


def align(words: np.ndarray, source: np.ndarray, places: list[int], sources: list[int]) -> tuple[int, int, int, int, int]:
    """Start and end of a chain in both texts, and how many words match in order."""
    back, source_back, same = _extend(words[: places[0]][::-1], source[: sources[0]][::-1])
    start, source_start = places[0] - back, sources[0] - source_back
    at, source_at = places[0], sources[0]
    for p, s in zip(places, sources):
        skip = max(at - p, source_at - s, 0)  # words of the seed that are behind already
        if skip < SEED_WORDS:
            same += _common(words[at : p + skip], source[source_at : s + skip]) + SEED_WORDS - skip
            at, source_at = p + SEED_WORDS, s + SEED_WORDS
    ahead, source_ahead, more = _extend(words[at:], source[source_at:])
    return start, at + ahead, source_start, source_at + source_ahead, same + more


def unheld_runs(places: np.ndarray, holders: np.ndarray, sources: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` words that shared seeds cover, but not those of one holder alone."""
    order = np.argsort(places, kind="stable")
    places, holders, lead = places[order], holders[order], (sources - places)[order]
    apart = np.diff(places) > SEED_WINDOW
    moved = apart | (np.diff(holders) != 0) | (np.diff(lead) != 0)
    slack = SEED_WINDOW - 1  # words at each end of an exact repeat that its seeds may leave out
    found = []
    for stretch in np.split(np.arange(len(places)), np.flatnonzero(apart) + 1):
        first, last = stretch[0], stretch[-1]
        begin, end = max(places[first] - slack, 0), places[last] + SEED_WORDS + slack
        cuts = np.flatnonzero(moved[first:last]) + first
        if end - begin < length or (not len(cuts) and places[last] + SEED_WORDS - places[first] >= length):
            continue
        starts = np.arange(begin, end - length + 1)
        begins, ends = places[np.r_[first, cuts + 1]], places[np.r_[cuts, last]] + SEED_WORDS
        holder = np.searchsorted(begins, starts, "right") - 1  # the last one to begin by then reaches furthest
        found.append(starts[(holder < 0) | (ends[holder] < starts + length)])
    return np.concatenate(found) if found else places[:0]


def unheld_pairs(places: np.ndarray, holders: np.ndarray, sources: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of pairs of shared seeds, nearly ``length`` words apart, that no first holder has both of.

    The first holder of a seed and its place there name the seed, so equal pairs have equal keys in all documents.
    """
    order = np.argsort(places, kind="stable")
    places, holders, sources = places[order].astype(np.int64), holders[order].astype(np.int64), sources[order].astype(np.int64)
    lead = sources - places
    names = (holders.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + sources.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    names ^= names >> np.uint64(31)
    low = np.searchsorted(places, places + int(length * PAIR_APART[0]))
    counts = np.searchsorted(places, places + int(length * PAIR_APART[1]), "right") - low
    first = np.repeat(np.arange(len(places)), counts)
    second = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    apart = (holders[first] != holders[second]) | (np.abs(lead[first] - lead[second]) > length * (1 - SIMILARITY))
    keys = (names[first[apart]] * np.uint64(0x94D049BB133111EB) + names[second[apart]]).view(np.int64)
    keys, once = np.unique(keys, return_index=True)  # where a few words repeat over and over, so do their pairs
    return keys, places[first[apart]][once]


def run_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words."""
    runs = np.zeros(len(starts), np.uint64)
    for i in range(length):
        runs = (runs ^ runs >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + words[starts + i]
    return runs


def with_first(held: DataFrame, key: str, *more: str) -> DataFrame:
    """Holders of keys that several documents hold, each beside the first one: source_id, source (its place), source_near."""
    group = Window.partitionBy(key).orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = {"doc_id": "source_id", "place": "source", "near": "source_near"}
    return (
        held.select("*", F.first(F.struct("doc_id", *more)).over(group).alias("first"), F.last("doc_id").over(group).alias("last"))
        .where(F.col("first.doc_id") < F.col("last"))
        .select("doc_id", *more, *[F.col(f"first.{c}").alias(names[c]) for c in ("doc_id", *more)])
    )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of ``min_words`` or more that a document shares with an earlier one.

    Returns doc_id, source_id, start_word, end_word, source_start, source_end
    and similarity (matching words by the longer passage). Each passage is
    compared with the smallest doc_ids that hold its seeds or, where these
    differ, its runs of ``min_words``; a group of copies gives one row per copy. Null, empty and short texts have none. Rows
    without a doc_id take no part; of rows repeated under one doc_id any one
    stands for all.
    """
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def seeded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHash()
        for frame in frames:
            texts = [word_hashes(t, known) for t in frame["text"]]
            found = [seeds(words) for words in texts]
            near = [near_bits(words, places) for words, (_, places) in zip(texts, found)]
            yield pd.DataFrame({
                "seed": np.concatenate([f[0] for f in found]).view(np.int64) if found else [],
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                "place": np.concatenate([f[1] for f in found]) if found else [],
                "near": np.concatenate(near).view(np.int64) if found else [],
            })

    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "passages")
    (
        with_first(rows.mapInPandas(seeded, "seed bigint, doc_id bigint, place int, near bigint"), "seed", "place", "near")
        .select("doc_id", "source_id", "place", "source", _alike("near", "source_near").alias("alike"))
        .write.option("compression", "zstd").parquet(f"{folder}/held")
    )
    held = spark.read.parquet(f"{folder}/held")

    def unheld(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lists = [tuple(map(np.asarray, lists)) for lists in zip(frame["places"], frame["holders"], frame["sources"])]
            starts, pairs = [unheld_runs(*own, min_words) for own in lists], [unheld_pairs(*own, min_words) for own in lists]
            found = pd.DataFrame({"doc_id": frame["doc_id"], "starts": starts, "keys": [k for k, _ in pairs], "places": [p for _, p in pairs]})
            yield found[[len(s) + len(k) > 0 for s, (k, _) in zip(starts, pairs)]]

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHash()
        for frame in frames:
            for row in frame.itertuples():
                words = word_hashes(row.text, known)
                starts = np.asarray(row.starts)[np.asarray(row.starts) <= len(words) - min_words]
                yield pd.DataFrame({"run": run_hashes(words, starts, min_words).view(np.int64), "doc_id": row.doc_id, "place": starts})

    shared = F.collect_list(F.struct("place", "source_id", "source"))
    lists = held.groupBy("doc_id").agg(shared.alias("s")).select("doc_id", F.col("s.place").alias("places"), F.col("s.source_id").alias("holders"), F.col("s.source").alias("sources"))
    lists.mapInPandas(unheld, "doc_id bigint, starts array<int>, keys array<bigint>, places array<int>").write.parquet(f"{folder}/unheld")
    stretches = spark.read.parquet(f"{folder}/unheld")
    runs = rows.join(stretches.where("size(starts) > 0").select("doc_id", "starts"), "doc_id").mapInPandas(hashed, "run bigint, doc_id bigint, place int")
    near = stretches.select("doc_id", F.explode(F.arrays_zip("keys", "places")).alias("p")).select(F.col("p.keys").alias("run"), "doc_id", F.col("p.places").alias("place"))
    # One row per pair; its seeds are at most those of one document.
    (
        held.unionByName(with_first(runs.unionByName(near), "run", "place").withColumn("alike", F.lit(True)))
        .where("doc_id > source_id").groupBy("doc_id", "source_id")
        .agg(F.collect_set(F.struct("place", "source")).alias("shared"), F.max("alike").alias("alike"))
        .where("alike").drop("alike").write.option("compression", "zstd").parquet(f"{folder}/pairs")
    )
    pairs = spark.read.parquet(f"{folder}/pairs")
    needed = pairs.select("doc_id").unionByName(pairs.select(F.col("source_id").alias("doc_id"))).distinct()
    texts = rows.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sources = texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text"))

    def aligned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, texts, names = _WordHash(), _TextHashes(), ["doc_id", "source_id", "start_word", "end_word", "source_start", "source_end", "similarity"]
        for frame in frames:
            found = []
            for row in frame.itertuples():
                shared = sorted((s["place"], s["source"]) for s in row.shared)
                places, origins = [p for p, _ in shared], [s for _, s in shared]
                words, source = texts.of(row.doc_id, row.text, known), texts.of(row.source_id, row.source_text, known)
                done, short = [], set()
                for part in (p for chain in chains(places, origins) for p in parts(chain, places, origins)):
                    at, origin = places[part[0]], origins[part[0]]
                    if any(a <= at < b and c <= origin < d for a, b, c, d in done):
                        continue
                    # Where a few words repeat over and over, the next seed is the same one again and reaches no further.
                    if len(part) == 1 and any((at - n, origin) in short for n in range(1, SEED_WINDOW + 1)):
                        short.add((at, origin))
                        continue
                    a, b, c, d, same = align(words, source, [places[i] for i in part], [origins[i] for i in part])
                    length = max(b - a, d - c)
                    if min(b - a, d - c) >= min_words and same >= similarity * length:
                        done.append((a, b, c, d))
                        found.append((row.doc_id, row.source_id, a, b, c, d, same / length))
                    else:
                        short.add((at, origin))
            yield pd.DataFrame(found, columns=names)

    return pairs.join(sources, "source_id").join(texts, "doc_id").mapInPandas(
        aligned, "doc_id bigint, source_id bigint, start_word int, end_word int, source_start int, source_end int, similarity double"
    )
