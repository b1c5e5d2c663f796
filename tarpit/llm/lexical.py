"""Ranked lexical search by dense matrix products.

Items are taken in blocks. Each block has a compact vocabulary: only terms of
its items get a number. One pass over the documents counts those terms; a second
one turns tiles of documents into dense matrices of term impacts and multiplies
them with tiles of the items' term weights.

All weights and impacts are whole numbers. A vocabulary tile ends before a sum
could reach 2**53, so the products are exact in float64, and tiles are added up
as 64-bit integers. Each task keeps the best documents of every item, equal
scores by ascending doc_id, so cutting a tile never loses a tie.

Scores: a term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) and its impact
in a document 10**9 * tf div (1000 * tf + 8 * m), where m = 25 + (75 * n * N) div L
grows with the document's n terms against the mean length L / N.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tarpit.session import run_folder

TOP = 10
# A block of items closes when its items hold this many terms (each item's distinct ones).
BLOCK_TERMS = 200_000
_ITEMS, _TERMS, _DOCUMENTS = 512, 2048, 1024  # sides of the tiles
_EXACT = 1 << 53
_IMPACT = 1_000_000  # no impact is greater
# Terms are runs of ASCII letters, digits and other characters: everything else becomes white space, A-Z lower case.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or "").encode().translate(_PLAIN).split()


def _weights(counts: np.ndarray, holders: np.ndarray, documents: int) -> np.ndarray:
    """Items x terms: how often an item holds a term, times the term's weight."""
    return counts * np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)


def vocabulary_tiles(weights: np.ndarray, width: int = _TERMS, room: int = _EXACT // _IMPACT) -> Iterator[tuple[int, np.ndarray]]:
    """(first term, items x terms) tiles whose weights add up to less than ``room`` for each item.

    The tiles add up to ``weights``: a greater single weight is spread over several tiles.
    """
    rest, first = weights.copy(), 0
    while first < rest.shape[1]:
        tile = np.minimum(rest[:, first : first + width], room - 1)
        fits = int(np.searchsorted(tile.cumsum(axis=1).max(axis=0, initial=0), room))
        tile = tile[:, : max(fits, 1)]
        yield first, tile.astype(np.float64)
        rest[:, first : first + tile.shape[1]] -= tile
        while first < rest.shape[1] and not rest[:, first].any():
            first += 1


def _best(scores: np.ndarray, docs: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, equal ones by ascending doc_id."""
    found = np.flatnonzero(scores > 0)
    if len(found) > top:
        least = np.partition(scores[found], len(found) - top)[len(found) - top]
        found = found[scores[found] >= least]
    return found[np.lexsort((docs[found], -scores[found]))][:top]


def _blocks(items: DataFrame, block_terms: int) -> Iterator[list[Row]]:
    """Items with their texts in blocks of a bounded number of terms; only one block at a time is held."""
    block, held = [], 0
    for item in items.toLocalIterator():
        size = len({t for text in item["texts"] for t in terms(text)})
        if block and held + size > block_terms:
            yield block
            block, held = [], 0
        block.append(item)
        held += size
    if block:
        yield block


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms), and which terms of the vocabulary stand in each document how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for frame in frames:
            sizes, places, times = [], [], []
            for text in frame["text"]:
                words = terms(text)
                held = {known[t]: c for t, c in Counter(words).items() if t in known}
                sizes.append(len(words))
                places.append(np.fromiter(held.keys(), np.int32, len(held)))
                times.append(np.fromiter(held.values(), np.int32, len(held)))
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n": sizes, "places": places, "times": times})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(counted, "doc_id bigint, n bigint, places array<int>, times array<int>")


def _ranked(counted: DataFrame, weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """The best documents of every item within each task: item (row of ``weights``), doc_id, score."""
    shared = counted.sparkSession.sparkContext.broadcast(weights)

    def ranked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        blocks = [(at, list(vocabulary_tiles(own[at : at + _ITEMS]))) for at in range(0, len(own), _ITEMS)]
        kept = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in own]
        for frame in frames:
            for begin in range(0, len(frame), _DOCUMENTS):
                part = frame.iloc[begin : begin + _DOCUMENTS]
                ids = part["doc_id"].to_numpy(np.int64)
                column = np.repeat(np.arange(len(part)), part["places"].map(len))
                place, tf = np.concatenate(part["places"].to_numpy()), np.concatenate(part["times"].to_numpy()).astype(np.int64)
                m = np.array([25 + 75 * int(n) * documents // length for n in part["n"]], np.int64)
                impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[column])
                order = np.argsort(place, kind="stable")
                place, column, impact = place[order], column[order], impact[order]
                for at, tiles in blocks:
                    scores = np.zeros((min(_ITEMS, len(own) - at), len(part)), np.int64)
                    for first, tile in tiles:
                        a, b = np.searchsorted(place, [first, first + tile.shape[1]])
                        dense = np.zeros((tile.shape[1], len(part)))
                        dense[place[a:b] - first, column[a:b]] = impact[a:b]
                        scores += (tile @ dense).astype(np.int64)
                    for item, row in enumerate(scores, at):
                        docs, best = np.r_[kept[item][0], ids], np.r_[kept[item][1], row]
                        chosen = _best(best, docs, top)
                        kept[item] = docs[chosen], best[chosen]
        for item, (docs, best) in enumerate(kept):
            if len(docs):
                yield pd.DataFrame({"item": item, "doc_id": docs, "score": best})

    usable = counted.filter(F.col("doc_id").isNotNull() & (F.size("places") > 0))
    return usable.mapInPandas(ranked, "item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Each item's ``top`` documents with a score above 0: item_id, rank (from 1), doc_id, score.

    Different texts under one item_id are searched together; repeated rows of
    items count once. Repeated documents are each counted and ranked. Documents
    without a doc_id count in the statistics but are not returned. Null texts
    have no terms. Other columns are not read.
    """
    spark, out = docs.sparkSession, run_folder(docs.sparkSession, "lexical-search")
    grouped = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    kind = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for number, block in enumerate(_blocks(grouped, block_terms)):
        held = [Counter(t for text in item["texts"] for t in terms(text)) for item in block]
        vocabulary = {t: place for place, t in enumerate(sorted(set().union(*held)))}
        if not vocabulary:
            continue
        counts = np.zeros((len(block), len(vocabulary)), np.int64)
        for row, own in zip(counts, held):
            row[[vocabulary[t] for t in own]] = list(own.values())
        path = f"{out}/counted-{number}"
        _counted(docs, vocabulary).write.parquet(path)
        counted = spark.read.parquet(path)
        documents, length = counted.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        # At most one row a term of the block.
        for place, df in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
            holders[place] = df
        found = _ranked(counted, _weights(counts, holders, documents), documents, length, top)
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], f"item int, item_id {kind}")
        results = results.unionByName(found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = [F.desc("score"), F.asc("doc_id")]
    # Two steps, so that no task meets the candidates of all other tasks at once.
    share = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    few = results.withColumn("rank", F.row_number().over(share)).filter(F.col("rank") <= top)
    last = few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= top)
    return last.select("item_id", "rank", "doc_id", "score")
