"""Nearest neighbours by inner product over learned partitions.

A bounded sample of the vectors gives a neighbour graph. The graph is cut into
balanced parts so that few neighbours are separated, and a small classifier
learns from each vector in which parts its neighbours lie. Every row is then
indexed under its most probable part, and a query visits its several most
probable parts, where candidates are ranked by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 16
# Vectors that the partition is learned from.
SAMPLE = 6_000
GRAPH_NEIGHBOURS = 20
# Share of the sample's neighbours that the visited parts must hold.
RECALL = 0.97
# Largest blocks of candidates and queries that one task compares.
CANDIDATE_ROWS, QUERY_ROWS = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """For each row the positions of its k largest inner products with other rows."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1000):
        near = vectors[at : at + 1000] @ vectors.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        out[at : at + 1000] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 10, slack: float = 1.05) -> np.ndarray:
    """Part of each row: median cuts along principal axes, then moves towards the neighbours.

    A move must lead to a part with more of the row's neighbours and with room left.
    """
    part = np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows[np.argsort(centred @ axis, kind="stable")[len(rows) // 2 :]]] += 1 << level
    sizes, most = np.bincount(part, minlength=parts), ceil(slack * len(vectors) / parts)
    for _ in range(sweeps):
        moved = 0
        shares = _shares(graph, part, parts)
        for i in np.flatnonzero(shares.argmax(axis=1) != part):
            share = np.bincount(part[graph[i]], minlength=parts)
            to = int(np.argmax(np.where(sizes < most, share, -1)))
            if share[to] > share[part[i]]:
                sizes[part[i]] -= 1
                sizes[to] += 1
                part[i] = to
                moved += 1
        if not moved:
            break
    return part


def _shares(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Per row, which share of its neighbours lies in each part."""
    cells = np.arange(len(graph))[:, None] * parts + part[graph]
    return np.bincount(cells.ravel(), minlength=len(graph) * parts).reshape(-1, parts) / graph.shape[1]


class PartRouter:
    """Softmax classifier from a vector to the parts that hold its neighbours."""

    def __init__(self, sample: np.ndarray, parts: int = PARTS, recall: float = RECALL, steps: int = 300):
        self.scale = 1 / max(np.sqrt((sample**2).sum(axis=1).mean()), 1e-300) if len(sample) else 1.0
        self.weights, self.probes = np.zeros((sample.shape[1] + 1, 1)), 1
        if len(sample) < 4 * parts:
            return
        graph = neighbour_graph(sample, min(GRAPH_NEIGHBOURS, len(sample) - 1))
        part = balanced_parts(sample, graph, parts)
        aim = (_shares(graph, part, parts) + np.eye(parts)[part]) / 2
        inputs = self._inputs(sample)
        self.weights = np.zeros((inputs.shape[1], parts))
        speed = np.zeros_like(self.weights)
        for _ in range(steps):
            speed = 0.9 * speed + inputs.T @ (aim - self._chances(inputs)) / len(inputs)
            self.weights += 2.0 * speed
        order = self.ranked(sample)
        place = np.empty_like(order)
        np.put_along_axis(place, order, np.arange(parts)[None, :].repeat(len(order), 0), axis=1)
        # How many parts to visit so that the wanted share of neighbours is seen.
        depth = np.take_along_axis(place, order[:, 0][graph], axis=1)
        self.probes = int(np.searchsorted(np.cumsum(np.bincount(depth.ravel(), minlength=parts)), recall * depth.size)) + 1

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors * self.scale, np.ones((len(vectors), 1))])

    def _chances(self, inputs: np.ndarray) -> np.ndarray:
        raw = inputs @ self.weights
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts of each vector, most probable first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k largest inner products of each query; ties go to smaller ids.

    Matrix products preselect; what could be among the k is summed again in
    one fixed order, so equal vectors have equal scores.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    rough, found = queries @ vectors.T, []
    width = np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0) * 1e-12
    for row, (query, own) in enumerate(zip(queries, query_ids)):
        scores = rough[row]
        scores[ids == own] = -np.inf
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        at = np.flatnonzero((scores >= least - width[row]) & (scores > -np.inf))
        exact = (vectors[at] * query).sum(axis=1)
        best = np.argsort(-exact, kind="stable")[:k]
        found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of vectors that are finite, not zero, without nulls and of the usual length."""
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def search(rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest other rows of every row for which ``is_query`` (over vec_id) holds.

    Returns query_id, rank (from 1), vec_id, score. Rows repeated under one id
    count once. Vectors that are null, zero, not finite or of another length
    take no part.
    """
    rows = usable(rows, id_column, vector_column)
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"]
    router = PartRouter(_matrix(drawn) if len(drawn) else np.zeros((0, 1)))
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                frame["parts"] = shared.value.ranked(_matrix(frame["vector"]))[:, : shared.value.probes].astype("int32").tolist()
                yield frame

    placed = rows.mapInPandas(routed, "vec_id bigint, vector array<double>, parts array<int>").checkpoint()
    queries = placed.where(is_query).select(F.explode("parts").alias("part"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    indexed = placed.select(F.col("parts")[0].alias("part"), "vec_id", "vector")
    # A part of any size is compared in blocks: each block of its candidates with each block of its queries.
    held = indexed.groupBy("part").agg(F.ceil(F.count("*") / CANDIDATE_ROWS).alias("blocks"))
    asked = queries.groupBy("part").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("query_blocks"))
    grid = F.broadcast(held.join(asked, "part"))  # one row per part
    cell = ["part", "block", "query_block"]
    indexed = indexed.join(grid, "part").select(
        "part", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"), "vec_id", "vector"
    )
    queries = queries.join(grid, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("query_id"), "query_blocks").alias("query_block"), "query_id", "query"
    )

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left, right = left.drop_duplicates("query_id"), right.drop_duplicates("vec_id")
        return nearest(_matrix(left["query"]), left["query_id"].to_numpy(), _matrix(right["vector"]), right["vec_id"].to_numpy(), k)

    found = queries.groupBy(*cell).cogroup(indexed.groupBy(*cell)).applyInPandas(compared, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
