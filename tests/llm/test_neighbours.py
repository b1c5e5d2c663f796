"""Recall and exact order of the neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from tarpit.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score int"


def brute(vectors, query, k):
    scores = {i: float((v * vectors[query]).sum()) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k], scores


def table(spark, vectors, odd=()):
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()] + list(odd), SCHEMA)


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).astype("f4").astype("f8") for i in range(50)}
    for i in range(20, 50, 3):
        vectors[i] = vectors[0]  # ties
    odd = [(100, None, 0), (120, [0.0] * 8, 0), (140, [float("nan")] * 8, 0), (160, [1.0] * 3, 0), (180, [None] * 8, 0), (200, [float("inf")] * 8, 0)]
    odd.append((0, vectors[0].tolist(), 0))
    found = {}
    for r in neighbours.search(table(spark, vectors, odd), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {0, 20, 40}
    for query, rows in found.items():
        best, scores = brute(vectors, query, 20)
        assert [x[:2] for x in sorted(rows)] == list(enumerate(best, 1))
        assert all(abs(x[2] - scores[x[1]]) < 1e-12 for x in rows)


def test_recall_over_learned_parts(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16)) * 2
    vectors = {i: (centres[i % 30] + rng.normal(size=16)).astype("f4").astype("f8") for i in range(6000)}
    monkeypatch.setattr(neighbours, "SAMPLE", 1500)
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 100)  # parts are compared in many blocks
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    found = neighbours.search(table(spark, vectors), F.col("vec_id") % 60 == 0).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    assert len(found) == 100
    assert np.mean([len(set(brute(vectors, r.query_id, 20)[0]) & set(r.near)) / 20 for r in found]) >= 0.9
    router = neighbours.PartRouter(np.stack([vectors[i] for i in range(1500)]))
    assert router.probes < neighbours.PARTS


def test_parts_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(200, 6)) + 6 * rng.normal(size=6) for _ in range(8)])
    graph = neighbours.neighbour_graph(points, 10)
    part = neighbours.balanced_parts(points, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 1.05 * len(points) / 8 + 1
    assert (part[graph] == part[:, None]).mean() > 0.6


def test_nothing_to_search(spark):
    assert neighbours.search(table(spark, {}), F.lit(True)).count() == 0
    assert neighbours.search(table(spark, {1: np.ones(3)}), F.lit(True)).count() == 0
