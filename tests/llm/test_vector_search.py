"""Nearest vectors against comparing each query with every vector."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, id string"


def exact(vectors: dict, query: int, n: int) -> list[tuple[int, float]]:
    a = np.array(vectors[query], np.float32).astype(float)
    scores = []
    for other, v in vectors.items():
        if other != query:
            b = np.array(v, np.float32).astype(float)
            scores.append((-float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))), other))
    return [(v, -s) for s, v in sorted(scores)[:n]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 48))
    vectors = {i: (centres[i % 60] + 0.6 * rng.normal(size=48)).tolist() for i in range(3000)}
    odd = [(10001, None), (10050, [0.0] * 48), (10100, [math.nan] * 48), (10150, [None] + [1.0] * 47), (10200, [math.inf] * 48)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], SCHEMA).repartition(4)
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, block_rows=700, block_queries=25, sample_rows=1000).collect()
    hits = 0
    for query in range(0, 3000, 50):
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        truth = exact(vectors, query, 5)
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert [(r.score, -r.vec_id) for r in rows] == sorted(((r.score, -r.vec_id) for r in rows), reverse=True)
        hits += len({r.vec_id for r in rows} & {v for v, _ in truth})
        for r in rows:
            a, b = (np.array(vectors[i], np.float32).astype(float) for i in (query, r.vec_id))
            assert abs(r.score - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-12
    assert len(found) == 300 and hits >= 0.9 * 300


def test_few_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0], "x"), (3, [2.0, 0.0], "x"), (2, [5.0, 0.0], "x"), (7, [-1.0, 0.0], "x"), (3, [2.0, 0.0], "x")]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(2, 1.0), (3, 1.0), (7, -1.0)]


def test_no_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, [1.0, 2.0], "x"), (1, None, "x")], SCHEMA)
    assert nearest_vectors(alone, F.lit(True)).collect() == []
