"""Exact vector search against all scores, with ties, repeated and unusable vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from copyaudit.llm import nearest
from copyaudit.llm.nearest import scaled_integers, top_k


def test_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 5)
    values = np.random.default_rng(3).normal(0, 0.3, (400, 16)).round(1)
    values[100:200] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (904, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, x array<double>").select(
        "id", scaled_integers(F.col("x")).alias("vector"))
    found = top_k(vectors, vectors.where("id % 20 = 0"), k=7).collect()
    exact = np.floor(64 * values).astype(int)
    want = []
    for query in range(0, 400, 20):
        scores = sorted((-int(exact[query] @ v), i) for i, v in enumerate(exact) if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found)) == want


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3])], "id long, vector array<long>")
    assert sorted(map(tuple, top_k(vectors, vectors).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert top_k(vectors.limit(0), vectors).count() == 0


def test_repeated_ids_have_a_ranking_each(spark):
    rows = [(1, [3]), (1, [2]), (4, [5]), (5, [6]), (6, [7]), (6, [7])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<long>, row string")
    found = sorted((r.query_id, r.score, r.rank, r.vec_id) for r in top_k(vectors, vectors.where("id = 1"), k=3).collect())
    assert found == sorted((1, own * score, rank, i) for own in (3, 2) for rank, (i, score) in enumerate([(6, 7), (6, 7), (5, 6)], 1))
