"""Pruned top-k search against inner products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardflow.llm import vector_search


def brute_force(rows, k, step=20):
    whole = {i: [math.floor(64 * float(x)) for x in v] for i, v in rows}
    out = []
    for q in sorted(i for i in whole if i % step == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


@pytest.mark.parametrize("block", [8192, 50])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", max(2, block // 10))
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 64))
    vectors = [(centres[i % 5] + 0.3 * rng.normal(size=64)) / 8 for i in range(200)]
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]  # more ties than results
    odd = [(1000, None), (1020, []), (1040, [None] * 64), (1060, [float("nan")] + [0.0] * 63), (1080, [float("inf")] * 64),
           (None, rows[1][1]), rows[3]]
    extra = [(1100, [0.5, -0.25]), (1101, [3.0e7, 1.0]), (1120, [2.0e7, -1.0])]
    frame = spark.createDataFrame(rows + odd + extra, "vec_id long, embedding array<float>").selectExpr("*", "1 AS rank", "2 AS length")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(frame, k=7).collect())
    assert got == brute_force(rows + extra, 7)
    assert vector_search.top_k(frame.limit(0)).count() == 0


def test_many_queries_share_few_products(monkeypatch):
    calls, products = [], vector_search.inner_products
    monkeypatch.setattr(vector_search, "inner_products", lambda v, q: calls.append(len(q)) or products(v, q))
    vectors = np.floor(np.random.default_rng(7).normal(size=(600, 16)) * 64)
    found = vector_search.SegmentIndex(np.arange(600), vectors).search(np.arange(600), vectors, 5)
    assert len(calls) <= 2 * math.ceil(600 / vector_search.TOGETHER)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert found.groupby("query_id")["score"].apply(list).tolist() == np.sort(scores)[:, :-6:-1].tolist()


def test_products_beyond_a_long_are_held_at_its_ends_and_ranked():
    vectors = np.array([[1e15], [-1e15], [3.0], [2.0]])
    found = vector_search.SegmentIndex(np.arange(4), vectors).search(np.arange(1), vectors[:1], 3)
    assert found[["vec_id", "score"]].values.tolist() == [[2, 3 * 10**15], [3, 2 * 10**15], [1, -(1 << 63)]]
