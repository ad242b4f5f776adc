"""Exact top-k search against all inner products. Vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from parbook.llm import sorted_lists


def _brute_force(rows, k, every):
    """Every query with every vector, in plain Python."""
    whole = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            numbers = [math.floor(256 * x) for x in vector]
            whole[vec_id] = min(whole.get(vec_id, numbers), numbers)
    found = set()
    for query in (i for i in whole if i % every == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
        found |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block_vectors", [4096, 60])
def test_every_query_finds_its_best_partners(spark, monkeypatch, block_vectors):
    monkeypatch.setattr(sorted_lists, "BLOCK_VECTORS", block_vectors)
    random.seed(4)
    rows = [(i, [random.gauss(0, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(i + 1000, rows[50][1]) for i in range(9)]  # equal scores
    rows += [(2000, None), (2001, [0.1, None] * 3), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (None, [9.0] * 6)]
    rows += [(2050, [0.0] * 6), (2100, []), (2101, [5.0]), rows[100], (100, [0.9] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, block int")
    got = sorted_lists.nearest_vectors(vectors)
    assert {tuple(r) for r in got.collect()} == _brute_force(rows, 5, 50)


def test_few_or_no_partners(spark):
    shape = "vec_id bigint, embedding array<float>"
    assert sorted_lists.nearest_vectors(spark.createDataFrame([], shape)).collect() == []
    assert sorted_lists.nearest_vectors(spark.createDataFrame([(0, [1.0])], shape)).collect() == []
    pair = sorted_lists.nearest_vectors(spark.createDataFrame([(0, [1.0]), (7, [-0.5])], shape))
    assert [tuple(r) for r in pair.collect()] == [(0, 1, 7, -32768)]


def test_reading_stops_before_the_lists_end():
    random_values = np.random.default_rng(1).normal(0, 30, (2000, 4)).astype(np.int64)
    block = sorted_lists.Block(np.arange(2000), random_values)
    unread = block.order[:, 1500:].copy()
    block.order[:, 1500:] = -1  # would fail if it were read
    ids, scores = block.search(np.array([40, -10, 3, 0]), 5)
    want = random_values @ np.array([40, -10, 3, 0])
    assert scores.tolist() == sorted(want, reverse=True)[:5] and want[ids].tolist() == scores.tolist() and len(unread)
