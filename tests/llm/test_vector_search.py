"""Exact vector search against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from meridian.llm import vector_search


def expected(ids, vectors, k):
    out = []
    for query in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[query]
        order = [n for n in np.lexsort((ids, -scores)) if n != query][:k]
        out += [(int(ids[query]), rank, int(ids[n]), int(scores[n])) for rank, n in enumerate(order, 1)]
    return sorted(out)


def search(spark, rows, k=5):
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>, rank string")
    return sorted(map(tuple, vector_search.top_k(frame, F.col("vec_id") % 10 == 0, k).collect()))


def test_several_shards_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    make = np.random.default_rng(1)
    vectors = make.integers(-4, 5, (500, 6)).astype(float)
    vectors[100:300] = vectors[7]  # many copies
    ids = make.permutation(500)
    assert search(spark, [(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)]) == expected(ids, vectors, 5)


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 2.0], None), (1, [3.0, 1.0], None), (2, None, None), (3, [1.0, None], None), (4, [float("nan"), 1.0], None),
            (5, [float("inf"), 1.0], None), (None, [1.0, 1.0], None), (10, [1.0, 2.0], None)]
    assert search(spark, rows) == [(0, 1, 1, 5), (0, 2, 10, 5), (10, 1, 0, 5), (10, 2, 1, 5)]
    assert search(spark, rows[2:6]) == []
