"""Best matches of vectors, against the products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import vector_search


def _plain_matches(rows, k, is_query):
    """(query, rank, match, product) by comparing each query row with every other row."""
    kept = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    grid = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in kept]
    found = []
    for at, (q, a) in enumerate(grid):
        if is_query(q):
            scored = [(-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(grid) if other != at]
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(found)


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 18), (7, 50)])
@pytest.mark.parametrize("scale", [1.0, 3000.0])
def test_matches_equal_all_products(spark, monkeypatch, blocks, scale):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "CANDIDATE_SHARE", blocks[1])
    rng = np.random.default_rng(1)
    rows = [(i, (scale * rng.normal(size=40)).tolist()) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(90)]  # one vector that stands very often
    rows += [(7, rows[0][1]), (20, rows[1][1]), (None, rows[2][1]), (400, None), (401, [None, 1.0]), (402, [float("nan")]), (403, [float("-inf")]), (500, []), (501, [2.0]), (-20, [0.0] * 40)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, v array<double>, row string, share int")
    found = vector_search.nearest(table.withColumn("v", vector_search.on_grid(F.col("v"), 64)), "vec_id", "v", F.col("vec_id") % 20 == 0, k=12)
    assert sorted(map(tuple, found.collect())) == _plain_matches(rows, 12, lambda i: i % 20 == 0)


def test_fewer_vectors_than_asked_for(spark):
    for rows in ([], [(20, [1])], [(20, [1]), (21, [2])]):
        table = spark.createDataFrame(rows, "id long, v array<long>")
        assert vector_search.nearest(table, "id", "v", F.col("id") == 20).count() == max(0, len(rows) - 1)


def test_statistics_bound_products_and_spare_most_of_them():
    rng = np.random.default_rng(2)
    steps = np.repeat(rng.integers(-300, 300, (3000, 8)), 8, axis=1) + rng.integers(-5, 5, (3000, 64))
    products = steps @ steps.T
    for segments in vector_search.SEGMENTS:
        s = vector_search.segment_statistics(steps.astype(float), segments).astype(float)
        assert (s @ s.T >= products - 1e-4 * np.abs(products).max()).all()
    vectors = vector_search._Vectors(steps, vector_search.SEGMENTS)
    floor = np.sort(products, axis=1)[:, -20]
    query, other, product, computed = vector_search.candidates_above(vectors, slice(None), vectors, slice(None), floor, 20)
    assert computed < 0.02 * products.size
    assert len(query) == (products > floor[:, None]).sum() and (product == products[query, other]).all()
