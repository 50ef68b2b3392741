"""Vector searches against brute force over small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import neighbours, search

SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Three clouds, with one vector that occurs often and some ties."""
    rng = np.random.default_rng(3)
    data = np.round(rng.normal(size=(1500, 8)) + 6 * rng.integers(0, 3, (1500, 1)), 2)
    data[300:700] = data[0]
    return data


def _table(spark, data: np.ndarray):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(5000, None), (5100, [float("nan")] * 8), (5200, [None] * 8), (5300, [1.0]), (None, [1.0] * 8), (5400, [])]
    return spark.createDataFrame(rows + odd, SCHEMA).withColumn("cost", F.lit("clash"))


def test_neighbours_are_exact_without_stretch(spark, vectors):
    table = _table(spark, vectors).union(spark.createDataFrame([(5500, [0.0] * 8, "")], f"{SCHEMA}, cost string"))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, k=10, stretch=1, shard_rows=400)
    expected = []
    for q in range(0, 1500, 100):
        away = np.linalg.norm(vectors - vectors[q], axis=1)
        order = [i for i in np.lexsort((np.arange(1500), away)) if i != q][:10]
        expected += [(q, n, i, away[i]) for n, i in enumerate(order, 1)]
    got = sorted(map(tuple, found.collect()))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose([g[3] for g in got], [e[3] for e in expected], rtol=1e-12)


def test_stretched_search_leaves_out_little(spark):
    data = np.random.default_rng(4).normal(size=(3000, 32))
    found = neighbours.nearest_neighbours(_table(spark, data), F.col("vec_id") % 50 == 0, k=10, shard_rows=1000).collect()
    true = set()
    for q in range(0, 3000, 50):
        order = np.argsort(np.linalg.norm(data - data[q], axis=1))[1:11]
        true |= {(q, int(i)) for i in order}
    got = {(r["query_id"], r["vec_id"]) for r in found}
    assert len(got) == len(true) and len(got & true) >= 0.9 * len(true)


def test_products_over_many_blocks_equal_brute_force(spark, vectors):
    found = search.top_products(_table(spark, vectors), F.col("vec_id") % 20 == 0, k=20, block_rows=200)
    whole, expected = np.floor(64 * vectors).astype(int), []
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        expected += [(q, n, int(i), int(scores[i])) for n, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_distant_clouds_are_not_compared():
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(2000, 4)), rng.normal(size=(2000, 4)) - 50])
    best = search.Best(np.full(100, np.iinfo(np.int64).max), 5)
    compared = []
    products, search.exact_products = search.exact_products, lambda a, b: compared.append(a.shape[0] * b.shape[0]) or products(a, b)
    try:
        search.search_trees(points[:100] + 60, np.arange(100), points, np.arange(4000), best)
    finally:
        search.exact_products = products
    assert sum(compared) <= 100 * 2500


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0])], SCHEMA)
    for find, times in ((neighbours.nearest_neighbours, 1), (search.top_products, 2)):
        assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in find(table, F.col("vec_id") == 0).collect()) == [(0, 1, 1), (0, 2, 1)][:times]
        assert find(table.limit(0), F.col("vec_id") == 0).count() == 0
        assert find(table, F.lit(None).cast("boolean")).count() == 0
