"""Vector search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from cabflow.llm import neighbours
from cabflow.llm.neighbours import chi_squared_quantile, largest_inner_products


def test_quantile():
    assert abs(chi_squared_quantile(0.95, 16) - 26.296) < 1e-3


@pytest.mark.parametrize("cell", [16_384, 400])
def test_search_finds_the_best(spark, monkeypatch, cell):
    """In one cell, and over several."""
    monkeypatch.setattr(neighbours, "CELL_VECTORS", cell)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[7] = vectors[3]  # a tie
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(5000 + i, v, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank string")
    found = largest_inner_products(df, df.where("vec_id % 50 = 0"), 10).collect()
    assert {r.query_id for r in found} == set(range(0, 3000, 50))
    hits = 0
    for query in range(0, 3000, 50):
        products = vectors @ vectors[query]
        products[query] = -np.inf
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got], products[[v for _, v, _ in got]])
        assert [(-s, v) for _, v, s in got] == sorted((-s, v) for _, v, s in got)
        hits += len({v for _, v, _ in got} & set(np.lexsort((np.arange(3000), -products))[:10].tolist()))
    assert hits >= 0.9 * 600


@pytest.mark.parametrize("cell", [16_384, 20])
def test_ties_go_to_the_smaller_numbers(spark, monkeypatch, cell):
    """Groups of equal vectors larger than what is wanted, and different vectors with equal products."""
    monkeypatch.setattr(neighbours, "CELL_VECTORS", cell)
    rng = np.random.default_rng(5)
    kinds = np.array([[3, 1, 0, 0], [3, 0, 1, 0], [3, 0, 0, 1], [1, 2, 2, 2]], float)
    vectors = kinds[rng.integers(0, 4, 2000)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    asked = [0, 1, 2, 3, 1999]
    found = largest_inner_products(df, df.where(df.vec_id.isin(asked)), 10).collect()
    for query in asked:
        products = vectors @ vectors[query]
        products[query] = -np.inf
        got = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert got == np.lexsort((np.arange(2000), -products))[:10].tolist()


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=3 if i % 4 else 5) for i in range(80)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = largest_inner_products(df, df.where("vec_id < 8"), 5).collect()
    for query in range(8):
        same = [i for i, v in enumerate(vectors) if len(v) == len(vectors[query]) and i != query]
        got = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert got == sorted(same, key=lambda i: -(vectors[i] @ vectors[query]))[:5]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in largest_inner_products(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]
    assert largest_inner_products(few.limit(0), few).count() == 0
    twice = few.union(few).union(few.selectExpr("null", "embedding"))
    assert [tuple(r) for r in largest_inner_products(twice, twice.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]


def test_vectors_spread_over_cells():
    """A tree fitted on part of the points deals all of them out evenly, and into the boxes it names."""
    points = neighbours.projected(np.random.default_rng(1).normal(size=(40_000, 8)) / 9)
    cells = neighbours.Cells.of(points[::10], 300_000, 1.0)
    found = cells.find(points)
    assert len(cells.low) == 32 and np.bincount(found, minlength=32).max() < 2 * 40_000 / 32
    assert (cells.low[found] <= points).all() and (points <= cells.high[found]).all()
