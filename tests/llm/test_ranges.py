"""The range join of vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from cabflow.llm import ranges

COLUMNS = "vec_id bigint, label string, embedding array<float>, node string, kind string, copies int"


def _rows(vectors, labels) -> list[tuple]:
    return [(i, label, None if v is None else [float(x) for x in v], "n", None, 3) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]


def _expected(rows: list[tuple], least: float) -> list[tuple]:
    usable = [r for r in rows if r[1] is not None and r[2] and np.isfinite(r[2]).all() and np.any(r[2])]
    near = {r[0]: set() for r in rows}
    for label, size in {(r[1], len(r[2])) for r in usable}:
        same = [r for r in usable if (r[1], len(r[2])) == (label, size)]
        v = np.array([r[2] for r in same], np.float32).astype(float)
        v /= np.abs(v).max(axis=1, keepdims=True)
        length = np.linalg.norm(v, axis=1)
        for i, j in zip(*np.nonzero(v @ v.T / (length[:, None] * length) >= least), strict=True):
            if i != j:
                near[same[i][0]].add(same[j][0])
    out, component = [], {}
    for i in sorted(near):
        waiting = [i]
        while waiting:
            at = waiting.pop()
            if at not in component:
                component[at] = i
                waiting += near[at]
        out.append((i, len(near[i]), component[i], component[i] == i))
    return out


def _clustered(rng, count: int, size: int) -> np.ndarray:
    centres = rng.normal(size=(count // 12, size))
    spread = rng.choice([0.02, 0.06, 0.1, 0.3], count)[:, None]
    return (centres[rng.integers(0, len(centres), count)] + spread * rng.normal(size=(count, size))) * rng.uniform(0.1, 9, (count, 1))


@pytest.mark.parametrize(("cell", "block"), [(4096, 8192), (40, 8192), (40, 25), (4096, 60)])
def test_all_links_are_counted_once(spark, monkeypatch, cell, block):
    """Whole labels, many cells, cells cut into blocks; one vector is very common, one group very dense."""
    monkeypatch.setattr(ranges, "CELL_VECTORS", cell)
    monkeypatch.setattr(ranges, "BLOCK_VECTORS", block)
    monkeypatch.setattr(ranges, "ROWS_AT_ONCE", 32)
    rng = np.random.default_rng(7)
    vectors = _clustered(rng, 900, 8)
    vectors[200:260] = vectors[3]
    vectors[300:400] = vectors[5] + 0.01 * rng.normal(size=(100, 8)) * np.abs(vectors[5]).max()
    vectors[400] = 1e-30 * vectors[3]
    rows = _rows(vectors, rng.choice(["a", "a", "a", "b", "c"], 900).tolist())
    got = ranges.near_duplicate_vectors(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert sorted(map(tuple, got)) == _expected(rows, 0.98)


def test_vectors_split_by_close_planes_still_meet():
    """Every pair within reach shares a cell that is the home of one of the two."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 6))
    vectors[2000:] = vectors[:2000] + 0.07 * rng.normal(size=(2000, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    home, member = ranges.cells(vectors, vectors[rng.choice(4000, 50, replace=False)], 0.2)
    left, right = np.nonzero(np.triu(vectors @ vectors.T >= 0.98, 1))
    assert (home[left] != home[right]).sum() > 200
    assert (member[left, home[right]] | member[right, home[left]]).all()
    assert member.mean() < 0.5


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], [1, 0], [2, 0.0], [0, 0], None, [], [nan, 1], [nan, 1], [inf, 1], [1, 0], [1, 0, 0], [-1, 0], [-0.0, 1], [0.0, 1]]
    labels = ["a"] * 9 + [None] + ["a"] * 4
    rows = _rows(vectors, labels) + [(20, "a", [1.0, None], None, None, None)]
    got = {r.vec_id: tuple(r)[1:] for r in ranges.near_duplicate_vectors(spark.createDataFrame(rows, COLUMNS)).collect()}
    alone = [3, 4, 5, 6, 7, 8, 9, 10, 11, 20]
    assert got == {
        **{i: (0, i, True) for i in alone}, 0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False), 12: (1, 12, True), 13: (1, 12, False),
    }


def test_repeated_rows_and_no_rows(spark):
    twice = [(1, "a", [1.0, 0.0], "", "", 1)] * 2 + [(2, "a", [0.0, 1.0], "", "", 1), (None, "a", [0.0, 1.0], "", "", 1)]
    df = spark.createDataFrame(twice, COLUMNS)
    got = sorted(map(str, map(tuple, ranges.near_duplicate_vectors(df).collect())))
    assert got == sorted(map(str, [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 0, None, True)]))
    assert ranges.near_duplicate_vectors(df.limit(0)).count() == 0
