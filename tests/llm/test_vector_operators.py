"""Exact search and whitening against brute force, on small vectors made up for
the tests that include nulls, non-finite and very large entries, and ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetflow.llm import exact_search, whitening

SCHEMA = "vec_id long, embedding array<double>, score double, rank int, shard long"
ODD = [(901, None), (902, []), (903, [1.0, None, 0.0, 2.0]), (904, [float("nan"), 0.0, 0.0, 1.0]),
       (905, [float("inf"), 0.0, 0.0, 1.0]), (906, [1.0, 2.0]), (None, None)]


def table(spark, rows):
    return spark.createDataFrame([(*row, 0.5, 3, 9) for row in rows], SCHEMA)


def clustered(n: int, seed: int = 5) -> list[tuple]:
    """Vectors around a few centres, every third one a copy of the same vector."""
    drawn = np.random.default_rng(seed)
    centres = drawn.normal(size=(5, 4))
    return [(i, [0.5, -0.25, 1.0, 0.0] if i % 3 == 0 else (centres[i % 5] + 0.1 * drawn.normal(size=4)).tolist())
            for i in range(n)]


def best_products(rows: list[tuple], every: int, k: int) -> list[tuple]:
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    found = []
    for q in (i for i in whole if i % every == 0):
        scores = {i: sum(a * b for a, b in zip(whole[q], v, strict=True)) for i, v in whole.items() if i != q}
        scores = sorted((-min(max(s, -(1 << 63)), (1 << 63) - 1), i) for i, s in scores.items())
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf,numbers", [(256, 1 << 19), (4, 256)])
def test_highest_products(spark, monkeypatch, leaf, numbers):
    """In one shard and one leaf, and in many of both over several rounds."""
    monkeypatch.setattr(exact_search, "SHARD_NUMBERS", numbers)
    monkeypatch.setattr(exact_search, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(exact_search.BallTree.__init__, "__defaults__", (leaf,))
    rows = clustered(1500)
    vectors = table(spark, [*rows, rows[3], *ODD])
    got = exact_search.highest_products(vectors, F.col("vec_id") % 50 == 0, 7)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_products(rows, 50, 7)


def test_products_of_very_large_vectors(spark):
    rows = [(i, [x * 10.0 ** (i % 40) for x in (0.5, -1.0, float(i), 2.0)]) for i in range(60)]
    got = exact_search.highest_products(table(spark, rows), F.col("vec_id") % 7 == 0, 5)
    assert sorted(map(tuple, got.collect())) == best_products(rows, 7, 5)


def test_fewer_vectors_than_asked_for(spark):
    few = exact_search.highest_products(table(spark, clustered(3)), F.lit(True), 10)
    assert sorted(r["rank"] for r in few.collect()) == [1, 1, 1, 2, 2, 2]
    assert exact_search.highest_products(table(spark, clustered(1)), F.lit(True)).count() == 0
    assert exact_search.highest_products(table(spark, []), F.lit(True)).count() == 0


def test_bounds_hold_for_every_vector_of_a_leaf():
    points = np.array([v for _, v in clustered(700)])
    tree = exact_search.BallTree(points, 16)
    queries = np.random.default_rng(1).normal(size=(50, 4))
    products = queries @ points[tree.order].T
    most = np.maximum.reduceat(products, tree.edges[:-1], axis=1)
    assert (most <= tree.bounds(queries)).all()
    assert sorted(tree.order) == list(range(700))


def whitened(spark, rows, most=32):
    return whitening.whiten(table(spark, [*rows, *ODD]), most).collect()


def test_whitening(spark):
    drawn = np.random.default_rng(2)
    mixed = drawn.normal(size=(400, 4)) @ drawn.normal(size=(4, 4)) * [5, 1, 1, 0.5] + 3
    rows = list(enumerate(mixed.tolist()))
    got = sorted(whitened(spark, [*rows, rows[0]], 3))  # a repeated row counts again
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in rows[i][1]] for i in sorted([*range(400), 0])], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    assert [r["deviation"] for r in got] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    centred = (x - np.array([s / n for s in sums])).astype(float)
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ components[:, ::-1] / np.sqrt(variances[::-1]))[:, :3]
    ours = np.array([r["whitened"] for r in got])
    sign = np.sign((ours * expected).sum(axis=0))
    assert np.abs(ours * sign - expected).max() < 1e-8
    assert got[0]["explained"] == pytest.approx((variances[::-1] / variances.sum())[:3])
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9


def test_whitening_of_dependent_dimensions(spark):
    drawn = np.random.default_rng(4).normal(size=(300, 2)).round(2)
    got = whitened(spark, [(i, [a, b, a, 7.0]) for i, (a, b) in enumerate(drawn.tolist())])
    ours = np.array([r["whitened"] for r in got])
    assert ours.shape == (300, 2)
    assert np.abs(ours.T @ ours / 300 - np.eye(2)).max() < 1e-6
    assert sum(got[0]["explained"]) == pytest.approx(1)


def test_whitening_of_equal_rows_and_of_none(spark):
    assert [list(r["whitened"]) for r in whitened(spark, [(1, [1.0, 2.0, 3.0, 4.0])] * 3)] == [[]] * 3
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0


def test_large_entries_keep_their_limits(spark):
    got = whitened(spark, [(i, [1e300 * (i % 2), float(i), 0.0, 1.0]) for i in range(10)], 1)
    assert len(got) == 10 and all(r["deviation"] == (1 << 63) - 1 for r in got)
