"""Whitening against numpy, and its exact steps against plain integer arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from viewpulse.llm import whitening


def test_products_of_any_size_are_exact():
    rows = np.array([[2**62, -5, 3], [-2**63 + 1, 7, 2]] * 3000, np.int64)
    exact = rows.astype(object)
    assert (whitening.exact_products(rows) == exact.T @ exact).all()


def test_repeated_and_missing_eigenvalues(spark):
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], object)  # times its transpose: 4
    matrix = turn @ np.diag([5, 5, 2, 0]).astype(object) @ turn.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly([20, 20, 8, 0])[::-1]]
    roots = whitening.largest_roots(polynomial, 9)
    assert [root / 2**bits for root, bits in roots] == pytest.approx([20, 20, 8])
    vectors = whitening.eigenvectors(matrix, roots)
    assert np.abs(vectors @ vectors.T - np.eye(3)).max() < 1e-14
    assert np.abs(vectors @ matrix.astype(float) - [[20], [20], [8]] * vectors).max() < 1e-12


def test_coordinates_match_numpy(spark):
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "own") for i, v in enumerate(data)] + [(1000 + i, data[7].tolist(), "own") for i in range(50)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string"), components=3).collect()
    x = np.floor(np.array([r.embedding for r in found], float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = np.array([r.whitened for r in found])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert found[0].explained == pytest.approx((values[:-4:-1] / values.sum()).tolist())
    assert [int(r.deviation) for r in found] == [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for v in x]
    assert found[0].identity_error < 1e-9 and found[0].n == len(fit)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [float("nan"), 1.0]), (4, [1.0, 2.0]), (5, [3.0, 2.5]), (6, [1.0]), (7, [None, 1.0]),
            (8, []), (9, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: r for r in whitening.whiten(vectors).collect()}
    assert sorted(found) == [1, 4, 5] and found[1].whitened == found[4].whitened and len(found[1].whitened) == 1
    same = whitening.whiten(vectors.filter("vec_id IN (1, 4)")).collect()
    assert [(r.whitened, r.explained, r.n) for r in same] == [([], [], 1)] * 2
    assert whitening.whiten(vectors.limit(0)).count() == 0
