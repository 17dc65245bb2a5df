"""Whitening against numpy's own eigenvectors, and on rows that cannot be used."""

from __future__ import annotations

import numpy as np
import pytest

from clickscrub.llm import whitening

SCHEMA = "vec_id bigint, embedding array<double>, n int, component string"


@pytest.mark.parametrize("width", [1, 2, 7, 40])
def test_eigenpairs_of_random_matrices(width):
    root = np.random.default_rng(width).standard_normal((width, width))
    matrix = root @ root.T
    values, vectors = whitening.leading_eigenpairs(matrix, 16)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * values[0])


def test_equal_and_zero_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((7, 7)))[0]
    values, vectors = whitening.leading_eigenpairs(turn @ np.diag([5.0, 5, 5, 1, 1, 0, 0]) @ turn.T, 16)
    assert np.allclose(values, [5, 5, 5, 1, 1])
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-12)
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def test_counts_eigenvalues_above_a_shift():
    matrix = np.diag([3.0, 1.0, 2.0]) + 0.1
    tridiagonal = whitening.tridiagonal(matrix)
    for shift in (0.0, 1.5, 2.5, 4.0):
        assert whitening.count_above(*tridiagonal, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitens_distinct_usable_vectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((60, 5)) * [4, 3, 2, 1, 0.5] + 100).tolist()
    odd = [None, [], [None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [1.0, 2.0]]
    rows = [(i, v, 1, "own") for i, v in enumerate([*good, good[0], good[0], *odd])]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).toPandas()
    assert sorted(found.vec_id.unique()) == list(range(62)) and len(found) == 62 * 5

    steps = np.floor(64 * np.array(good)) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - steps.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:60]
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained[:5], values[::-1] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    sums = [int(s) for s in steps.sum(axis=0)]
    deviations = {i: sum((60 * int(x) - s) ** 2 for x, s in zip(row, sums)) for i, row in enumerate(steps)}
    assert all(deviations.get(i, deviations[0]) == d for i, d in zip(found.vec_id, found.deviation))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0], [1.0, 2.0]]], ids=["none", "null", "all_equal"])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(i, v, 1, "") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whiten(table, whitening.fit(table)).collect() == []
