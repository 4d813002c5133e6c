"""Whitening against a direct eigendecomposition; all vectors are made up."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm.whitening import Spectrum, add_rank_one, secular_roots, whiten

SCHEMA = "vec_id bigint, embedding array<float>, label int, n int, x string, component string"


def table(spark, vectors, first: int = 0):
    rows = [(first + i, None if v is None else [None if c is None else float(c) for c in v], 1, 2, "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_roots_lie_between_poles():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([1e-12, 2.0, 1e-3, 4.0])
    roots, apart = secular_roots(poles, weights)
    assert (roots[:-1] >= poles[:-1]).all() and (roots[:-1] <= poles[1:]).all() and poles[-1] < roots[-1] < poles[-1] + weights.sum()
    values = 1 - (weights / apart).sum(axis=1)
    assert (np.abs(values) < 1e-6 * (np.abs(weights / apart).sum(axis=1))).all()


def test_updates_with_equal_eigenvalues_and_untouched_axes():
    values, axes, matrix = np.zeros(6), np.eye(6), np.zeros((6, 6))
    for step in ([3, 0, 0, 0, 0, 0], [0, 3, 0, 0, 0, 0], [0, 0, 3, 0, 0, 0], [1, 1, 1, 0, 0, 1e-30], [0] * 6, [1, 2, 3, 4, 0, 0]):
        step = np.array(step, float)
        matrix += np.outer(step, step)
        values, axes = add_rank_one(values, axes, step)
        assert np.allclose(axes * values @ axes.T, matrix, atol=1e-12) and np.allclose(axes.T @ axes, np.eye(6), atol=1e-13)
        assert (np.diff(values) >= 0).all()


def test_combined_spectra_are_those_of_all_rows():
    rows = np.random.default_rng(4).integers(-50, 50, (90, 8)) + 1000
    parts = [Spectrum.of(rows[0]), Spectrum.of(rows[30])]
    for part, some in zip(parts, (rows[1:30], rows[31:])):
        for row in some:
            part.add(row)
    parts[0].combine(parts[1])
    away = rows - rows.mean(axis=0)
    assert np.allclose(parts[0].values, np.linalg.eigvalsh(away.T @ away)) and (parts[0].sums == rows.sum(axis=0)).all()


@pytest.mark.parametrize("rank", [12, 5])
def test_same_as_direct_decomposition(spark, rank):
    rng = np.random.default_rng(rank)
    vectors = (rng.normal(size=(300, rank)) @ rng.normal(size=(rank, 12))).astype(np.float32)
    if rank == 5:
        vectors = np.repeat(np.round(vectors[:9]), 20, axis=0)  # copies, and fewer directions than dimensions
    odd = [None, [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 3, [1e30] * 12]
    docs = table(spark, vectors).union(table(spark, odd, 1000))
    found = whiten(docs, components=10).collect()
    x = np.floor(vectors.astype(float) * 64).astype(np.int64) + 1_000_000
    n, away = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    size = min(10, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == n * size and {r.n for r in found} == {n} and {r.vec_id for r in found} == set(range(n))
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    exact = np.square(n * x - x.sum(axis=0)).sum(axis=1)
    columns = defaultdict(lambda: np.zeros(n))
    for r in found:
        columns[r.component][r.vec_id] = r.whitened
        assert r.deviation == exact[r.vec_id] and abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9
    for component, column in columns.items():
        direct = away @ axes[:, component - 1] / np.sqrt(values[component - 1])
        assert min(np.abs(column - direct).max(), np.abs(column + direct).max()) < 1e-7


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whiten(table(spark, vectors) if vectors else spark.createDataFrame([], SCHEMA)).collect() == []
