"""Whitening against sums of Python integers and numpy's covariance."""

import math

import numpy as np
import pytest

from eventflow.llm import jobs, whitening


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    values = rng.integers(-500, 500, (131, 7)) * np.array([1, 3, 0, 10**6, 1, 1, 2])
    values[5, 1] = 1 << 39  # one entry far from the others
    expected = values.astype(object).T @ values.astype(object)
    assert (whitening.cross_products(values) == expected).all()


def test_vectors_are_white(spark):
    rng = np.random.default_rng(2)
    mixed = rng.normal(size=(600, 5)) @ rng.normal(size=(5, 5)) + 7
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(mixed)] + [(0, [float(c) for c in mixed[0]], 1)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0], 1), (902, [math.nan] * 5, 1), (903, [math.inf] + [0.0] * 4, 1), (904, [], 1)]
    vectors = whitening.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int"))
    model = whitening.fit_whitening(vectors)
    out = whitening.whiten(vectors, model, 4).collect()
    x = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(int)
    covariance = np.cov(x.T, bias=True)
    assert model.n == len(out) == 601 and model.identity_error < 1e-9
    assert np.allclose(model.explained, np.sort(np.linalg.eigvalsh(covariance))[::-1] / np.trace(covariance))
    white = np.array([r.whitened for r in out])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4)) and np.allclose(white.mean(axis=0), 0)
    sums = [int(s) for s in x.sum(axis=0)]
    expected = {i: sum((601 * int(c) - s) ** 2 for c, s in zip(row, sums)) for (i, _, _), row in zip(rows, x)}
    assert {r.vec_id: int(r.deviation) for r in out} == expected


def test_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, components in [([], 0), ([(1, [0.5, 1.0])], 0), ([(1, [0.5, 1.0]), (2, [0.5, 3.0])], 1)]:
        vectors = whitening.whole_vectors(spark.createDataFrame(rows, schema))
        model = whitening.fit_whitening(vectors)
        assert model.n == len(rows) and len(model.explained) == components
        assert [len(r.whitened) for r in whitening.whiten(vectors, model).collect()] == [components] * len(rows)


def test_stored_vectors(spark, small):
    rows = jobs.whitening_job(spark, small).collect()
    n = rows[0].n
    assert len(rows) == 32 * n and {r.component for r in rows} == set(range(1, 33))
    assert max(r.identity_error for r in rows) < 1e-9
    first = [r.whitened for r in rows if r.component == 1]
    assert sum(v * v for v in first) / n == pytest.approx(1)
