"""Whitening against a plain eigendecomposition of the covariance matrix."""

import numpy as np
import pytest

from ridelake.llm.whitening import Spectrum, fit, to_grid, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("rows", [
    np.random.default_rng(1).normal(size=(200, 12)) * 10.0 ** np.arange(-6, 6),
    np.random.default_rng(2).integers(-2, 3, (200, 12)).astype(float),
    np.repeat(np.eye(12)[:5] * 3, 20, axis=0),
    np.zeros((5, 12)),
], ids=["wide", "whole", "equal", "zero"])
def test_adding_vectors_keeps_the_spectrum(rows):
    spectrum = Spectrum(12)
    for row in rows:
        spectrum.add(row)
    folded = Spectrum(12)
    folded.add_all(rows)
    scatter = rows.T @ rows
    for s in (spectrum, folded):
        assert np.allclose(s.vectors.T @ s.vectors, np.eye(12), atol=1e-12)
        assert np.allclose(s.vectors * s.values @ s.vectors.T, scatter, atol=1e-11 * max(1, scatter.max()))
        assert (np.diff(s.values) >= 0).all()


def _expected(rows, most):
    x = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) for i, v in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    return {i: (n, int(((n * v - sums)**2).sum()), (v - sums / n) @ vectors / np.sqrt(values)) for i, v in x.items()}, values


def test_whitened_vectors_match_the_plain_method(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=8) * [9, 7, 5, 4, 3, 2, 1.5, 1]).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # copies count once
    odd = [(-1, None), (-2, [1.0] * 7 + [None]), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8), (-5, []), (-6, [1.0, 2.0])]
    grid = to_grid(spark.createDataFrame([(*r, "own") for r in rows + odd], SCHEMA).repartition(9))
    model = fit(grid, most=5)
    got = {}
    for r in whiten(grid, model).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    expected, values = _expected(rows, 5)
    assert set(got) == set(expected)
    signs = np.sign([got[0][k + 1].whitened * expected[0][2][k] for k in range(5)])
    for i, (n, deviation, whitened) in expected.items():
        assert {(r.n, r.deviation) for r in got[i].values()} == {(n, deviation)}
        assert np.allclose([got[i][k + 1].whitened for k in range(5)], signs * whitened, atol=1e-9)
    assert model.identity_error < 1e-12
    assert np.allclose(model.eigenvalues, values)


def test_equal_or_no_vectors_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        grid = to_grid(spark.createDataFrame(rows, SCHEMA))
        assert whiten(grid, fit(grid)).count() == 0
