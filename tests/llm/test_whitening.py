"""Whitening against numpy's eigenvectors, on vectors that the tests draw."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart.llm.whitening import Spectrum, fit, rank_one_update, whitened


@pytest.mark.parametrize("seed", range(6))
def test_rank_one_updates(seed):
    """Also with equal eigenvalues, zeros, and a vector along one axis."""
    rng = np.random.default_rng(seed)
    values = np.sort(np.concatenate([rng.uniform(0, 10 ** rng.integers(-6, 9), 12), np.zeros(3), np.full(4, 2.5)]))
    for z in (rng.normal(size=19), rng.normal(size=19) * (rng.random(19) < 0.4), np.eye(19)[7] * 3, np.zeros(19), rng.normal(size=19) * 1e-9):
        new, turned = rank_one_update(values, z)
        matrix, scale = np.diag(values) + np.outer(z, z), values[-1] + z @ z
        assert np.all(np.diff(new) >= 0)
        assert np.abs(turned.T @ turned - np.eye(19)).max() < 1e-12
        assert np.abs(turned * new @ turned.T - matrix).max() < 1e-12 * scale


def test_spectra_of_parts_make_that_of_the_whole():
    rows = np.random.default_rng(1).normal(size=(700, 9)) @ np.diag(np.arange(9.0)) + 1000
    whole = Spectrum(9)
    for part in np.split(rows, [3, 50, 51, 400]):
        other = Spectrum(9)
        other.add_block(part)
        whole.add(other)
    centred = rows - rows.mean(axis=0)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, atol=1e-6)


def vectors_frame(spark, rows):
    return spark.createDataFrame([(i, [None if x is None else float(x) for x in v] if v is not None else None) for i, v in enumerate(rows)],
                                 "vec_id bigint, embedding array<double>")


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(5)
    rows = np.floor(64 * rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12))) + 1_000_000
    frame = vectors_frame(spark, np.concatenate([rows, rows[:50], rows[:1]])).repartition(40)  # repeats count once
    model = fit(frame.select("embedding"), 5)
    values, basis = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert model.n == 900 and np.array_equal(model.sums, rows.sum(axis=0)) and model.identity_error < 1e-10
    assert np.allclose(model.values, values[::-1][:5], rtol=1e-10)
    assert np.allclose(model.explained, values[::-1][:5] / values.sum())
    found = {r.vec_id: r.w for r in frame.select("vec_id", whitened(F.col("embedding"), model).alias("w")).collect()}
    wanted = (rows - rows.mean(axis=0)) @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([found[i] for i in range(900)]), np.abs(wanted), atol=1e-8)


def test_odd_vectors(spark):
    """Null, empty and broken vectors, one of another length, and data that vary in one direction only."""
    line = [[float(i), 2.0 * i, 7.0] for i in range(20)]
    odd = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 1.0], [1.0, 2.0]]
    frame = vectors_frame(spark, line + odd)
    model = fit(frame.select("embedding"), 3)
    found = frame.select(whitened(F.col("embedding"), model).alias("w")).collect()
    assert model.n == 20 and [len(r.w) for r in found[:20]] == [1] * 20 and all(r.w is None for r in found[20:])
    for few in (line[:1] * 5, odd[:5], []):
        model = fit(vectors_frame(spark, few).select("embedding"), 3)
        assert len(model.values) == 0 and model.identity_error == 0
