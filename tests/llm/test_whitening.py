"""Whitened components against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from sqlweave.llm import whitening
from sqlweave.llm.spectra import Spectrum


@pytest.mark.parametrize("kind", ["plain", "flat", "repeated", "large mean", "one"])
def test_spectra_grow_to_the_scatter(kind):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(1 if kind == "one" else 300, 12)) * rng.uniform(0.1, 9, 12)
    if kind == "flat":
        data[:, 4:] = 2.0
    elif kind == "repeated":
        data = np.repeat(np.round(data[:20]), 5, axis=0)
    elif kind == "large mean":
        data = np.round(data) + 1e6
    first, second = Spectrum.empty(12), Spectrum.empty(12)
    for row in data[:70]:
        first.add(row)
    for row in data[70:]:
        second.add(row)
    first.merge(second)
    gaps = data - data.mean(axis=0)
    scatter = gaps.T @ gaps
    assert first.count == len(data) and np.allclose(first.mean, data.mean(axis=0), rtol=1e-12)
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, atol=1e-9 * max(scatter.max(), 1))


def test_whitened_vectors_have_variance_one(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_MERGED", 2)
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.normal(size=(10, 10)))[0]
    data = np.floor(rng.normal(size=(900, 10)) * [9, 8, 7, 6, 5, 4, 3, 2, 1, 0] @ turn * 64) + 1e6
    data[:, 9] = data[:, 0]  # one direction without variance
    # Made-up odd vectors: null, empty, with a null, with NaN, infinite, and a short one.
    odd = [None, [], [None] + [1.0] * 9, [float("nan")] * 10, [float("inf")] * 10, [1.0]]
    rows = [(i, v) for i, v in enumerate([*data.tolist(), *odd])]
    frame = whitening.usable_vectors(spark.createDataFrame(rows, "id long, vector array<double>").repartition(7), "vector")
    model = whitening.fit_whitening(frame)
    covariance = np.cov(data.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(model.variances) == 9 and model.count == 900
    assert np.allclose(model.variances, values[:0:-1], rtol=1e-11) and model.total == pytest.approx(values.sum())
    assert np.allclose(np.abs((model.components * vectors[:, :0:-1]).sum(axis=0)), 1, atol=1e-12)
    assert whitening.identity_error(frame, model) < 1e-9
    got = {r.id: r.whitened for r in whitening.whiten(frame, model).collect()}
    assert sorted(got) == list(range(900))
    want = (data - data.mean(axis=0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    assert np.allclose(np.abs(np.array([got[i] for i in range(900)])), np.abs(want), atol=1e-8)
    assert whitening.fit_whitening(frame.limit(0)) is None
