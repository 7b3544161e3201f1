"""Whitened vectors agree with a direct decomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from solvent.llm.whitening import Spectrum, whiten


@pytest.mark.parametrize("rank", [1, 3, 12])
def test_updates_keep_the_spectrum(rank):
    draw = np.random.default_rng(rank)
    x = draw.integers(-50, 50, (200, rank)) @ draw.integers(-3, 4, (rank, 12))
    parts = [Spectrum(np.zeros(12, np.int64)) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 3 if i < 199 else 0].add(row)
    whole = Spectrum(np.zeros(12, np.int64))
    for part in parts:
        whole.join(part)
    centred = x - x.mean(0)
    scatter = centred.T @ centred
    assert whole.n == 200 and (whole.sums == x.sum(0)).all()
    np.testing.assert_allclose(whole.values, np.linalg.eigvalsh(scatter), atol=1e-9 * np.trace(scatter))
    np.testing.assert_allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-9 * np.trace(scatter))
    np.testing.assert_allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-9)


def test_whitened_as_by_hand(spark):
    draw = np.random.default_rng(8)
    vectors = (draw.normal(0, 1, (400, 5)) @ draw.normal(0, 1, (5, 5)) + 3).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[0]) for i in range(400, 600)] + [(None, vectors[1]), (7, vectors[2])]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 5), (903, [float("inf")] * 5)]
    found = whiten(spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, key string"), most=4).collect()
    assert sorted((r.vec_id for r in found), key=str) == sorted((i for i, _ in rows), key=str)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    fit = np.unique(np.floor(64 * np.array([v for _, v in rows])).astype(int), axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in found:
        if r.vec_id in (None, 7):
            continue
        x = whole[r.vec_id]
        assert r.n == len(fit) and int(r.deviation) == int(((len(fit) * x - fit.sum(0)) ** 2).sum())
        expected = (x - fit.mean(0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        np.testing.assert_allclose(np.abs(r.whitened), np.abs(expected), atol=1e-9)
        np.testing.assert_allclose(r.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
        assert r.identity_error < 1e-9
    assert len({np.sign(r.whitened[0] * (whole[r.vec_id] - fit.mean(0)) @ components[:, -1]) for r in found if r.vec_id not in (None, 7)}) == 1


def test_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<double>")
    assert [(r.whitened, int(r.deviation), r.n) for r in whiten(same).collect()] == [([], 0, 1)] * 2
    assert whiten(same.where("false")).count() == 0
