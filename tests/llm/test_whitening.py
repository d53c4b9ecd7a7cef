"""Whitened embeddings against a dense eigensolver on small invented vectors."""

from __future__ import annotations

import numpy as np
import pytest

from slumpline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, whitened string"


def _rows(n: int, size: int, seed: int = 1) -> list[tuple]:
    draw = np.random.default_rng(seed)
    spread = np.concatenate([[9.0, 4.0], np.linspace(1.2, 1.0, size - 2)])
    values = (draw.standard_normal((n, size)) * spread) @ np.linalg.qr(draw.standard_normal((size, size)))[0] + 3
    return [(i, v.astype(np.float32).tolist(), 1, "a") for i, v in enumerate(values)]


def test_whitening_agrees_with_a_dense_solver(spark):
    rows = _rows(900, 40)
    odd = [(2000, None, 0, ""), (2001, [None, *[1.0] * 39], 0, ""), (2002, [float("nan")] * 40, 0, ""), (2003, [float("inf")] * 40, 0, ""), (2004, [], 0, ""), (2005, [1.0, 2.0], 0, "")]
    rows += [(None, rows[5][1], 0, ""), rows[7]]
    vectors = whitening.usable_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    fit = whitening.fitted(vectors, components=12)
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    values, axes = values[::-1][:12], axes[:, ::-1][:, :12]
    assert fit.n == len(rows) and fit.identity_error < 1e-9
    assert np.allclose(fit.variances, values, rtol=1e-10)
    assert np.isclose(fit.total_variance, x.var(axis=0).sum())
    sign = np.sign((fit.components * axes).sum(axis=0))
    assert np.allclose(fit.components * sign, axes, atol=1e-8)
    got = sorted(((r.vec_id is None, r.vec_id, r.square_deviation, r.whitened) for r in whitening.whitened(vectors, fit).collect()), key=lambda r: (r[0], r[1] or 0))
    expected = sorted(((r[0] is None, r[0], int(np.square(fit.n * x[i] - x.sum(axis=0)).sum()), x[i]) for i, r in enumerate(rows)), key=lambda r: (r[0], r[1] or 0))
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert np.allclose(np.array([g[3] for g in got]) * sign, (np.array([e[3] for e in expected]) - x.mean(axis=0)) @ axes / np.sqrt(values), atol=1e-8)


def test_components_of_a_nearly_flat_spectrum():
    draw = np.random.default_rng(3)
    axes = np.linalg.qr(draw.standard_normal((90, 90)))[0]
    values = np.concatenate([[400.0, 130.0], np.linspace(68, 48, 88)])
    passes = []

    def product(block: np.ndarray) -> np.ndarray:
        passes.append(1)
        return axes @ (values[:, None] * (axes.T @ block))

    found, got, _ = whitening.leading_components(product, 90, 20)
    assert np.allclose(got, values[:20], rtol=1e-12) and np.allclose(np.abs((found * axes[:, :20]).sum(axis=0)), 1, atol=1e-12)
    assert len(passes) < 120


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0, "")] * 3, [(1, [0.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")]])
def test_few_vectors(spark, rows):
    """None, one vector repeated, and vectors on a line: components without variance don't come out."""
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    out = whitening.whitened(vectors, whitening.fitted(vectors)).collect()
    assert [len(r.whitened) for r in out] == [len({r[0] for r in rows}) - 1] * len(rows)
