"""The closest pair found by a grid is that of all pairs, and a million points are no problem."""

from __future__ import annotations

import numpy as np
import pytest

from farcover.operators import kernels


def all_pairs(X, positive_only):
    d = np.sqrt(kernels.squared_distances(X, X))[np.triu_indices(len(X), 1)]
    d = d[d > 0] if positive_only else d
    return float(d.min()) if len(d) else None


@pytest.mark.parametrize("dim", [1, 2, 3, 6])
@pytest.mark.parametrize("positive_only", [False, True])
def test_agrees_with_all_pairs(monkeypatch, dim, positive_only):
    monkeypatch.setattr(kernels, "_FEW_ROWS", 2)
    rng = np.random.default_rng(dim)
    samples = [rng.random((300, dim)), rng.integers(0, 7, (300, dim)) * 0.1, rng.normal(0, 1e-4, (200, dim)) + rng.integers(0, 3, (200, 1)), np.full((5, dim), 3.25)]
    samples += [np.arange(300.0)[:, None] * np.ones(dim), np.array([[0.0] * dim, [1e-200] * dim, [1.0] * dim]), np.array([[-0.0] * dim, [0.0] * dim])]
    for X in samples:
        assert kernels.min_pair_distance(X, positive_only) == all_pairs(X, positive_only)


def test_a_million_points():
    rng = np.random.default_rng(0)
    side = np.stack(np.meshgrid(np.arange(1000.0), np.arange(1000.0)), axis=-1).reshape(-1, 2)
    assert kernels.initial_radius(rng.permutation(side), len(side)) == 0.5
    assert 0 < kernels.min_pair_distance(rng.random((1_000_000, 2))) < 1e-5
