"""Nearest centers within each key: right for keys, lengths and ties of any kind, and found without a row-by-row expression."""

from __future__ import annotations

import contextlib
import io

import pytest

from farcover.operators import nearest


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up points in keys of different dimensions: one key is null, one has no centers, and some points have the wrong length.
    points = [(i, key, [float(i % 5), float(i * i % 7), 1.0][:size]) for i in range(60) for key, size in ((None, 2), ("a", 2), ("b", 3), ("none", 2))]
    points += [(99, "a", [1.0]), (98, "b", None), (97, "a", [float("nan"), 1.0])]
    centers = [(key, i, f"c{i}", [float(i % 4), float(i % 3), 1.0][:size]) for key, size, n in ((None, 2, 1), ("a", 2, 9), ("b", 3, 4)) for i in range(n)]
    return (
        spark.createDataFrame(points, "id long, key string, features array<double>").checkpoint(),
        spark.createDataFrame(centers, "key string, center_rank int, center_id string, center array<double>").checkpoint(),
    )


@pytest.mark.parametrize("by_distance", [True, False])
def test_small_sets_give_what_joined_ones_give(monkeypatch, tables, by_distance):
    found = lambda: sorted(map(str, nearest.assign_nearest_by_key(*tables, ["key"], by_distance).collect()))
    batches = found()
    monkeypatch.setattr(nearest, "BROADCAST_VALUES", 0)
    assert batches == found() and len(batches) == 183


def test_points_are_not_compared_row_by_row(tables):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        nearest.assign_nearest_by_key(*tables, ["key"]).explain()
    assert "array_min" not in plan.getvalue() and "ArrowEvalPython" in plan.getvalue()


def test_no_centers_leave_no_points(tables):
    points, centers = tables
    assert nearest.assign_nearest_by_key(points, centers.where("center_rank < 0"), ["key"]).count() == 0
