"""Several runs over the same points give what each gives alone, without copies of the points."""

from __future__ import annotations

import pytest

from farcover.operators import farthest_first
from farcover.plans import kcenter
from farcover.queries import sweeps


@pytest.mark.parametrize("task_values", [1 << 20, 0])
def test_runs_together_give_what_each_gives_alone(spark, monkeypatch, task_values):
    monkeypatch.setattr(farthest_first, "TASK_VALUES", task_values)
    # Made-up points; some repeat, and the last run wants more picks than a shard has places.
    points = spark.createDataFrame([(i, [float(i % 13), float(i * i % 17)]) for i in range(300)], "id long, features array<double>").checkpoint()
    runs = [(2, 3, 2, 42), (3, 3, 2, 42), (3, 3, 3, 42), (2, 3, 2, 7), (5, 280, 2, 42)]
    alone = [kcenter.cluster_summary(points, k, z, shards, 2.0, seed).first() for k, z, shards, seed in runs]
    together = kcenter.cluster_summaries(points, runs).collect()
    assert sorted(row[1:] for row in together) == sorted(tuple(row) for row in alone)


def test_a_sweep_does_not_copy_the_points(spark, monkeypatch, small_tables):
    seen = []
    real = farthest_first.farthest_first_picks
    monkeypatch.setattr("farcover.operators.coreset.farthest_first_picks", lambda points, *rest: seen.append(points.count()) or real(points, *rest))
    n = {row["n"] for row in sweeps.k_sweep(spark, small_tables, 3).collect()}
    assert n == set(seen) and len(seen) == 1
