"""Weighted solutions, and the audits of trip solutions, agree with plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from farcover.operators import scoring
from farcover.operators.coreset import merged_coreset, weighted_coreset
from farcover.operators.farthest_first import farthest_first_picks
from farcover.plans import kcenter
from farcover.queries import audits, demand


def plain_objective(rows, z):
    return min(d for d, _ in rows if round(sum(w for e, w in rows if e > d), 6) <= z)


@pytest.mark.parametrize("buckets", [2, 3, 1024])
def test_weighted_objective(spark, buckets):
    rng = random.Random(buckets)
    rows = [(rng.choice([0.0, 1e-9, 2.5, 2.5000000000000004, 7.0, rng.random() * 10]), rng.choice([0.0, 0.1, 1.0, 3.25])) for _ in range(80)]
    table = spark.createDataFrame(rows, "dist double, weight double").checkpoint()
    for z in (0, 0.1, 5, 40.3, 10_000):
        found = scoring.weighted_objective(table, z, buckets)
        assert found["objective"] == plain_objective(rows, z)
        assert found["unserved_weight"] == pytest.approx(sum(w for d, w in rows if d > found["objective"])) and found["unserved_weight"] <= z
    ones = table.withColumn("weight", F.lit(1.0)).withColumn("id", F.monotonically_increasing_id())
    assert scoring.weighted_objective(ones, 7)["objective"] == scoring.objective(ones, 7).first().objective
    assert scoring.weighted_objective(table.limit(0), 1) == {"n": 0, "total_weight": 0.0, "objective": None, "unserved_weight": None}


def points(spark, n=120, weight=1.0):
    # Made-up points on a spiral.
    rows = [(i, [math.cos(i * 0.7) * (1 + i % 9), math.sin(i * 1.3) * (1 + i % 5)], weight * (i % 4), dt.date(2026, 3, 2) + dt.timedelta(i % 3 * 14)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, features array<double>, weight double, day date").checkpoint()


def test_demand_is_carried_by_the_coreset(spark):
    table = points(spark)
    got = sorted(demand.demand_coreset(table, 9, 3).collect())
    same = sorted(weighted_coreset(table, 9, 3, weight="weight").collect())
    assert [tuple(r[:5]) for r in got] == [tuple(r) for r in same]
    assert sum(r.n_points for r in got) == 120


def test_demand_that_is_not_there_needs_no_centers(spark, tmp_path):
    row = demand.place_for_demand(points(spark), str(tmp_path / "a"), 3, 6, 2).first()
    assert row.objective is not None and row.unserved_weight <= 6 and row.r_final >= row.r_init
    assert 1 <= spark.read.parquet(str(tmp_path / "a/centers")).count() <= 3
    row = demand.place_for_demand(points(spark, weight=0.0), str(tmp_path / "b"), 3, 6, 2).first()
    assert row.n == 120 and row.r_init is not None and row.n_guesses == 1 and row.objective is None and row.unserved_weight is None
    row = demand.place_for_demand(points(spark).limit(0), str(tmp_path / "c"), 3, 6, 2).first()
    assert tuple(row) == (0, 0.0, 3, 6, 2, None, None, 0, None, None)


def test_drift_compares_with_the_latest_earlier_period(spark):
    table = points(spark)
    rows = sorted(audits.center_drift(table, "day", 3, 2, 2).collect())
    assert [r.day for r in rows] == [dt.date(2026, 3, d) for d in (2, 16, 30)] and rows[0].objective_previous is None
    for before, row in itertools.pairwise(rows):
        centers = kcenter.kcenter_outliers(table.where(F.col("day") == before.day), 3, 2, 2)
        expected = kcenter.score_centers(table.where(F.col("day") == row.day), centers, 2).first()
        assert row.objective_previous == expected.objective and row.drift == pytest.approx(row.objective_previous / row.objective_own)
    assert sorted(audits.center_drift(table.where("day < '2026-03-20'"), "day", 3, 2, 2).collect()) == rows[:2]


def test_no_solution_beats_the_lower_bound(spark):
    table = points(spark, 14)
    row = audits.optimality_bounds(table, 2, 2, 2).first()
    place = [r.features for r in table.collect()]
    best = min(sorted((min(math.dist(p, c) for c in pair) for p in place), reverse=True)[2] for pair in itertools.combinations(place, 2))
    assert 0 < row.lower_bound <= best <= row.objective and row.worst_ratio >= 1
    row = audits.optimality_bounds(table.limit(0), 2, 2, 2).first()
    assert tuple(row) == (0, None, 0.0, None)


def test_every_pickup_has_a_center_of_its_own_base(spark, small_tables):
    from farcover.queries.clustering import pickup_clusters_by_base

    rows = audits.assign_nearest_by_base(spark, small_tables).collect()
    expected = {r.base_code: (r.n, r.objective) for r in pickup_clusters_by_base(spark, small_tables).collect()}
    for base, (n, objective) in expected.items():
        own = [r for r in rows if r.base_code == base]
        assert len(own) == n and sum(r.is_outlier for r in own) == min(n, 10)
        assert n <= 10 or max(r.dist for r in own if not r.is_outlier) == objective


def test_merged_coreset_follows_a_plain_fold(spark):
    """Every batch's picks join those kept, and each shard picks anew."""
    table, m = points(spark).withColumn("batch", F.to_date("day")), 4
    cores = weighted_coreset(table, m, 2, 42, by=["batch"])
    kept = None
    for (day,) in sorted(table.select("batch").distinct().collect()):
        fresh = cores.where(F.col("batch") == day).select("shard", "id", "features", F.col("weight").cast("double"))
        joined = fresh if kept is None else fresh.unionByName(kept)
        kept = farthest_first_picks(joined, m, ["shard"], 42, "weight").select("shard", "id", "features", "weight").checkpoint()
    merged = merged_coreset(cores, m, "batch").collect()
    assert sorted((r.shard, r.id, r.weight) for r in merged) == sorted((r.shard, r.id, r.weight) for r in kept.collect())
    row = audits.merge_costs(table, "batch", 2, 1, 2).first()
    assert (row.n, row.n_batches, row.weight_sum, row.coreset_rows) == (table.count(), 3, table.count(), len(merged))
    assert row.objective_batch == kcenter.cluster_summary(table, 2, 1, 2).first().objective and row.cost_ratio > 0
    assert tuple(audits.merge_costs(table.limit(0), "batch", 2, 1, 2).first()) == (0, 0, 0, None, None, None, None)
