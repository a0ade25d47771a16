"""Invariants of the two-round solution, and request validation, on the small tables."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from farcover.queries import batch, clustering, jobs, sweeps


def test_solution_keeps_its_invariants(spark, small_tables):
    row = jobs.solution_certificate(spark, small_tables).collect()[0]
    assert row["n_centers"] >= 1
    assert all(row[c] for c in ("count_ok", "centers_are_points", "separated", "doubling_ok", "weights_ok", "bound_ok"))


def test_summary_row_agrees_with_written_assignments(spark, small_tables):
    summary = jobs.trip_cluster_job(spark, small_tables).collect()[0]
    assigned = jobs.trip_point_assignments(spark, small_tables)
    assert assigned.count() == summary["n"]
    assert assigned.filter(F.col("is_outlier")).count() == min(summary["z"], summary["n"])
    inliers = assigned.filter(~F.col("is_outlier")).agg(F.max("dist")).collect()[0][0]
    assert inliers == summary["objective"]


def test_restart_returns_the_same_row(spark, small_tables):
    first = jobs.restart_cluster_job(spark, small_tables).collect()
    again = jobs.restart_cluster_job(spark, small_tables).collect()
    plain = jobs.summary_from(
        jobs.trip_point_assignments(spark, small_tables),
        jobs.plans.kcenter_outliers(jobs._trips(spark, small_tables), 10, 100, 4, 2.0, 42), 10, 100, 4,
    ).collect()
    assert first == again
    assert first[0]["objective"] == plain[0]["objective"]


def test_a_stopped_job_computes_only_missing_shards(spark, small_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs.config, "output_root", lambda spark: str(tmp_path))
    plain, calls, allowed = jobs.weighted_coreset, itertools.count(1), [2]

    def summarise(*args):
        if next(calls) > allowed[0]:
            raise RuntimeError("stopped")
        return plain(*args)

    monkeypatch.setattr(jobs, "weighted_coreset", summarise)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.restart_cluster_job(spark, small_tables)
    done = next(calls) - 1
    allowed[0] = done + 3  # the two missing shards, and the number just drawn
    row = jobs.restart_cluster_job(spark, small_tables).first()
    assert next(calls) == done + 4
    assert row == clustering.cluster_summary(spark, small_tables).first()


def test_a_day_without_rides_leaves_the_history(spark, small_tables, tmp_path):
    trips = spark.read.parquet(f"{small_tables}/trips.parquet")
    folder = str(tmp_path / "trips.parquet")
    trips.write.parquet(folder)
    history = {r.day: r for r in jobs.daily_cluster_history(spark, str(tmp_path)).collect()}
    first, second = sorted(history)[:2]
    trips.where(F.to_date("pickup_ts") != F.lit(first)).write.mode("overwrite").parquet(folder)
    assert {r.day for r in jobs.daily_cluster_history(spark, str(tmp_path), days=[second]).collect()} == set(history)
    left = {r.day: r for r in jobs.daily_cluster_history(spark, str(tmp_path), days=[first]).collect()}
    assert left == {day: row for day, row in history.items() if day != first}
    assert {r.day for r in jobs.daily_cluster_history(spark, str(tmp_path)).collect()} == set(left)


def test_shard_count_sweep_covers_every_count(spark, small_tables):
    rows = sweeps.shard_count_sweep(spark, small_tables).collect()
    assert sorted(r["num_shards"] for r in rows) == [1, 2, 4, 8, 16]
    assert all(r["n"] == rows[0]["n"] for r in rows)


def test_requests_are_validated_before_running(spark):
    # Made-up requests, one per rule.
    reqs = spark.createDataFrame(
        [
            (1, "trips", 3, 5, 2, 2.0, None),
            (2, "points/missing", 3, 5, 2, 2.0, 7),
            (3, "trips", 0, 5, 2, 2.0, 7),
            (4, "trips", 3, -1, 2, 2.0, 7),
            (5, "trips", 3, 5, 0, 2.0, 7),
            (6, "trips", 3, 5, 2, None, 7),
            (7, "trips", None, None, None, -1.0, 7),
        ],
        "request_id bigint, dataset string, k int, z int, num_shards int, alpha double, seed bigint",
    )
    names = spark.createDataFrame([("trips",)], "dataset string")
    got = {r["request_id"]: (r["reason"], r["seed"]) for r in batch.validate_requests(reqs, names).collect()}
    assert got == {
        1: (None, 42), 2: ("unknown_dataset", 7), 3: ("invalid_k", 7), 4: ("invalid_z", 7),
        5: ("invalid_num_shards", 7), 6: ("invalid_alpha", 7), 7: ("invalid_k", 7),
    }
