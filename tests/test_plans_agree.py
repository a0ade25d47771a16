"""Large groups take the distributed plans; their rows equal those of the one-task-per-group plans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import coreset, farthest_first
from farcover.operators.coreset import weighted_coreset


def keyed_points(spark):
    # Made-up points: one hot key with most rows and two small keys.
    rows = []
    for i in range(400):
        key = "hot" if i % 10 < 8 else ("a" if i % 2 else "b")
        rows.append((i, key, [math.cos(i * 0.37) * (1 + i % 7), math.sin(i * 0.91) * (1 + i % 4)]))
    return spark.createDataFrame(rows, "id bigint, key string, features array<double>")


@pytest.fixture()
def small_limits(spark):
    spark.conf.set(config.SOLVER_MAX_ROWS_CONF, "60")
    yield
    spark.conf.unset(config.SOLVER_MAX_ROWS_CONF)


@pytest.mark.parametrize(("task_values", "candidates", "weight"), [(200, "1024", None), (0, "7", "worth"), (0, "1", None)])
def test_large_groups_give_the_picks_of_small_ones(spark, monkeypatch, task_values, candidates, weight):
    """A hot key alone, and then all groups, are too large for a task; one key is null and positions repeat."""
    pts = keyed_points(spark).withColumn("key", F.when(F.col("key") != "b", F.col("key"))).withColumn("worth", F.col("id") % 4 / 2)
    pts = pts.union(pts.limit(60).withColumn("id", F.col("id") + 1000)).withColumn("m", F.when(F.col("key") == "a", 3).otherwise(12)).checkpoint()
    picks = lambda: sorted(map(str, weighted_coreset(pts, "m", 2, by=["key"], weight=weight).select("key", "shard", "rank", "id", "weight").collect()))
    expected = picks()
    monkeypatch.setattr(farthest_first, "TASK_VALUES", task_values)
    spark.conf.set(config.FARTHEST_FIRST_CANDIDATES_CONF, candidates)
    try:
        assert picks() == expected
    finally:
        spark.conf.unset(config.FARTHEST_FIRST_CANDIDATES_CONF)


def test_large_groups_are_read_once(spark, monkeypatch):
    monkeypatch.setattr(farthest_first, "TASK_VALUES", 0)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    points = keyed_points(spark).checkpoint()
    assert weighted_coreset(points.mapInArrow(count, points.schema), 5, 2).agg(F.sum("weight")).first()[0] == 400
    assert read.value == 400


def test_a_whole_table_is_picked_from_like_one_large_group(spark, monkeypatch):
    """Even where no pick is certain beyond the first of a pass, the table is read once."""
    monkeypatch.setattr(farthest_first, "TASK_VALUES", 0)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    points = keyed_points(spark).checkpoint()
    expected = farthest_first.farthest_first(points, 9, plan="grouped").collect()
    assert sorted(farthest_first.farthest_first(points.mapInArrow(count, points.schema), 9).collect()) == sorted(expected)
    assert read.value == 400


def test_few_shards_do_not_gather_the_points_in_few_tasks(spark, monkeypatch):
    handed_on = []
    monkeypatch.setattr(coreset, "farthest_first_picks", lambda points, *rest: handed_on.append(points) or farthest_first.farthest_first_picks(points, *rest))
    points = keyed_points(spark).repartition(7).checkpoint()
    assert weighted_coreset(points, 3, 2).agg(F.sum("weight")).first()[0] == 400
    assert handed_on[0].rdd.getNumPartitions() == 7


@pytest.mark.parametrize("candidates", ["1", "5", "64"])
def test_whole_table_farthest_first_is_exact_with_few_candidates(spark, candidates):
    from farcover.operators.farthest_first import farthest_first_picks

    # Made-up points with repeated positions, so ties and zero distances occur.
    pts = keyed_points(spark).union(keyed_points(spark).limit(50).withColumn("id", F.col("id") + 1000))
    grouped = farthest_first_picks(pts.withColumn("g", F.lit(1)), 40, ["g"], weight="_count", plan="grouped").collect()
    spark.conf.set(config.FARTHEST_FIRST_CANDIDATES_CONF, candidates)
    try:
        whole = farthest_first_picks(pts, 40, weight="_count").collect()
    finally:
        spark.conf.unset(config.FARTHEST_FIRST_CANDIDATES_CONF)

    def rows(rs):
        return sorted((r["rank"], r["id"], r["d2"], r["weight"]) for r in rs)

    assert rows(whole) == rows(grouped)


def test_a_coreset_packed_by_shard_has_the_picks_of_one_task_per_shard(spark, monkeypatch):
    monkeypatch.setattr(farthest_first, "TASK_VALUES", 0)
    # Made-up points: many share a place, so that most picks are ties.
    rows = [(i, [float(i % 5), float(i % 7)]) for i in range(400)]
    points = spark.createDataFrame(rows, "id long, features array<double>").repartition(3).checkpoint()
    found = [sorted(map(str, weighted_coreset(points, 40, 3, 42, plan=plan).collect())) for plan in ("auto", "grouped")]
    assert found[0] == found[1] and len(found[0]) > 90
    nameless = spark.createDataFrame([(None, [9.0, 9.0])], points.schema)
    more = weighted_coreset(points.union(nameless), 40, 3, 42).collect()
    assert [r["features"] for r in more if r["shard"] is None] == [[9.0, 9.0]] and len(more) == len(found[0]) + 1
