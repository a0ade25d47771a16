"""Null keys, center sets of any size and changed source files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import nearest, ranking
from farcover.plans import kcenter
from farcover.sources.files import file_versions
from farcover.streaming import trips


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(key, i, [float(i % 7), float(i * i % 11)], 1.0) for i in range(30) for key in (None, "a")]
    return spark.createDataFrame(rows, "key string, id long, features array<double>, weight double").checkpoint()


def test_a_null_key_is_summarised_like_any_other(keyed):
    rows = {r.key: r[1:] for r in kcenter.cluster_summary(keyed, 2, 3, 2, by=["key"]).select("key", *kcenter.SUMMARY_FIELDS).collect()}
    assert rows[None] == rows["a"] and rows["a"][-1] is not None


def test_many_centers_give_what_few_give(spark, keyed):
    points = keyed.where("key = 'a'").select("id", "features")
    centers = points.where("id % 3 = 0").select(F.col("id").cast("int").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center"))
    found = lambda: (sorted(nearest.assign_nearest(points, centers).collect()), sorted(nearest.center_distances(points, centers).collect()))
    expected = found()
    spark.conf.set(config.LITERAL_CENTERS_MAX_CONF, "4")
    try:
        assert found() == expected
    finally:
        spark.conf.unset(config.LITERAL_CENTERS_MAX_CONF)


def test_positions_have_no_gaps_without_reuse_of_shuffles(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = ranking.position_within(spark.range(20_000).withColumn("g", F.col("id") % 3), ["g"], ["id"])
        assert ranked.where("position != id DIV 3").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_hours_stay_as_stored_where_clocks_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:59:59.999999' AS pickup_ts")
        assert table.select(F.expr(trips.PICKUP_HOUR_SQL)).first()[0] == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_file_versions_follow_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    first = file_versions(spark, path)
    assert first == file_versions(spark, path)
    spark.range(3).write.mode("append").parquet(path)
    assert first != file_versions(spark, path)
