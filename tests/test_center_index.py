"""Large center sets give each point the center that comparing all of them gives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farcover.operators import center_index, kernels


def plain(points, centers, by_distance):
    d2 = kernels.squared_distances(points, centers)
    best = (np.sqrt(d2) if by_distance else d2).argmin(axis=1)
    return best, d2[np.arange(len(points)), best]


@pytest.mark.parametrize(("dim", "block_values", "by_distance"), [(2, 1 << 22, True), (2, 500, False), (5, 3000, True)])
def test_agrees_with_all_pairs(spark, monkeypatch, dim, block_values, by_distance):
    monkeypatch.setattr(center_index, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(dim)
    centers = np.concatenate((rng.integers(0, 12, (700, dim)), rng.normal(5, 2, (700, dim)))).astype(float)  # many repeat or tie
    points = np.concatenate((rng.integers(-2, 26, (1500, dim)) / 2, centers[::9])).astype(float)
    table = spark.createDataFrame([(i, p, "kept") for i, p in enumerate(points.tolist())], "id long, features array<double>, dist string")
    sets = spark.createDataFrame([(i, f"c{i}", c) for i, c in enumerate(centers.tolist())], "center_rank int, center_id string, center array<double>")
    best, d2 = plain(points, centers, by_distance)
    got = center_index.assign_nearest_indexed(table, sets, by_distance).orderBy("id").collect()
    assert [(r.center_rank, r.center_id, r.d2) for r in got] == [(b, f"c{b}", d) for b, d in zip(best.tolist(), d2.tolist())]


def test_hundreds_of_thousands_of_centers(spark):
    place = F.array((F.col("id") % 550).cast("double"), F.floor(F.col("id") / 550).cast("double"))
    centers = spark.range(302_500).select(F.col("id").cast("int").alias("center_rank"), F.col("id").alias("center_id"), place.alias("center"))
    points = spark.range(0, 302_500, 7).select("id", F.transform(place, lambda x: x + 0.25).alias("features"))
    got = center_index.assign_nearest_indexed(points, centers)
    assert got.where("center_id != id OR d2 != 0.125").count() == 0 and got.count() == 43_215
