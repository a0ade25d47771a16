"""Small worked examples of the algorithm, computed by hand from its rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farcover.operators import kernels, nearest, scoring
from farcover.operators.coreset import weighted_coreset
from farcover.operators.farthest_first import farthest_first_picks
from farcover.operators.solver import solve_grouped

# Three tight clusters of four, two nearby stragglers and two far outliers; ids are 1-based.
TOY = [
    (1.0, 1.0), (1.1, 1.1), (0.9, 0.9), (1.0, 0.9),
    (10.0, 1.0), (10.1, 1.1), (9.9, 0.9), (10.0, 0.9),
    (1.0, 10.0), (1.1, 10.1), (0.9, 9.9), (1.0, 9.9),
    (2.0, 2.0), (2.2, 2.0),
    (50.0, 50.0), (-50.0, -50.0),
]


def points(spark, coords, weight=None):
    rows = [(i + 1, [float(x) for x in c]) for i, c in enumerate(coords)]
    df = spark.createDataFrame(rows, "id bigint, features array<double>")
    if weight is not None:
        df = df.withColumn("weight", F.lit(weight).cast("double"))
    return df


def centers_of(spark, coords, ids):
    rows = [(rank, i, [float(x) for x in coords[i - 1]]) for rank, i in enumerate(ids)]
    return spark.createDataFrame(rows, "center_rank int, center_id bigint, center array<double>")


@pytest.mark.parametrize("z, expected", [(0, 72.124892), (1, 63.253458), (2, 1.562050), (3, 1.414214), (4, 0.141421)])
def test_objective_of_fixed_centers(spark, z, expected):
    assigned = nearest.assign_nearest(points(spark, TOY), centers_of(spark, TOY, [1, 5, 9]))
    value = scoring.objective(assigned, z).collect()[0]["objective"]
    assert value == pytest.approx(expected, abs=1e-6)


def test_center_weights_send_ties_to_the_earlier_center(spark):
    w = nearest.center_weights(points(spark, TOY), centers_of(spark, TOY, [1, 5, 9]))
    assert {r["center_id"]: r["n"] for r in w.collect()} == {1: 7, 5: 5, 9: 4}


def test_farthest_points_lists_the_outliers_first(spark):
    assigned = nearest.assign_nearest(points(spark, TOY), centers_of(spark, TOY, [1, 5, 9]))
    ids = [r["id"] for r in scoring.farthest_points(assigned, 4).orderBy("rank").collect()]
    assert ids == [16, 15, 14, 13]


SEARCH = [
    # z, alpha, r_init, r_final, guesses, center ids
    (0, 0.0, 0.05, 3.2, 7, [1, 15, 16]),
    (1, 0.0, 0.05, 3.2, 7, [1, 15, 16]),
    (2, 0.0, 0.05, 0.8, 5, [1, 5, 9]),
    (4, 0.0, 0.05, 0.05, 1, [1, 5, 9]),
    (2, 2.0, 0.05, 0.2, 3, [1, 5, 9]),
]


@pytest.mark.parametrize("z, alpha, r_init, r_final, guesses, ids", SEARCH)
def test_radius_search_grouped(spark, z, alpha, r_init, r_final, guesses, ids):
    rows = solve_grouped(points(spark, TOY, 1), 3, z, alpha, ["id"]).orderBy("center_rank").collect()
    assert [r["center_id"] for r in rows] == ids
    assert rows[0]["r_init"] == pytest.approx(r_init, abs=1e-9)
    assert rows[0]["r_final"] == pytest.approx(r_final, abs=1e-9)
    assert rows[0]["n_guesses"] == guesses


def test_whole_pipeline_in_id_order(spark):
    pts = points(spark, TOY).withColumn("_h", F.col("id")).withColumn("shard", F.lit(0))
    picks = farthest_first_picks(pts, 6, ["shard"], weight="_count").orderBy("rank").collect()
    assert [r["id"] for r in picks] == [1, 16, 15, 6, 10, 14]
    assert [r["weight"] for r in picks] == [4, 1, 1, 4, 4, 2]
    core = spark.createDataFrame([(0, r["rank"], r["id"], r["features"], r["weight"]) for r in picks],
                                 "shard int, rank int, id bigint, features array<double>, weight bigint")
    rows = solve_grouped(core, 3, 2, 2.0, ["shard", "rank"]).orderBy("center_rank").collect()
    assert [r["center_id"] for r in rows] == [1, 6, 10]
    assert rows[0]["r_init"] == pytest.approx(0.781025, abs=1e-6)
    assert rows[0]["n_guesses"] == 1
    assigned = nearest.assign_nearest(points(spark, TOY), [(r["center_rank"], r["center_id"], list(r["center"])) for r in rows])
    assert scoring.objective(assigned, 2).collect()[0]["objective"] == pytest.approx(1.562050, abs=1e-6)


def line(spark, values, weight=1.0):
    return points(spark, [(v,) for v in values], weight)


def test_initial_radius_uses_only_the_first_rows():
    import numpy as np

    assert kernels.initial_radius(np.array([[0.0], [10.0], [10.5]]), 2) == 5.0


def test_equal_distances_count_separately(spark):
    assigned = nearest.assign_nearest(line(spark, [0, 5, -5]), [(0, 1, [0.0])])
    assert scoring.objective(assigned, 1).collect()[0]["objective"] == 5.0


def test_zero_first_radius_moves_on(spark):
    rows = solve_grouped(line(spark, [0, 0, 1, 2]), 1, 0, 0.0, ["id"]).collect()
    assert [r["center_id"] for r in rows] == [1]
    assert rows[0]["r_init"] == 0.0 and rows[0]["r_final"] == 1.0 and rows[0]["n_guesses"] == 3
    assigned = nearest.assign_nearest(line(spark, [0, 0, 1, 2]), [(0, 1, [0.0])])
    assert scoring.objective(assigned, 0).collect()[0]["objective"] == 2.0


def test_identical_points_give_one_coreset_row(spark):
    core = weighted_coreset(line(spark, [3, 3, 3, 3, 3]), 3, 1).collect()
    assert [(r["rank"], r["weight"]) for r in core] == [(0, 5)]


def test_empty_shards_add_nothing(spark):
    core = weighted_coreset(line(spark, [0, 1, 2]), 3, 8).collect()
    assert sum(r["weight"] for r in core) == 3


def test_fewer_points_than_outliers(spark):
    assigned = nearest.assign_nearest(line(spark, [0, 1]), [(0, 1, [0.0])])
    assert scoring.objective(assigned, 5).collect()[0]["objective"] == 0.0


def test_whole_table_and_grouped_farthest_first_agree(spark):
    coords = [(math.cos(i * 0.7) * (1 + i % 5), math.sin(i * 1.3) * (2 + i % 3)) for i in range(300)]
    pts = points(spark, coords)
    whole = farthest_first_picks(pts, 20).orderBy("rank").collect()
    grouped = farthest_first_picks(pts.withColumn("g", F.lit(1)), 20, ["g"]).orderBy("rank").collect()
    assert [(r["id"], r["d2"]) for r in whole] == [(r["id"], r["d2"]) for r in grouped]
    d2 = [r["d2"] for r in whole[1:]]
    assert d2 == sorted(d2, reverse=True)
