"""The two-round algorithm for k-center with z outliers.

Round 1 summarises every hash shard by m = k+z+1 weighted farthest-first
picks (:mod:`farcover.operators.coreset`).  Round 2 runs the doubling radius
search with greedy covering on the coreset, earliest meaning coreset order
(shard, rank), with the selection ball (1+2*alpha)*r and removal ball
(3+4*alpha)*r (:mod:`farcover.operators.solver`).  The centers are then scored
exactly against every input point.  The only shuffle of the N points is the
one that brings each shard together; the coreset has at most L*m rows and the
centers at most k.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover.functions.hashing import DEFAULT_SEED
from farcover.operators.coreset import nested_coresets, weighted_coreset
from farcover.operators.nearest import assign_nearest, assign_nearest_by_key, literal_centers
from farcover.operators.scoring import join_by_key, objective, objective_by_key, objectives, one_row_join
from farcover.operators.solver import solve_grouped

CORESETS_AT_A_TIME = 4

SUMMARY_FIELDS = ["n", "k", "z", "num_shards", "r_init", "r_final", "n_guesses", "objective"]


Param = int | float | str


def validate_parameters(k, z, num_shards, alpha) -> None:
    """Rejects parameters for which the algorithm is undefined or would not end.

    Column names (per-run parameters) are checked by the caller before any work.
    """
    if not isinstance(k, str) and (k is None or k < 1):
        raise ValueError("k must be at least 1")
    if not isinstance(z, str) and (z is None or z < 0):
        raise ValueError("z must be non-negative")
    if not isinstance(num_shards, str) and (num_shards is None or num_shards < 1):
        raise ValueError("num_shards must be at least 1")
    if not isinstance(alpha, str) and (alpha is None or alpha < 0):
        raise ValueError("alpha must be non-negative")


def _value(p: Param) -> Column:
    return F.col(p) if isinstance(p, str) else F.lit(p)


def kcenter_outliers(
    points: DataFrame,
    k: Param,
    z: Param,
    num_shards: Param,
    alpha: Param = 2.0,
    seed: Param = DEFAULT_SEED,
    by: Sequence[str] = (),
    weight: str | None = None,
    plan: str = "auto",
) -> DataFrame:
    """Centers of the two-round solution: by..., center_rank, center_id, center, r_init, r_final, n_guesses.

    Parameters are numbers, or names of columns of ``points`` that are constant
    within each group of ``by``, so many runs share one plan.
    """
    validate_parameters(k, z, num_shards, alpha)
    by = list(by)
    if any(isinstance(p, str) for p in (k, z)):
        points = points.withColumn("_m", (_value(k) + _value(z) + 1).cast("int"))
        m: Param = "_m"
    else:
        m = int(k + z + 1)
    coreset = weighted_coreset(points, m, num_shards, seed, by, weight, plan)
    params = [p for p in (k, z, alpha) if isinstance(p, str) and p not in by]
    if params:
        # Carry the per-run parameters to the round-2 groups.
        coreset = join_by_key(coreset, points.select(*by, *params).dropDuplicates(by), by)
    return solve_grouped(
        coreset, k, z, alpha, order=["shard", "rank"], by=by, integral_weights=weight is None
    )


def score_centers(points: DataFrame, centers: DataFrame, z: Param, by: Sequence[str] = ()) -> DataFrame:
    """n and objective (per key when ``by`` is given) of a center set on all points."""
    by = list(by)
    if by:
        assigned = assign_nearest_by_key(points, centers, by)
        scored = objective_by_key(assigned, by, z)
        counts = points.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        return join_by_key(counts, scored.drop("n"), by, "left")
    rows = literal_centers(centers)
    if rows == []:
        n = points.agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        return n.select("n", F.lit(None).cast("double").alias("objective"))
    return objective(assign_nearest(points, centers if rows is None else rows), z).select("n", "objective")


def _summary_columns(k: Param, z: Param, num_shards: Param) -> list:
    return [
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        _value(k).cast("int").alias("k"),
        _value(z).cast("int").alias("z"),
        _value(num_shards).cast("int").alias("num_shards"),
        F.col("r_init").cast("double").alias("r_init"),
        F.col("r_final").cast("double").alias("r_final"),
        F.coalesce(F.col("n_guesses"), F.lit(0)).cast("int").alias("n_guesses"),
        F.col("objective").cast("double").alias("objective"),
    ]


def cluster_summary(
    points: DataFrame,
    k: Param,
    z: Param,
    num_shards: Param,
    alpha: Param = 2.0,
    seed: Param = DEFAULT_SEED,
    by: Sequence[str] = (),
    centers: DataFrame | None = None,
    plan: str = "auto",
    weight: str | None = None,
) -> DataFrame:
    """One report row (per key): n, k, z, num_shards, r_init, r_final, n_guesses, objective.

    The objective is unweighted over all points.  With no points: n = 0, the
    radius fields and objective NULL, n_guesses 0.
    """
    by = list(by)
    if centers is None:
        centers = kcenter_outliers(points, k, z, num_shards, alpha, seed, by, weight=weight, plan=plan)
    centers = centers.persist(StorageLevel.MEMORY_AND_DISK)
    search = centers.groupBy(*by).agg(
        F.first("r_init").alias("r_init"), F.first("r_final").alias("r_final"), F.first("n_guesses").alias("n_guesses")
    )
    if by:
        params = [p for p in (k, z, num_shards) if isinstance(p, str) and p not in by]
        scored = score_centers(points, centers, z, by)
        if params:
            scored = join_by_key(scored, points.select(*by, *params).dropDuplicates(by), by)
        out = join_by_key(scored, search, by, "left")
        return out.select(*[c for c in by if c not in SUMMARY_FIELDS], *_summary_columns(k, z, num_shards))
    scored = score_centers(points, centers, z)
    spark = points.sparkSession
    found = search.collect()
    radius = spark.createDataFrame(
        [tuple(found[0]) if found else (None, None, 0)],
        T.StructType(
            [
                T.StructField("r_init", T.DoubleType()),
                T.StructField("r_final", T.DoubleType()),
                T.StructField("n_guesses", T.IntegerType()),
            ]
        ),
    )
    return one_row_join(scored, radius).select(*_summary_columns(k, z, num_shards))


def cluster_summaries(points: DataFrame, runs: Sequence[tuple[int, int, int, int]], alpha: float = 2.0) -> DataFrame:
    """A report row for each of several runs over the same points, given as (k, z, num_shards, seed): seed and the fields of a summary."""
    return numbered_summaries(points, [(*run, alpha) for run in runs]).drop("run")


def numbered_summaries(points: DataFrame, runs: Sequence[tuple[int, int, int, int, float]]) -> DataFrame:
    """As ``cluster_summaries``, for runs that each have an alpha, their last value: ``run``, the position in ``runs``, seed and the fields of a summary.

    The points are not copied for the runs.  Runs with the same shards share their picks, the coresets are solved side by side, and
    one more reading of the points scores all centers.
    """
    for k, z, num_shards, _, alpha in runs:
        validate_parameters(k, z, num_shards, alpha)
    spark = points.sparkSession
    sizes: dict[tuple[int, int], list[int]] = {}
    for k, z, num_shards, seed, _ in runs:
        sizes.setdefault((num_shards, seed), []).append(k + z + 1)
    with ThreadPoolExecutor(CORESETS_AT_A_TIME) as pool:
        cores = list(pool.map(lambda shards: nested_coresets(points, sizes[shards], *shards), sizes))
    core = reduce(DataFrame.unionByName, (c.withColumns({"num_shards": F.lit(n), "seed": F.lit(seed).cast("long")}) for c, (n, seed) in zip(cores, sizes)))
    table = spark.createDataFrame([(i, *run, run[0] + run[1] + 1) for i, run in enumerate(runs)], "run int, k int, z int, num_shards int, seed long, alpha double, m int")
    solved = solve_grouped(core.join(F.broadcast(table), ["num_shards", "seed", "m"]), "k", "z", "alpha", ["shard", "rank"], by=["run"])
    found: dict[int, list] = {}
    for row in solved.orderBy("run", "center_rank").collect():  # at most k for each run
        found.setdefault(row["run"], []).append(row)
    scored = objectives(points, {i: np.array([r["center"] for r in rows]) for i, rows in found.items()}, {i: runs[i][1] for i in found})
    search = spark.createDataFrame([(i, rows[0]["r_init"], rows[0]["r_final"], rows[0]["n_guesses"]) for i, rows in found.items()], "run int, r_init double, r_final double, n_guesses int")
    return scored.join(search, "run").join(table, "run").select("run", "seed", *_summary_columns("k", "z", "num_shards"))
