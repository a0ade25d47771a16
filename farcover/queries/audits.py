"""Questions about solutions for trips: do they age, how good can they get, and which point belongs where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcover.operators import nearest, scoring
from farcover.operators.coreset import merged_coreset, weighted_coreset
from farcover.operators.farthest_first import farthest_first_picks
from farcover.operators.solver import solve_grouped
from farcover.plans import kcenter as plans
from farcover.queries._results import persisted_result
from farcover.queries.clustering import ALPHA, K, SEED, SHARDS, Z, _trips
from farcover.sources import points as src
from farcover.sources.tables import read_table


def center_drift(points: DataFrame, period: str, k: int, z: int, num_shards: int, alpha: float = ALPHA, seed: int = SEED) -> DataFrame:
    """Each period's objective with its own centers and with those of the latest earlier period that has points.

    Returns ``period``, n, objective_own, objective_previous and drift, the second by the first objective.  The first period has neither of the
    last two, and where the own objective is 0 there is no drift.  Later points never change a row.
    """
    centers = plans.kcenter_outliers(points, k, z, num_shards, alpha, seed, by=[period]).checkpoint()
    own = plans.score_centers(points, centers, z, [period])
    # One row per period, so a single ordered window over them is cheap.
    following = centers.select(period).distinct().withColumn("_next", F.lead(period).over(Window.orderBy(period)))
    earlier = centers.join(following, period).where("_next IS NOT NULL").drop(period).withColumnRenamed("_next", period)
    previous = scoring.objective_by_key(nearest.assign_nearest_by_key(points, earlier, [period]), [period], z)
    both = own.withColumnRenamed("objective", "objective_own").join(previous.select(period, F.col("objective").alias("objective_previous")), period, "left")
    drift = F.when(F.col("objective_own") > 0, F.col("objective_previous") / F.col("objective_own"))
    return both.select(period, "n", "objective_own", "objective_previous", drift.alias("drift"))


def weekly_center_drift(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z) -> DataFrame:
    """Whether last week's centers still serve this week's pickups; weeks begin on Monday."""
    points = _trips(spark, tables_dir).withColumn("week_start", F.trunc(F.to_date("pickup_ts"), "week"))
    return persisted_result(spark, "weekly_center_drift", points, lambda p: center_drift(p, "week_start", k, z, SHARDS))


def optimality_bounds(points: DataFrame, k: int, z: int, num_shards: int, alpha: float = ALPHA, seed: int = SEED) -> DataFrame:
    """How far the solution can be from the best one: n, objective, lower_bound and worst_ratio.

    Any k+z+1 farthest-first picks are at least as far apart as the last of them was from the others.  With z of them set
    aside, two of the rest must share one of k centers, and one of these two is at least half that distance from it.
    """
    last = farthest_first_picks(points, k + z + 1, seed=seed).where(F.col("rank") == k + z).agg(F.coalesce(F.sqrt(F.max("d2")) / 2, F.lit(0.0)).alias("lower_bound"))
    found = plans.cluster_summary(points, k, z, num_shards, alpha, seed).select("n", "objective")
    ratio = F.when(F.col("lower_bound") > 0, F.col("objective") / F.col("lower_bound"))
    return scoring.one_row_join(found, last).select("n", "objective", "lower_bound", ratio.alias("worst_ratio"))


def optimality_gap(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z) -> DataFrame:
    """The trip solution's objective beside a bound that no solution can beat."""
    return persisted_result(spark, "optimality_gap", _trips(spark, tables_dir), lambda p: optimality_bounds(p, k, z, SHARDS))


def assign_nearest_by_base(spark: SparkSession, tables_dir: str, k: int = 3, z: int = 10, num_shards: int = 2) -> DataFrame:
    """Every pickup's nearest center among those of its own base, with the base's z farthest pickups flagged."""
    def run(points: DataFrame) -> DataFrame:
        centers = plans.kcenter_outliers(points, k, z, num_shards, ALPHA, SEED, by=["base_code"]).checkpoint()
        assigned = nearest.assign_nearest_by_key(points, centers, ["base_code"]).select("id", "base_code", "center_rank", "center_id", "dist")
        outliers = scoring.top_distances_by_key(assigned, ["base_code"], z).select("id", F.lit(True).alias("_out"))
        return assigned.join(outliers, "id", "left").select(*assigned.columns, F.coalesce("_out", F.lit(False)).alias("is_outlier"))

    return persisted_result(spark, "assign_nearest_by_base", _trips(spark, tables_dir), run)


def merge_costs(points: DataFrame, batch: str, k: int, z: int, num_shards: int, alpha: float = ALPHA, seed: int = SEED) -> DataFrame:
    """One row that compares centers from a coreset merged batch by batch with those of all points at once.

    Columns: n, n_batches, coreset_rows, weight_sum, objective_merged, objective_batch and cost_ratio, the one objective by the other.
    Without points the counts are 0 and the rest is null; where all points at once leave an objective of 0 there is no ratio.
    """
    m = k + z + 1
    core = merged_coreset(weighted_coreset(points, m, num_shards, seed, by=[batch]), m, batch, seed).checkpoint()
    counted = points.agg(F.count("*").alias("n"), F.count_distinct(batch).cast("int").alias("n_batches"))
    stored = core.agg(F.count("*").alias("coreset_rows"), F.sum("weight").alias("weight_sum"))
    both = scoring.one_row_join(counted, stored)
    for name, centers in (("merged", solve_grouped(core, k, z, alpha, ["shard", "rank"])), ("batch", plans.kcenter_outliers(points, k, z, num_shards, alpha, seed))):
        both = scoring.one_row_join(both, plans.score_centers(points, centers.checkpoint(), z).select(F.col("objective").alias(f"objective_{name}")))
    ratio = F.when(F.col("objective_batch") > 0, F.col("objective_merged") / F.col("objective_batch"))
    return both.select("n", "n_batches", "coreset_rows", "weight_sum", "objective_merged", "objective_batch", ratio.alias("cost_ratio"))


def coreset_merge_quality(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z) -> DataFrame:
    """What it costs to keep a coreset by merging each day's deliveries into it, instead of reading all trips again."""
    points = src.trip_points(read_table(spark, tables_dir, "trips"), "received_ts").withColumn("received", F.to_date("received_ts"))
    return persisted_result(spark, "coreset_merge_quality", points, lambda p: merge_costs(p, "received", k, z, SHARDS))
