"""Placing centers for measured demand: both rounds, and the score, count weight instead of points."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.functions.hashing import DEFAULT_SEED
from farcover.operators import nearest, scoring
from farcover.operators.farthest_first import farthest_first_picks
from farcover.operators.sharding import with_shard
from farcover.operators.solver import solve_grouped
from farcover.plans.kcenter import validate_parameters
from farcover.queries.clustering import ALPHA, SHARDS, _demand

REPORT = (
    "n bigint, total_weight double, k int, z int, num_shards int, r_init double, r_final double, n_guesses int, objective double, unserved_weight double"
)


def demand_coreset(points: DataFrame, m: int, num_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each shard's farthest-first picks with the weight and number of the points nearest to them: shard, rank, id, features, weight, n_points.

    Weights play no part in picking, so a point without weight can be a pick.
    """
    sharded = with_shard(points.select("id", "features", "weight"), num_shards, seed)
    picks = farthest_first_picks(sharded.select("id", "features", "shard"), m, ["shard"], seed).checkpoint()
    centers = picks.select("shard", F.col("rank").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center"))
    assigned = nearest.assign_nearest_by_key(sharded, centers, ["shard"], by_distance=False)
    sums = assigned.groupBy("shard", F.col("center_rank").alias("rank")).agg(F.sum("weight").alias("weight"), F.count("*").alias("n_points"))
    return picks.select("shard", "rank", "id", "features").join(sums, ["shard", "rank"])


def place_for_demand(points: DataFrame, out_dir: str, k: int, z: int, num_shards: int, alpha: float = ALPHA, seed: int = DEFAULT_SEED) -> DataFrame:
    """Places up to k centers that leave at most z weight unserved; writes them to ``out_dir`` and returns one row about them.

    The objective is the smallest distance beyond which at most z weight lies.  Where there is nothing to serve there are
    no centers, and the objective and the unserved weight are null.
    """
    validate_parameters(k, z, num_shards, alpha)
    spark = points.sparkSession
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    coreset = demand_coreset(points, k + z + 1, num_shards, seed).checkpoint()
    solve = lambda output: solve_grouped(coreset, k, z, alpha, ["shard", "rank"], output=output, integral_weights=False)
    solve("centers").write.parquet(f"{out_dir}/centers")
    centers = spark.read.parquet(f"{out_dir}/centers")
    guesses = solve("guesses").agg(F.min("r"), F.max("r"), F.count("*")).first()  # radii only grow
    if centers.isEmpty():
        n, total = points.agg(F.count("*"), F.sum("weight")).first()
        score = {"n": n, "total_weight": total or 0.0, "objective": None, "unserved_weight": None}
    else:
        score = scoring.weighted_objective(nearest.assign_nearest(points, centers).select("dist", "weight").checkpoint(), z)
    points.unpersist()
    row = (score["n"], score["total_weight"], k, z, num_shards, *guesses, score["objective"], score["unserved_weight"])
    return spark.createDataFrame([row], REPORT)


def weighted_coreset_by_demand(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 50) -> DataFrame:
    """Round 1 on demand points: the picks of each shard with the demand around them."""
    return demand_coreset(_demand(spark, tables_dir), k + z + 1, SHARDS)


def demand_cluster_job(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 50) -> DataFrame:
    """Where k centers should be for all measured demand, and what they leave unserved."""
    return place_for_demand(_demand(spark, tables_dir), config.new_output_dir(spark, "demand_cluster_job"), k, z, SHARDS)
