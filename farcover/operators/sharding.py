"""Hash shards: every point goes to one of L shards by the seeded hash of its id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.functions.hashing import DEFAULT_SEED, point_hash, shard_of
from farcover.operators.ranking import position_within


def _check_shards(num_shards: int) -> None:
    if num_shards < 1:
        raise ValueError("num_shards must be at least 1")


def with_shard(points: DataFrame, num_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``h`` (the seeded hash) and ``shard = h mod L``."""
    _check_shards(num_shards)
    h = point_hash(F.col("id"), seed)
    return points.withColumn("h", h).withColumn("shard", shard_of(F.col("h"), num_shards))


def shard_points(points: DataFrame, num_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """id, h, shard and shard_order, the 0-based position in the shard sorted by (h, id)."""
    sharded = with_shard(points.select("id"), num_shards, seed)
    ranked = position_within(sharded, ["shard"], ["h", "id"], "shard_order")
    return ranked.select("id", "h", "shard", "shard_order")


def shard_sizes(points: DataFrame, num_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Points per shard for shards 0..L-1, empty shards included."""
    sharded = with_shard(points.select("id"), num_shards, seed)
    counts = sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    spark = points.sparkSession
    all_shards = spark.range(num_shards).select(F.col("id").cast("int").alias("shard"))
    return all_shards.join(counts, "shard", "left").select(
        "shard", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
