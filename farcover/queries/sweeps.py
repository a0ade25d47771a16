"""Parameter sweeps of the two-round job on trip points.

All runs of a sweep read the same points, which are never copied: runs that differ in k alone share their farthest-first picks,
the coresets of all runs are solved side by side, and all centers are scored together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farcover.plans import kcenter as plans
from farcover.queries._results import persisted_result
from farcover.queries.clustering import ALPHA, K, SEED, SHARDS, Z, _trips


def k_sweep(spark: SparkSession, tables_dir: str, k_max: int = 20, z: int = Z) -> DataFrame:
    """The trip cluster summary for every k from 1 to k_max."""
    runs = [(k, z, SHARDS, SEED) for k in range(1, k_max + 1)]
    return persisted_result(spark, "k_sweep", _trips(spark, tables_dir), lambda p: plans.cluster_summaries(p, runs, ALPHA).drop("seed"))


def seed_stability(spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """The trip cluster summary for every hash seed."""
    runs = [(K, Z, SHARDS, seed) for seed in seeds]
    return persisted_result(spark, "seed_stability", _trips(spark, tables_dir), lambda p: plans.cluster_summaries(p, runs, ALPHA))


def shard_count_sweep(spark: SparkSession, tables_dir: str, shard_counts: tuple[int, ...] = (1, 2, 4, 8, 16)) -> DataFrame:
    """The trip cluster summary for every shard count L."""
    runs = [(K, Z, num_shards, SEED) for num_shards in shard_counts]
    return persisted_result(spark, "shard_count_sweep", _trips(spark, tables_dir), lambda p: plans.cluster_summaries(p, runs, ALPHA).drop("seed"))
