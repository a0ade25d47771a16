"""Jobs for the clustering building blocks and the two-round solution."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import cover, kernels, nearest, scoring, sharding
from farcover.operators import coreset as coreset_ops
from farcover.operators import farthest_first as ff
from farcover.operators.solver import solve_grouped
from farcover.plans import kcenter as plans
from farcover.queries._results import persisted_result
from farcover.sources import points as src
from farcover.sources.tables import read_table
from farcover.queries.points import TRIP_POINTS_SQL

K, Z, SHARDS, ALPHA, SEED = 10, 100, 4, 2.0, 42


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.trip_points(read_table(spark, tables_dir, "trips"))


def _demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.demand_points(read_table(spark, tables_dir, "demand_cells"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.events_points(read_table(spark, tables_dir, "events"))


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.vector_points(read_table(spark, tables_dir, "feature_vectors"))


def trip_coreset(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z, num_shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    return coreset_ops.weighted_coreset(_trips(spark, tables_dir), k + z + 1, num_shards, seed)


def shard_points(spark: SparkSession, tables_dir: str, num_shards: int = 4, seed: int = SEED) -> DataFrame:
    """Every trip point's hash, shard and position within the shard."""
    return sharding.shard_points(_trips(spark, tables_dir), num_shards, seed)


def shard_sizes(spark: SparkSession, tables_dir: str, num_shards: int = 4, seed: int = SEED) -> DataFrame:
    """Trip points per shard, empty shards included."""
    return sharding.shard_sizes(_trips(spark, tables_dir), num_shards, seed)


def farthest_first(spark: SparkSession, tables_dir: str, m: int = 111, seed: int = SEED) -> DataFrame:
    """m spread-out trip points by farthest-first traversal over the whole table."""
    return ff.farthest_first(_trips(spark, tables_dir), m, seed)


def farthest_first_by_key(spark: SparkSession, tables_dir: str, m: int = 20, seed: int = SEED) -> DataFrame:
    """m spread-out vectors within each collection."""
    return ff.farthest_first_by_key(_vectors(spark, tables_dir), m, "collection", seed)


def weighted_coreset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round 1 on trip points: weighted farthest-first picks of every shard."""
    return trip_coreset(spark, tables_dir)


def coreset_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: size, picks, weight check and the largest distance from a point to its pick."""
    points = sharding.with_shard(_trips(spark, tables_dir), SHARDS, SEED)
    core = trip_coreset(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    picks = core.select("shard", F.col("rank").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center"))
    assigned = nearest.assign_nearest_by_key(points, picks, ["shard"], by_distance=False)
    rho = assigned.groupBy("shard").agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.max("dist").alias("rho"))
    sums = core.groupBy("shard").agg(F.count(F.lit(1)).cast("int").alias("picks"), F.sum("weight").cast("bigint").alias("weight_sum"))
    return rho.join(sums, "shard").select("shard", "n", "picks", "weight_sum", "rho")


def initial_radius(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z) -> DataFrame:
    """Half the closest-pair distance among the first k+z+1 coreset rows in (shard, rank) order."""
    n = k + z + 1
    first = trip_coreset(spark, tables_dir, k, z).orderBy("shard", "rank").limit(n)

    def run(table):
        import pyarrow as pa

        from farcover.operators import _arrow

        X = _arrow.features_matrix(table)
        r = kernels.initial_radius(X, n) if X.shape[0] else 0.0
        return pa.table({"n_used": pa.array([X.shape[0]], pa.int32()), "r_init": pa.array([r], pa.float64())})

    # At most k+z+1 rows, so one small Arrow group.
    config.ship_package(spark)
    out = first.withColumn("_g", F.lit(0)).groupBy("_g").applyInArrow(run, "n_used int, r_init double")
    empty = spark.createDataFrame([(0, 0.0)], "n_used int, r_init double")
    return out.unionByName(empty).orderBy(F.col("n_used").desc()).limit(1)


def greedy_cover(spark: SparkSession, tables_dir: str, k: int = 10, alpha: float = ALPHA, r: float = 0.002) -> DataFrame:
    """One greedy cover of the demand points at a fixed radius."""
    return cover.greedy_cover(_demand(spark, tables_dir), k, r, alpha, ["id"])


def weighted_kcenter(spark: SparkSession, tables_dir: str, k: int = 10, z: float = 50, alpha: float = ALPHA) -> DataFrame:
    """Round 2 solver on the whole demand table: doubling radius search with greedy covers."""
    return cover.weighted_kcenter(_demand(spark, tables_dir), k, z, alpha, ["id"])


def weighted_kcenter_by_district(spark: SparkSession, tables_dir: str, k: int = 3, z: float = 5, alpha: float = ALPHA) -> DataFrame:
    """The round 2 solver run separately on every district's demand points."""
    return cover.weighted_kcenter_by_key(_demand(spark, tables_dir), k, z, alpha, ["id"], "district")


def kcenter_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-round solution on trip points: the chosen centers."""
    return plans.kcenter_outliers(_trips(spark, tables_dir), K, Z, SHARDS, ALPHA, SEED)


def cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary row of the two-round solution on trip points, written to a results table."""
    return persisted_result(
        spark, "cluster_summary", _trips(spark, tables_dir), lambda p: plans.cluster_summary(p, K, Z, SHARDS, ALPHA, SEED)
    )


def pickup_clusters_by_base(spark: SparkSession, tables_dir: str, k: int = 3, z: int = 10, num_shards: int = 2) -> DataFrame:
    """The two-round solution per dispatch base: one row per base and center."""
    def run(points: DataFrame) -> DataFrame:
        centers = plans.kcenter_outliers(points, k, z, num_shards, ALPHA, SEED, by=["base_code"]).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        scored = plans.score_centers(points, centers, z, ["base_code"])
        return centers.join(scored, "base_code").select(
            "base_code", "center_rank", "center_id", "center", "r_init", "r_final", "n_guesses", "n", "objective"
        )

    return persisted_result(spark, "pickup_clusters_by_base", _trips(spark, tables_dir), run)


def events_kcenter_summary(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100) -> DataFrame:
    """Which k events best represent (minute of day, value), allowing z anomalies, and their radius."""
    return persisted_result(
        spark, "events_kcenter_summary", _events(spark, tables_dir), lambda p: plans.cluster_summary(p, k, z, 4, ALPHA, SEED)
    )


def events_kcenter_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events summary computed for each event type alone."""
    return persisted_result(
        spark, "events_kcenter_by_type", _events(spark, tables_dir),
        lambda p: plans.cluster_summary(p, 3, 10, 2, ALPHA, SEED, by=["event_type"]),
    )


def vector_kcenter_by_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-round summary for each feature-vector collection, in its own dimension."""
    return persisted_result(
        spark, "vector_kcenter_by_collection", _vectors(spark, tables_dir),
        lambda p: plans.cluster_summary(p, 5, 20, 2, ALPHA, SEED, by=["collection"]),
    )


def lineitem_weighted_kcenter(spark: SparkSession, tables_dir: str, k: int = 5, z: float = 100, alpha: float = ALPHA) -> DataFrame:
    """Weighted k-center on the distinct (quantity, discount) points; center_id is the point's position in feature order."""
    weighted = src.lineitem_weighted_points(read_table(spark, tables_dir, "lineitem")).persist(StorageLevel.MEMORY_AND_DISK)
    centers = cover.weighted_kcenter(weighted.withColumn("id", F.col("features")), k, z, alpha, ["features"])
    rows = centers.collect()
    if not rows:
        return spark.createDataFrame([], "center_rank int, center_id bigint, center array<double>, r_init double, r_final double, n_guesses int")
    # Position in feature order = how many distinct points sort before the center.
    before = weighted.agg(
        *[F.count(F.when(F.col("features") < F.array(*[F.lit(float(x)) for x in r["center"]]), F.lit(1))).alias(f"c{i}") for i, r in enumerate(rows)]
    ).collect()[0]
    data = [(r["center_rank"], int(before[f"c{i}"]), list(r["center"]), r["r_init"], r["r_final"], r["n_guesses"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "center_rank int, center_id bigint, center array<double>, r_init double, r_final double, n_guesses int")


def embeddings_diverse_sample(spark: SparkSession, tables_dir: str, m: int = 50, seed: int = SEED) -> DataFrame:
    """m mutually distant embeddings by farthest-first traversal."""
    points = src.embedding_points(read_table(spark, tables_dir, "embeddings"))
    return ff.farthest_first(points, m, seed)


def center_label_prototypes(spark: SparkSession, tables_dir: str, m: int = 20, seed: int = SEED) -> DataFrame:
    """Labels predicted from the majority label of each point's nearest farthest-first prototype."""
    points = src.embedding_points(read_table(spark, tables_dir, "embeddings"), with_label=True).persist(StorageLevel.MEMORY_AND_DISK)
    protos = ff.farthest_first(points, m, seed).select(
        F.col("rank").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center")
    )
    rows = nearest.collect_centers(protos)
    assigned = nearest.assign_nearest(points, rows)
    votes = assigned.groupBy("center_rank", "label").agg(F.count(F.lit(1)).alias("_v"))
    winner = votes.groupBy("center_rank").agg(F.min(F.struct(-F.col("_v"), F.col("label")))["label"].alias("predicted_label"))
    return assigned.join(F.broadcast(winner), "center_rank").select(
        F.col("id").alias("vec_id"),
        F.col("center_rank").alias("prototype_rank"),
        "predicted_label",
        (F.col("predicted_label") == F.col("label")).alias("correct"),
    )


def radius_guess_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every radius tried on the trip coreset: guess, r, centers chosen, residual weight, success."""
    core = trip_coreset(spark, tables_dir)
    return solve_grouped(core, K, Z, ALPHA, ["shard", "rank"], output="guesses")


def cover_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pick of every radius guess on the trip coreset with its ball and residual weights."""
    core = trip_coreset(spark, tables_dir)
    return solve_grouped(core, K, Z, ALPHA, ["shard", "rank"], output="picks")


def fft_kcenter_baseline(spark: SparkSession, tables_dir: str, k: int = K, z: int = Z, seed: int = SEED) -> DataFrame:
    """k farthest-first centers on all trip points, scored without and with z outliers."""
    points = _trips(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    picks = ff.farthest_first(points, k, seed).select(
        F.col("rank").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center")
    )
    rows = nearest.collect_centers(picks)
    assigned = nearest.assign_nearest(points, rows)
    o0 = scoring.objective(assigned, 0).select(F.col("objective").alias("objective_z0"))
    oz = scoring.objective(assigned, z).select(F.col("objective").alias("objective_z"))
    return scoring.one_row_join(o0, oz).select(F.lit(len(rows)).cast("int").alias("n_centers"), "objective_z0", "objective_z")


# Reference SQL (DuckDB) for the shard assignment of trip points (L=4, seed 42).
SHARD_POINTS_SQL = """
WITH trip_pts AS ({trip_points}),
hashed AS (SELECT id, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS h FROM trip_pts)
SELECT id, h, CAST(h % 4 AS INTEGER) AS shard,
       row_number() OVER (PARTITION BY h % 4 ORDER BY h, id) - 1 AS shard_order
FROM hashed
"""

SHARD_SIZES_SQL = """
WITH shard_pts AS ({shard_points})
SELECT CAST(s.shard AS INTEGER) AS shard, count(p.id) AS n
FROM range(0, 4) s(shard) LEFT JOIN shard_pts p ON p.shard = s.shard
GROUP BY s.shard
"""

SHARD_POINTS_SQL = SHARD_POINTS_SQL.format(trip_points=TRIP_POINTS_SQL)
SHARD_SIZES_SQL = SHARD_SIZES_SQL.format(shard_points=SHARD_POINTS_SQL)
