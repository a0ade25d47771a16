"""End-to-end jobs on ride records: the full clustering job and what it writes.

These jobs write their tables under ``farcover.output.dir`` (by default inside
the cluster's ``spark.checkpoint.dir``).  Tables that are updated in place (the
daily history, the stored coreset, a restartable run) live at a stable folder
derived from the source folder and the parameters; one-off outputs get a fresh
folder per run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcover import config
from farcover.functions.distance import squared_distance
from farcover.functions.hashing import point_hash, shard_of
from farcover.operators import cover, nearest, scoring
from farcover.operators.coreset import weighted_coreset
from farcover.operators.solver import solve_grouped
from farcover.plans import kcenter as plans
from farcover.queries.clustering import ALPHA, K, SEED, SHARDS, Z, _trips
from farcover.queries.fixed_centers import objective_by_plan
from farcover.sources import points as src
from farcover.sources.files import child_names, committed, file_versions
from farcover.sources.tables import read_table

CORESET_SCHEMA = "rank int, id bigint, features array<double>, weight bigint, shard int"
SHARDS_AT_A_TIME = 8
ASSIGNMENT_COLUMNS = ["id", "center_rank", "center_id", "dist", "is_outlier"]


def assign_with_outliers(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Every point's nearest center and whether it is one of the z farthest (dist desc, id asc)."""
    spark = points.sparkSession
    rows = nearest.literal_centers(centers)
    if rows == []:
        return spark.createDataFrame([], "id bigint, center_rank int, center_id bigint, dist double, is_outlier boolean")
    assigned = nearest.assign_nearest(points, centers if rows is None else rows)
    outliers = scoring.farthest_points(assigned, z).select("id", F.lit(True).alias("_out"))
    # The outlier list has at most z rows; broadcast it only when z is within the bound.
    side = F.broadcast(outliers) if z <= config.broadcast_max_rows(spark) else outliers
    return assigned.join(side, "id", "left").select(
        "id", "center_rank", "center_id", "dist", F.coalesce(F.col("_out"), F.lit(False)).alias("is_outlier")
    )


def summary_from(assigned: DataFrame, centers: DataFrame, k: int, z: int, num_shards: int) -> DataFrame:
    """The summary row from written assignments and centers, so all outputs agree."""
    spark = assigned.sparkSession
    scored = scoring.objective(assigned, z).select("n", "objective")
    found = centers.select("r_init", "r_final", "n_guesses").limit(1).collect()
    radius = spark.createDataFrame(
        [tuple(found[0]) if found else (None, None, 0)], "r_init double, r_final double, n_guesses int"
    )
    return scoring.one_row_join(scored, radius).select(*plans._summary_columns(k, z, num_shards))


def trip_point_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns every trip point's nearest chosen center, with the z outliers flagged."""
    points = _trips(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centers = plans.kcenter_outliers(points, K, Z, SHARDS, ALPHA, SEED)
    out = config.new_output_dir(spark, "trip_point_assignments")
    assign_with_outliers(points, centers, Z).write.parquet(out)
    points.unpersist()
    return spark.read.parquet(out)


def outlier_trips_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z outlier trips of the solution, farthest first, with their pickup details."""
    assigned = trip_point_assignments(spark, tables_dir)
    outliers = assigned.filter(F.col("is_outlier")).select("id", "dist", "center_id")
    details = _trips(spark, tables_dir).select("id", "base_code", "pickup_ts", "features")
    side = F.broadcast(outliers) if Z <= config.broadcast_max_rows(spark) else outliers
    joined = details.join(side, "id")
    # At most z rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("dist").desc(), F.col("id").asc())
    return joined.select(
        (F.row_number().over(w) - 1).cast("int").alias("rank"),
        "id", "base_code", "pickup_ts", "features", "dist", "center_id",
    )


def trip_cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job on raw rides: clean points, quarantine, centers, assignments, summary.

    Every table is written before the next step reads it back, so the summary
    row is computed from the written assignments and agrees with them.
    """
    root = config.new_output_dir(spark, "trip_cluster_job")
    trips = read_table(spark, tables_dir, "trips")
    src.trips_quarantine(trips).write.parquet(f"{root}/quarantine")
    points = src.trip_points(trips).persist(StorageLevel.MEMORY_AND_DISK)
    plans.kcenter_outliers(points, K, Z, SHARDS, ALPHA, SEED).write.parquet(f"{root}/centers")
    centers = spark.read.parquet(f"{root}/centers")
    assign_with_outliers(points, centers, Z).write.parquet(f"{root}/assignments")
    points.unpersist()
    assigned = spark.read.parquet(f"{root}/assignments")
    summary_from(assigned, centers, K, Z, SHARDS).write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def plan_vs_solution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every depot plan and the computed centers, ranked by objective at the same z."""
    plans_rows = objective_by_plan(spark, tables_dir, Z)
    points = _trips(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    centers = plans.kcenter_outliers(points, K, Z, SHARDS, ALPHA, SEED)
    rows = nearest.collect_centers(centers)
    if rows:
        scored = scoring.objective(nearest.assign_nearest(points, rows), Z).select("objective")
    else:
        scored = spark.createDataFrame([(None,)], "objective double")
    solution = scored.select(F.lit("solution").alias("plan"), F.lit(len(rows)).cast("int").alias("n_centers"), "objective")
    both = plans_rows.unionByName(solution)
    # One row per plan plus one: a handful of rows in one window.
    w = Window.orderBy(F.col("objective").asc_nulls_last())
    return both.select("plan", "n_centers", "objective", F.rank().over(w).cast("int").alias("rank"))


def solution_certificate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks the invariants of the two-round solution on trip points; every flag is true when it holds."""
    points = _trips(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    core = weighted_coreset(points, K + Z + 1, SHARDS, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    centers = solve_grouped(core, K, Z, ALPHA, ["shard", "rank"]).persist(StorageLevel.MEMORY_AND_DISK)
    summary = plans.cluster_summary(points, K, Z, SHARDS, ALPHA, SEED, centers=centers).collect()[0]

    # rho: largest distance from a point to its pick, within its shard.
    sharded = points.withColumn("shard", shard_of(point_hash(F.col("id"), SEED), SHARDS))
    picks = core.select("shard", F.col("rank").alias("center_rank"), F.col("id").alias("center_id"), F.col("features").alias("center"))
    rho = nearest.assign_nearest_by_key(sharded, picks, ["shard"], by_distance=False).agg(F.max("dist")).collect()[0][0]

    n = int(summary["n"])
    weight_sum = core.agg(F.sum("weight")).collect()[0][0] or 0
    n_centers = centers.count()
    matching = centers.join(
        points.select(F.col("id").alias("center_id"), F.col("features").alias("center")), ["center_id", "center"]
    ).count()
    a = centers.select(F.col("center_rank").alias("ra"), F.col("center").alias("ca"))
    b = centers.select(F.col("center_rank").alias("rb"), F.col("center").alias("cb"))
    # At most k centers, so the pair table has at most k*(k-1)/2 rows.
    closest = a.join(b, F.col("ra") < F.col("rb")).agg(F.min(F.sqrt(squared_distance(F.col("ca"), F.col("cb"))))).collect()[0][0]
    r_init, r_final, guesses = summary["r_init"], summary["r_final"], summary["n_guesses"]
    remove = (3 + 4 * ALPHA) * (r_final or 0.0)
    objective_value = summary["objective"]
    row = (
        int(n_centers),
        None if rho is None else float(rho),
        (1 <= n_centers <= K) if n > 0 else n_centers == 0,
        matching == n_centers,
        closest is None or closest > remove,
        not (r_init and r_init > 0) or r_final == r_init * 2 ** (guesses - 1),
        int(weight_sum) == n,
        objective_value is None or objective_value <= remove + (rho or 0.0),
    )
    for df in (centers, core, points):
        df.unpersist()
    return spark.createDataFrame(
        [row],
        "n_centers int, rho double, count_ok boolean, centers_are_points boolean, separated boolean, "
        "doubling_ok boolean, weights_ok boolean, bound_ok boolean",
    )


def _trip_days(spark: SparkSession, tables_dir: str, days) -> DataFrame:
    points = _trips(spark, tables_dir).withColumn("day", F.to_date("pickup_ts"))
    if days is not None:
        points = points.filter(F.col("day").isin([F.lit(d).cast("date") for d in days]))
    return points


def _replace_days(rows: DataFrame, path: str, days) -> DataFrame:
    """Stores rows by ``day`` in place of those that the table at ``path`` has for ``days`` (None: for any day), and returns the table.

    A day that has no rows any more is stored as one row of nulls, which readers leave out.
    """
    spark = rows.sparkSession
    asked = [name[4:] for name in child_names(spark, path) if name.startswith("day=")] if days is None else [str(d) for d in days]
    if asked:
        table = spark.createDataFrame([(d,) for d in asked], "day string").select(F.col("day").cast("date").alias("day")).distinct()
        rows = table.join(rows, "day", "full")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return spark.read.schema(fields).parquet(path)


def daily_cluster_history(spark: SparkSession, tables_dir: str, days=None, k: int = 5, z: int = 20, num_shards: int = 2) -> DataFrame:
    """One cluster summary per pickup day, kept in a day-partitioned table.

    ``days`` limits the run to those dates; only their partitions are
    replaced, so late records are taken in by re-running the days they touch.
    """
    path = config.stable_output_dir(spark, "daily_cluster_history", tables_dir, k, z, num_shards, ALPHA, SEED)
    points = _trip_days(spark, tables_dir, days)
    rows = plans.cluster_summary(points, k, z, num_shards, ALPHA, SEED, by=["day"])
    return _replace_days(rows, path, days).where("n IS NOT NULL").select("day", *plans.SUMMARY_FIELDS)


def incremental_coreset_append(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Stores each pickup day's weighted coreset (replacing that day when stored again), then re-solves.

    The solution is the radius search over every stored row in (day, shard,
    rank) order.  The stored table holds at most days*L*(k+z+1) rows; it is
    solved in one task when it fits ``farcover.solver.maxRows`` and by the
    distributed greedy cover otherwise.
    """
    path = config.stable_output_dir(spark, "stored_coreset", tables_dir, K, Z, SHARDS, SEED)
    points = _trip_days(spark, tables_dir, days)
    day_core = weighted_coreset(points, K + Z + 1, SHARDS, SEED, by=["day"])
    stored = _replace_days(day_core, path, days).where("id IS NOT NULL")
    order = ["day", "shard", "rank"]
    if stored.count() <= config.solver_max_rows(spark):
        return solve_grouped(stored, K, Z, ALPHA, order)
    centers = cover.weighted_kcenter(stored, K, Z, ALPHA, order)
    return centers


def restart_cluster_job(
    spark: SparkSession, tables_dir: str, k: int = K, z: int = Z, num_shards: int = SHARDS, alpha: float = ALPHA, seed: int = SEED
) -> DataFrame:
    """The trip summary job made restartable.

    Each shard's coreset is written to its own folder once complete; a rerun
    with the same source files and parameters reads the finished shards and computes
    only the missing ones, and the summary row is written once and then only
    read.  Changed source files start anew.
    """
    plans.validate_parameters(k, z, num_shards, alpha)
    root = config.stable_output_dir(spark, "restart_cluster_job", tables_dir, file_versions(spark, f"{tables_dir}/trips.parquet"), k, z, num_shards, alpha, seed)
    summary_path = f"{root}/summary"
    if committed(spark, summary_path):
        return spark.read.parquet(summary_path).distinct()
    points = _trips(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    missing = [s for s in range(num_shards) if not committed(spark, f"{root}/coreset/shard={s}")]

    def summarise(s: int) -> None:
        own = points.filter(shard_of(point_hash(F.col("id"), seed), num_shards) == s)
        weighted_coreset(own, k + z + 1, num_shards, seed).drop("shard").write.mode("overwrite").parquet(f"{root}/coreset/shard={s}")

    # A job of its own for each shard, several at a time, so that each is stored as soon as it is done.
    with ThreadPoolExecutor(SHARDS_AT_A_TIME) as pool:
        list(pool.map(summarise, missing))
    core = spark.read.schema(CORESET_SCHEMA).parquet(f"{root}/coreset")
    centers = solve_grouped(core, k, z, alpha, ["shard", "rank"])
    row = plans.cluster_summary(points, k, z, num_shards, alpha, seed, centers=centers)
    row.write.mode("append").parquet(summary_path)  # a write that was stopped may have left the same row
    points.unpersist()
    return spark.read.parquet(summary_path).distinct()
