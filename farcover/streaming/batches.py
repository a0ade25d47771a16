"""Streaming jobs that work on whole micro-batches through ``foreachBatch``.

Each batch writes into a folder named by its batch id, so when Spark replays a
batch after a failure it overwrites that folder rather than adding to it; a
folder counts only once its write committed.  The checkpoint of the stream
records which batches are done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.functions.distance import is_finite
from farcover.operators.coreset import weighted_coreset
from farcover.operators.farthest_first import farthest_first_picks
from farcover.operators.solver import solve_grouped
from farcover.plans import kcenter as plans
from farcover.sources import points as src
from farcover.sources.files import child_names, committed
from farcover.streaming.trips import TRIP_SCHEMA, run_to_end

CORESET_SCHEMA = "shard int, rank int, id bigint, features array<double>, weight bigint"


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def _final_days(spark, staging: str, results: str, lateness: dt.timedelta | None) -> list[dt.date]:
    """Days not yet written whose end lies at least ``lateness`` before the latest pickup seen (all days when None)."""
    rows = spark.read.schema(TRIP_SCHEMA).parquet(staging)
    days = rows.select(F.to_date("pickup_ts").alias("day")).distinct()
    if lateness is not None:
        latest = rows.agg(F.max("pickup_ts")).collect()[0][0]
        if latest is None:
            return []
        cutoff = (latest - lateness).date()
        # A day ends at the next midnight, so it is final once that midnight is at or before the cutoff time.
        days = days.filter(F.date_add(F.col("day"), 1) <= F.lit(cutoff))
    written = {n.split("=", 1)[1] for n in child_names(spark, results) if n.startswith("day=")}
    return sorted(d for (d,) in days.collect() if d is not None and d.isoformat() not in written)


def _summaries(spark, staging: str, days: list[dt.date], k, z, num_shards, alpha, seed) -> DataFrame:
    rows = spark.read.schema(TRIP_SCHEMA).parquet(staging)
    points = src.trip_points(rows).withColumn("day", F.to_date("pickup_ts"))
    points = points.filter(F.col("day").isin([F.lit(d) for d in days]))
    return plans.cluster_summary(points, k, z, num_shards, alpha, seed, by=["day"])


def _write_days(spark, staging: str, results: str, days: list[dt.date], *parameters) -> None:
    if not days:
        return
    (
        _summaries(spark, staging, days, *parameters).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(results)
    )


def daily_kcenter_stream(
    stream: DataFrame, out_dir: str, k: int, z: int, num_shards: int, alpha: float, seed: int, lateness_days: int = 11
) -> str:
    """Per pickup day, the cluster summary, written once when the day can receive no more records.

    Deliveries are staged per batch; a day is final once a pickup more than
    ``lateness_days`` past its end has been seen.  See ``open_days`` for the others.
    Days are clustered on the latest version of each trip.
    """
    staging = f"{out_dir}/staging"
    results = f"{out_dir}/results"
    lateness = dt.timedelta(days=lateness_days)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(_batch_dir(staging, batch_id))
        _write_days(spark, staging, results, _final_days(spark, staging, results, lateness), k, z, num_shards, alpha, seed)

    run_to_end(stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return results


def open_days(spark, out_dir: str, k: int, z: int, num_shards: int, alpha: float, seed: int) -> DataFrame | None:
    """The summaries, as things stand, of days that may still receive records; nothing is stored.  None if there are no such days."""
    staging = f"{out_dir}/staging"
    days = _final_days(spark, staging, f"{out_dir}/results", None) if child_names(spark, staging) else []
    return _summaries(spark, staging, days, k, z, num_shards, alpha, seed) if days else None


def _latest_committed(spark, root: str, before: int) -> str | None:
    names = [n for n in child_names(spark, root) if n.startswith("batch=") and int(n.split("=", 1)[1]) < before]
    for name in sorted(names, reverse=True):
        if committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def coreset_maintenance_stream(
    stream: DataFrame, out_dir: str, k: int, z: int, num_shards: int, alpha: float, seed: int
) -> str:
    """Keeps a weighted coreset of every pickup seen so far and re-solves the centers after each batch.

    Each trip counts once, by a usable delivery of the first batch that has one (the
    stream's deduplication state).  A batch's points are summarised per hash
    shard, merged with the stored coreset, and each shard is summarised again
    to m = k+z+1 weighted picks, so the stored coreset never exceeds L*m rows.
    """
    m = k + z + 1
    usable = is_finite(F.col("pickup_lat")) & is_finite(F.col("pickup_lon"))
    firsts = stream.filter(usable).dropDuplicates(["trip_id"])
    cores = f"{out_dir}/coreset"
    centers_root = f"{out_dir}/centers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = batch.select(F.col("trip_id").alias("id"), F.array("pickup_lat", "pickup_lon").alias("features"))
        fresh = weighted_coreset(points, m, num_shards, seed).select("shard", "id", "features", F.col("weight").cast("double"))
        previous = _latest_committed(spark, cores, batch_id)
        merged = fresh
        if previous is not None:
            stored = spark.read.schema(CORESET_SCHEMA).parquet(previous)
            merged = fresh.unionByName(stored.select("shard", "id", "features", F.col("weight").cast("double")))
        reduced = farthest_first_picks(merged, m, ["shard"], seed, "weight").select(
            "shard", "rank", "id", "features", F.round("weight").cast("bigint").alias("weight")
        )
        path = _batch_dir(cores, batch_id)
        reduced.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(CORESET_SCHEMA).parquet(path)
        centers = solve_grouped(stored, k, z, alpha, ["shard", "rank"])
        centers.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            _batch_dir(centers_root, batch_id)
        )

    run_to_end(firsts.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint"))
    return centers_root


def latest_centers(spark, centers_root: str) -> DataFrame:
    """The centers written after the last committed batch."""
    last = _latest_committed(spark, centers_root, 2**62)
    if last is None:
        return spark.createDataFrame(
            [], "center_rank int, center_id bigint, center array<double>, r_init double, r_final double, n_guesses int, batch_id bigint"
        )
    return spark.read.parquet(last)



