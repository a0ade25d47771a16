"""Streaming jobs over ride deliveries.

Ride records arrive in received_ts order, possibly late and possibly as
corrections of earlier deliveries.  The jobs here keep per-trip state in
Spark's state store, keyed by trip id, so the state is spread over the cluster
and restored from the checkpoint after a failure.  Current results are folds of
what the batches wrote: the latest version per trip.  Jobs that need whole days or whole
batches use ``foreachBatch`` and write one folder per batch id, so a replayed
batch rewrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover.functions.distance import is_finite
from farcover.operators import nearest
from farcover.operators.scoring import join_by_key
from farcover.sources.files import child_names

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("base_code", T.StringType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("received_ts", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("dropoff_lat", T.DoubleType()),
        T.StructField("dropoff_lon", T.DoubleType()),
        T.StructField("passengers", T.IntegerType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("driver_note", T.StringType()),
    ]
)


def trip_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ride deliveries read as a stream of the parquet files in ``folder`` (those matching ``file_glob``)."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer) -> None:
    """Starts a stream writer that processes everything available, then waits for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _usable() -> F.Column:
    return is_finite(F.col("pickup_lat")) & is_finite(F.col("pickup_lon"))


def with_nearest_depot(deliveries: DataFrame, centers: list) -> DataFrame:
    """Adds depot_id and dist of the nearest center for usable positions (NULL otherwise)."""
    points = deliveries.withColumn("features", F.array("pickup_lat", "pickup_lon"))
    assigned = nearest.assign_nearest(points, centers)
    usable = _usable()
    return assigned.select(
        *deliveries.columns,
        F.when(usable, F.col("center_id")).alias("depot_id"),
        F.when(usable, F.col("dist")).alias("dist"),
        usable.alias("usable"),
    )


def outlier_alerts(stream: DataFrame, centers: list, radius: float, out_dir: str) -> str:
    """Writes one row per trip decided by its first usable delivery; alerts are those farther than radius.

    Each micro-batch writes the trips that no earlier one decided to a folder named by the batch id, so a replayed
    batch rewrites its own folder and decides the same trips again.
    """
    usable = with_nearest_depot(stream, centers).filter(F.col("usable")).select("trip_id", "received_ts", "dist")
    path = f"{out_dir}/first_deliveries"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"batch={batch_id:012d}"
        first = batch.groupBy("trip_id").agg(F.min(F.struct(F.col("received_ts").isNull(), "received_ts", "dist")).alias("v"))
        first = first.select("trip_id", "v.received_ts", "v.dist", (F.col("v.dist") > radius).alias("alert"))
        earlier = [f"{path}/{name}" for name in child_names(spark, path) if name.startswith("batch=") and name < folder]
        if earlier:
            first = join_by_key(first, spark.read.parquet(*earlier).select("trip_id"), ["trip_id"], "left_anti")
        first.write.mode("overwrite").parquet(f"{path}/{folder}")

    run_to_end(usable.writeStream.foreachBatch(handle).option("checkpointLocation", f"{path}_checkpoint"))
    return path


# date_trunc would shift hours that the session's time zone skips when clocks change.
PICKUP_HOUR_SQL = "pickup_ts - make_dt_interval(0, 0, minute(pickup_ts), extract(SECOND FROM pickup_ts))"


def write_latest_versions(stream: DataFrame, centers: list, out_dir: str) -> str:
    """Keeps every trip's latest version (and its nearest depot) in the state store.

    A streaming aggregation keyed by trip id holds the greatest (received_ts,
    ...) struct per trip, so an older version arriving later never replaces a
    newer one.  Each micro-batch writes the trips it changed to a folder named
    by the batch id; a replayed batch rewrites its own folder.
    """
    assigned = with_nearest_depot(stream, centers)
    latest = assigned.groupBy("trip_id").agg(
        F.max(
            F.struct(
                "received_ts",
                F.expr(PICKUP_HOUR_SQL).alias("window_start"),
                "depot_id",
                "dist",
            )
        ).alias("v")
    )
    path = f"{out_dir}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select("trip_id", "v.*").write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")

    run_to_end(
        latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{out_dir}/_checkpoint")
    )
    return path


def current_versions(versions: DataFrame) -> DataFrame:
    """Folds the written batches: per trip, the row of its latest version."""
    latest = versions.groupBy("trip_id").agg(F.max(F.struct("received_ts", "window_start", "depot_id", "dist")).alias("v"))
    return latest.select("trip_id", "v.*")


def nearest_depot_from_versions(versions: DataFrame) -> DataFrame:
    """id, received_ts, depot_id, dist of each trip whose latest version has a usable position."""
    return current_versions(versions).filter(F.col("depot_id").isNotNull()).select(
        F.col("trip_id").alias("id"), "received_ts", "depot_id", "dist"
    )


def hourly_counts_from_versions(versions: DataFrame) -> DataFrame:
    """Trips per (pickup hour, nearest depot), each counted once by its latest version."""
    current = current_versions(versions).filter(F.col("depot_id").isNotNull())
    return current.groupBy("window_start", "depot_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
