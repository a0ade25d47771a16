"""Streaming jobs over the ride table read as a stream of deliveries.

Each job runs its stream over everything available (``availableNow``), then returns the
current result folded from what it wrote.  Its folder depends on the tables and the
parameters alone, so a later call, also in another session, reads only new delivery files.
Deliveries are only ever added: a file that is written again under its old name is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import nearest
from farcover.queries.clustering import _trips
from farcover.queries.fixed_centers import _pairs
from farcover.plans import kcenter as plans
from farcover.sources.files import child_names, file_versions
from farcover.sources.tables import read_table
from farcover.streaming import batches, trips

DEFAULT_PLAN = "plan_core"
ALERT_RADIUS = 0.05


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A pattern rather than a plain path, so that the table may be one file or a folder of part files.
    return trips.trip_stream(spark, f"{tables_dir.rstrip('/')}/trips.parque[t]")


def _centers(spark: SparkSession, tables_dir: str, plan: str) -> list:
    return nearest.collect_centers(nearest.depot_centers(read_table(spark, tables_dir, "depots"), plan))


def _folder(spark: SparkSession, job: str, tables_dir: str, *parameters: object) -> str:
    """The job's folder; other depots make another one."""
    return config.stable_output_dir(spark, job, tables_dir, file_versions(spark, f"{tables_dir}/depots.parquet"), *parameters)


def stream_nearest_depot(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Every ride's current nearest depot, kept up to date as deliveries and corrections arrive."""
    out = _folder(spark, "stream_nearest_depot", tables_dir, plan)
    path = trips.write_latest_versions(_stream(spark, tables_dir), _centers(spark, tables_dir, plan), out)
    return trips.nearest_depot_from_versions(spark.read.parquet(path))


def stream_depot_hourly_counts(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Rides per pickup hour and nearest depot; corrections move a ride, redeliveries never add one."""
    out = _folder(spark, "stream_depot_hourly_counts", tables_dir, plan)
    path = trips.write_latest_versions(_stream(spark, tables_dir), _centers(spark, tables_dir, plan), out)
    return trips.hourly_counts_from_versions(spark.read.parquet(path))


def stream_outlier_alerts(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN, radius: float = ALERT_RADIUS) -> DataFrame:
    """One alert per ride whose first usable delivery lies farther than the radius from every depot."""
    out = _folder(spark, "stream_outlier_alerts", tables_dir, plan, radius)
    path = trips.outlier_alerts(_stream(spark, tables_dir), _centers(spark, tables_dir, plan), radius, out)
    return spark.read.parquet(path).filter(F.col("alert")).select("trip_id", "received_ts", "dist")


def stream_daily_kcenter(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 20, num_shards: int = 2) -> DataFrame:
    """Per pickup day, the trip cluster summary: stored once the day is final, and as things stand for days that are still open."""
    out = config.stable_output_dir(spark, "stream_daily_kcenter", tables_dir, k, z, num_shards)
    path = batches.daily_kcenter_stream(_stream(spark, tables_dir), out, k, z, num_shards, 2.0, 42)
    still_open = batches.open_days(spark, out, k, z, num_shards, 2.0, 42)
    found = [spark.read.parquet(path)] if child_names(spark, path) else []
    found += [] if still_open is None else [still_open]
    if not found:
        return plans.cluster_summary(_trips(spark, tables_dir).withColumn("day", F.to_date("pickup_ts")), k, z, num_shards, by=["day"])  # no rows
    days = [rows.select(F.col("day").cast("date").alias("day"), *plans.SUMMARY_FIELDS) for rows in found]
    return days[0].unionByName(days[-1]) if len(days) > 1 else days[0]


def stream_coreset_maintenance(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 100, num_shards: int = 4) -> DataFrame:
    """Centers re-solved from a bounded coreset of all pickups seen, after the last batch."""
    out = config.stable_output_dir(spark, "stream_coreset_maintenance", tables_dir, k, z, num_shards)
    root = batches.coreset_maintenance_stream(_stream(spark, tables_dir), out, k, z, num_shards, 2.0, 42)
    return batches.latest_centers(spark, root)


# Reference SQL (DuckDB) for what each stream holds once the whole table has arrived.
_USABLE = "pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND isfinite(pickup_lat) AND isfinite(pickup_lon)"
_LATEST = f"""latest AS (
  SELECT trip_id AS id, received_ts, pickup_ts, [pickup_lat, pickup_lon] AS features FROM (
    SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_ts DESC) = 1
  ) WHERE {_USABLE}
)"""

STREAM_NEAREST_DEPOT_SQL = f"""
WITH {_LATEST}, {_pairs("latest", "plan = 'plan_core'")}
SELECT id, received_ts, depot_id, dist FROM nearest
"""

STREAM_DEPOT_HOURLY_COUNTS_SQL = f"""
WITH {_LATEST}, {_pairs("latest", "plan = 'plan_core'")}
SELECT date_trunc('hour', pickup_ts) AS window_start, depot_id, count(DISTINCT id) AS n
FROM nearest GROUP BY 1, 2
"""

STREAM_OUTLIER_ALERTS_SQL = f"""
WITH first_usable AS (
  SELECT trip_id AS id, received_ts, [pickup_lat, pickup_lon] AS features FROM trips
  WHERE {_USABLE}
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_ts) = 1
), {_pairs("first_usable", "plan = 'plan_core'")}
SELECT id AS trip_id, received_ts, dist FROM nearest WHERE dist > 0.05
"""
