"""Jobs that build and check the clean point sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.sources import point_text
from farcover.sources import points as src
from farcover.sources.tables import read_table


def trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean pickup points of rides (latest version per trip, usable position)."""
    return src.trip_points(read_table(spark, tables_dir, "trips"))


def trips_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns the rides left out of the trip points, with the reason."""
    out = config.new_output_dir(spark, "trips_quarantine")
    src.trips_quarantine(read_table(spark, tables_dir, "trips")).write.parquet(out)
    return spark.read.parquet(out)


TRIP_COLUMNS = [
    "trip_id", "base_code", "vehicle_id", "pickup_ts", "received_ts", "status", "pickup_lat", "pickup_lon",
    "dropoff_lat", "dropoff_lon", "passengers", "fare", "driver_note",
]


def merge_trips(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges a batch of deliveries into the current-trips table by trip_id.

    The version with the larger received_ts wins; exact copies are identical,
    so merging a batch twice, or batches in any order, gives the same table.
    """
    rows = batch.select(*TRIP_COLUMNS) if current is None else current.select(*TRIP_COLUMNS).unionByName(batch.select(*TRIP_COLUMNS))
    return src.latest_versions(rows, TRIP_COLUMNS).select(*TRIP_COLUMNS)


def trips_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-trips table after merging every week of deliveries (by received_ts) in turn.

    Each merge writes a new version of the table; the last week is merged a
    second time to show that re-running a batch changes nothing.
    """
    trips = read_table(spark, tables_dir, "trips")
    week = F.date_trunc("week", F.col("received_ts"))
    weeks = [r[0] for r in trips.select(week.alias("w")).distinct().orderBy("w").collect()]
    root = config.new_output_dir(spark, "trips_current")
    current = None
    for i, w in enumerate(weeks + weeks[-1:]):
        batch = trips.filter(week == F.lit(w))
        merged = merge_trips(current, batch)
        path = f"{root}/v{i:04d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return spark.createDataFrame([], trips.select(*TRIP_COLUMNS).schema)
    return current


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides delivered more than once: row, version and exact-repeat counts, and whether the position moved."""
    trips = read_table(spark, tables_dir, "trips").select(*TRIP_COLUMNS)
    # Both aggregations group by trip_id first, so one shuffle serves them.
    by_trip = trips.repartition("trip_id")
    distinct_rows = by_trip.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    position = F.struct("received_ts", "pickup_lat", "pickup_lon")
    per_trip = distinct_rows.groupBy("trip_id").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("_n_distinct"),
        F.count_distinct("received_ts").cast("bigint").alias("n_versions"),
        F.min(position).alias("_first"),
        F.max(position).alias("_last"),
    )
    same_lat = F.col("_first.pickup_lat").eqNullSafe(F.col("_last.pickup_lat"))
    same_lon = F.col("_first.pickup_lon").eqNullSafe(F.col("_last.pickup_lon"))
    return per_trip.filter(F.col("n_rows") > 1).select(
        "trip_id",
        "n_rows",
        "n_versions",
        (F.col("n_rows") - F.col("_n_distinct")).cast("bigint").alias("n_exact_repeats"),
        (~(same_lat & same_lon)).alias("position_changed"),
    )


def demand_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand cells as weighted points."""
    return src.demand_points(read_table(spark, tables_dir, "demand_cells"))


def events_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events as [minute of day, value] points."""
    return src.events_points(read_table(spark, tables_dir, "events"))


def lineitem_weighted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct [quantity, discount] points of lineitem with their row counts."""
    return src.lineitem_weighted_points(read_table(spark, tables_dir, "lineitem"))


def vector_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feature vectors; the invalid ones are written to a quarantine table first."""
    vectors = read_table(spark, tables_dir, "feature_vectors")
    src.vector_quarantine(vectors).write.parquet(config.new_output_dir(spark, "vector_quarantine"))
    return src.vector_points(vectors)


def parse_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid point-file lines as points."""
    return point_text.parse_point_lines(read_table(spark, tables_dir, "point_lines"))


def quarantine_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns every invalid point-file line with its reason."""
    out = config.new_output_dir(spark, "point_quarantine")
    point_text.quarantine_point_lines(read_table(spark, tables_dir, "point_lines")).write.parquet(out)
    return spark.read.parquet(out)


def point_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: outcome counts, dimension and distinct points."""
    return point_text.point_file_profile(read_table(spark, tables_dir, "point_lines"))


def approx_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point file: valid lines and an approximate distinct-point count."""
    return point_text.approx_distinct_points(read_table(spark, tables_dir, "point_lines"))


def count_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points and total weight of every clean point set, datasets without valid points included."""
    trips = src.trip_points(read_table(spark, tables_dir, "trips"))
    demand = src.demand_points(read_table(spark, tables_dir, "demand_cells"))
    lines = read_table(spark, tables_dir, "point_lines")
    vectors = read_table(spark, tables_dir, "feature_vectors")
    parsed = point_text.parse_point_lines(lines)
    vpoints = src.vector_points(vectors)
    parts = [
        trips.agg(F.lit("trips").alias("dataset"), F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).cast("double").alias("total_weight")),
        demand.agg(F.lit("demand_cells").alias("dataset"), F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight")),
    ]
    line_sets = lines.select(F.concat(F.lit("points/"), point_text.dataset_of(F.col("file_path"))).alias("dataset")).distinct()
    line_counts = parsed.groupBy(F.concat(F.lit("points/"), F.col("dataset")).alias("dataset")).agg(F.count(F.lit(1)).alias("n"))
    vec_sets = vectors.select(F.concat(F.lit("vectors/"), F.col("collection")).alias("dataset")).distinct()
    vec_counts = vpoints.groupBy(F.concat(F.lit("vectors/"), F.col("collection")).alias("dataset")).agg(F.count(F.lit(1)).alias("n"))
    for names, counts in ((line_sets, line_counts), (vec_sets, vec_counts)):
        joined = names.join(counts, "dataset", "left").select(
            "dataset", F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("total_weight")
        )
        parts.append(joined)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", F.col("n").cast("bigint"), F.col("total_weight").cast("double"))


def write_points_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the trip points as headerless text files and returns them read back and validated."""
    points = src.trip_points(read_table(spark, tables_dir, "trips"))
    out = config.new_output_dir(spark, "trip_points_text")
    point_text.write_points_text(points, out)
    lines = point_text.read_point_lines(spark, out, dataset="trips")
    parsed = point_text.classify_point_lines(lines)
    bad = parsed.filter(F.col("reason").isNotNull()).agg(F.min("line")).first()[0]  # all tasks look at once
    if bad is not None:
        raise ValueError(f"written point line does not read back: {bad!r}")
    return parsed.select(F.col("_values").alias("features"))


# Reference SQL (DuckDB, tables as views under their names) for the point sets.
LATEST_TRIPS_SQL = """
SELECT * FROM trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_ts DESC) = 1
"""

TRIP_POINTS_SQL = f"""
SELECT trip_id AS id, [pickup_lat, pickup_lon] AS features, base_code, pickup_ts
FROM ({LATEST_TRIPS_SQL})
WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND isfinite(pickup_lat) AND isfinite(pickup_lon)
"""

TRIPS_QUARANTINE_SQL = f"""
SELECT trip_id, received_ts,
       CASE WHEN pickup_lat IS NULL OR pickup_lon IS NULL THEN 'missing_position' ELSE 'non_finite' END AS reason
FROM ({LATEST_TRIPS_SQL})
WHERE pickup_lat IS NULL OR pickup_lon IS NULL OR NOT isfinite(pickup_lat) OR NOT isfinite(pickup_lon)
"""

DEMAND_POINTS_SQL = """
SELECT cell_id AS id, [lat, lon] AS features, demand AS weight, district
FROM demand_cells
WHERE demand IS NOT NULL AND isfinite(lat) AND isfinite(lon)
"""

EVENTS_POINTS_SQL = """
SELECT event_id AS id, [CAST(hour(ts) * 60 + minute(ts) AS DOUBLE), CAST(value AS DOUBLE)] AS features, event_type
FROM events
WHERE ts IS NOT NULL AND value IS NOT NULL
"""

LINEITEM_WEIGHTED_POINTS_SQL = """
SELECT [CAST(l_quantity AS DOUBLE), CAST(l_discount AS DOUBLE)] AS features, count(*) AS weight
FROM lineitem
WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL
  AND isfinite(CAST(l_quantity AS DOUBLE)) AND isfinite(CAST(l_discount AS DOUBLE))
GROUP BY 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH per_trip AS (
  SELECT trip_id, count(*) AS n_rows, count(DISTINCT received_ts) AS n_versions,
         arg_min([pickup_lat, pickup_lon], received_ts) AS first_pos,
         arg_max([pickup_lat, pickup_lon], received_ts) AS last_pos
  FROM trips GROUP BY trip_id
), whole AS (
  SELECT trip_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM trips) GROUP BY trip_id
)
SELECT p.trip_id, p.n_rows, p.n_versions, p.n_rows - w.n_distinct AS n_exact_repeats,
       NOT (p.first_pos[1] IS NOT DISTINCT FROM p.last_pos[1] AND p.first_pos[2] IS NOT DISTINCT FROM p.last_pos[2]) AS position_changed
FROM per_trip p JOIN whole w USING (trip_id)
WHERE p.n_rows > 1
"""


# Reference SQL for the point-file lines: fields trimmed of spaces, tabs and
# carriage returns; the number and non-finite patterns are those of the parser.
_CLASSIFIED_LINES = r"""
WITH f AS (
  SELECT file_path, line_no, line, split_part(file_path, '/', 1) AS dataset,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS fields
  FROM point_lines
), c AS (
  SELECT *, regexp_full_match(line, '\s*') AS blank,
         list_bool_or(list_transform(fields, lambda x: regexp_full_match(x, '(?i)[+-]?(nan|inf|infinity)'))) AS any_nf,
         list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS all_num,
         len(fields) AS nf
  FROM f
), v AS (
  SELECT *, CASE WHEN all_num AND NOT blank THEN list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) END AS vals FROM c
), s AS (
  SELECT *, CASE WHEN blank THEN 'blank'
                 WHEN any_nf OR coalesce(list_bool_or(list_transform(vals, lambda x: x IS NULL OR NOT isfinite(x))), false) THEN 'non_finite'
                 WHEN NOT all_num THEN 'non_numeric' END AS status
  FROM v
), dims AS (
  SELECT dataset, nf AS dimension FROM (
    SELECT dataset, nf, count(*) AS cnt FROM s WHERE status IS NULL GROUP BY dataset, nf
  ) QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY cnt DESC, nf) = 1
), classified AS (
  SELECT s.*, d.dimension,
         coalesce(s.status, CASE WHEN s.nf <> d.dimension THEN 'wrong_dimension' END) AS reason
  FROM s LEFT JOIN dims d USING (dataset)
)
"""

PARSE_POINT_LINES_SQL = _CLASSIFIED_LINES + """
SELECT file_path, line_no, file_path || ':' || CAST(line_no AS VARCHAR) AS point_id, dataset, vals AS features
FROM classified WHERE reason IS NULL
"""

QUARANTINE_POINT_LINES_SQL = _CLASSIFIED_LINES + """
SELECT file_path, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""

POINT_FILE_PROFILE_SQL = _CLASSIFIED_LINES + """
SELECT file_path, any_value(dataset) AS dataset, CAST(any_value(dimension) AS INTEGER) AS dimension,
       count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'non_finite') AS n_non_finite,
       count(*) FILTER (WHERE reason = 'non_numeric') AS n_non_numeric,
       count(*) FILTER (WHERE reason = 'wrong_dimension') AS n_wrong_dimension,
       count(DISTINCT CASE WHEN reason IS NULL THEN list_transform(vals, lambda x: x + 0.0) END) AS n_distinct_points
FROM classified GROUP BY file_path
"""

VECTOR_POINTS_SQL = """
WITH dims AS (
  SELECT collection, n AS dimension FROM (
    SELECT collection, len(features) AS n, count(*) AS cnt FROM feature_vectors
    WHERE features IS NOT NULL AND len(features) > 0 GROUP BY collection, len(features)
  ) QUALIFY row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, n) = 1
)
SELECT v.vector_id AS id, v.collection, v.features
FROM feature_vectors v JOIN dims d USING (collection)
WHERE v.features IS NOT NULL AND len(v.features) = d.dimension
  AND list_bool_and(list_transform(v.features, lambda x: x IS NOT NULL AND isfinite(x)))
"""

TRIPS_CURRENT_UPSERT_SQL = LATEST_TRIPS_SQL

COUNT_POINTS_SQL = f"""
WITH parsed AS ({PARSE_POINT_LINES_SQL}),
vectors AS ({VECTOR_POINTS_SQL}),
line_sets AS (SELECT DISTINCT 'points/' || split_part(file_path, '/', 1) AS dataset FROM point_lines),
vec_sets AS (SELECT DISTINCT 'vectors/' || collection AS dataset FROM feature_vectors),
counts AS (
  SELECT 'points/' || dataset AS dataset, count(*) AS n FROM parsed GROUP BY 1
  UNION ALL SELECT 'vectors/' || collection, count(*) FROM vectors GROUP BY 1
)
SELECT 'trips' AS dataset, count(*) AS n, CAST(count(*) AS DOUBLE) AS total_weight FROM ({TRIP_POINTS_SQL})
UNION ALL
SELECT 'demand_cells', count(*), coalesce(sum(weight), 0.0) FROM ({DEMAND_POINTS_SQL})
UNION ALL
SELECT s.dataset, coalesce(c.n, 0), CAST(coalesce(c.n, 0) AS DOUBLE)
FROM (SELECT * FROM line_sets UNION ALL SELECT * FROM vec_sets) s LEFT JOIN counts c USING (dataset)
"""
