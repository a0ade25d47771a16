"""Jobs that score fixed center sets (the depot plans) against points.

A plan holds a handful of depots, so every plan is inlined as literals and the
points are scanned once with no join or shuffle; plans are compared in the
same scan by exploding one row per (point, plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farcover.operators import cover, nearest, scoring
from farcover.sources import points as src
from farcover.sources.tables import read_table
from farcover.queries._results import persisted_result
from farcover.queries.points import DEMAND_POINTS_SQL, TRIP_POINTS_SQL

DEFAULT_PLAN = "plan_core"
TIES_PLAN = "plan_ties"


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.trip_points(read_table(spark, tables_dir, "trips"))


def _demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.demand_points(read_table(spark, tables_dir, "demand_cells"))


def _plan(spark: SparkSession, tables_dir: str, plan: str | None) -> DataFrame:
    return nearest.depot_centers(read_table(spark, tables_dir, "depots"), plan)


def _assigned(points: DataFrame, centers: DataFrame) -> DataFrame:
    return nearest.assign_nearest(points, centers)


def center_distances(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Distance from every trip point to every depot of the plan."""
    out = nearest.center_distances(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    return out.withColumnRenamed("center_id", "depot_id")


def assign_nearest(spark: SparkSession, tables_dir: str, plan: str = TIES_PLAN) -> DataFrame:
    """Each trip point's nearest depot of the plan (ties to the smaller plan_rank) and its distance."""
    a = _assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    return a.select("id", F.col("center_id").alias("depot_id"), F.col("center_rank").alias("plan_rank"), "dist")


def center_weights(spark: SparkSession, tables_dir: str, plan: str = TIES_PLAN) -> DataFrame:
    """Trip points nearest to each depot of the plan, zero counts included."""
    w = nearest.center_weights(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    return w.select(F.col("center_id").alias("depot_id"), F.col("center_rank").alias("plan_rank"), "n")


def demand_center_weights(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Demand cells and total demand nearest to each depot of the plan."""
    w = nearest.center_weights(_demand(spark, tables_dir), _plan(spark, tables_dir, plan), weight="weight")
    return w.select(
        F.col("center_id").alias("depot_id"), F.col("center_rank").alias("plan_rank"), F.col("n").alias("n_cells"),
        F.col("w").alias("demand"),
    )


def farthest_points(spark: SparkSession, tables_dir: str, z: int = 100, plan: str = DEFAULT_PLAN) -> DataFrame:
    """The z+1 trip points farthest from their nearest depot; the first z are the outliers."""
    a = _assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    top = scoring.farthest_points(a, z + 1)
    return top.select("rank", "id", "dist", (F.col("rank") < z).alias("is_outlier"))


def objective_fixed_centers(spark: SparkSession, tables_dir: str, z: int = 100, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Radius of the plan on trip points after discarding z outliers: n, z, objective."""
    return scoring.objective(_assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan)), z)


def _per_plan(spark: SparkSession, tables_dir: str, points: DataFrame) -> tuple[DataFrame, dict]:
    sets = nearest.collect_center_sets(_plan(spark, tables_dir, None), "plan")
    return nearest.assign_nearest_per_set(points, sets, "plan"), sets


def objective_by_plan(spark: SparkSession, tables_dir: str, z: int = 100) -> DataFrame:
    """Every depot plan's objective on trip points with z outliers."""
    def run(points: DataFrame) -> DataFrame:
        per, sets = _per_plan(spark, tables_dir, points)
        scored = scoring.objective_by_key(per, ["plan"], z)
        sizes = spark.createDataFrame([(p, len(rows)) for p, rows in sets.items()], "plan string, n_centers int")
        return sizes.join(scored, "plan", "left").select("plan", "n_centers", "objective")

    # Every plan reads the same cleaned points.
    return persisted_result(spark, "objective_by_plan", _trips(spark, tables_dir), run)


def objective_z_sweep(spark: SparkSession, tables_dir: str, max_z: int = 200, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Objective of the plan for every outlier budget 0..max_z, from one top-(max_z+1)."""
    return scoring.objective_sweep(_assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan)), max_z)


def uncovered_demand(spark: SparkSession, tables_dir: str, radius: float = 0.02, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Demand points farther than the radius from every depot of the plan."""
    return cover.uncovered_points(_demand(spark, tables_dir), _plan(spark, tables_dir, plan), radius)


def residual_weight_by_plan(spark: SparkSession, tables_dir: str, radius: float = 0.02) -> DataFrame:
    """Covered and uncovered demand weight of every plan at the radius (closed balls)."""
    per, sets = _per_plan(spark, tables_dir, _demand(spark, tables_dir))
    far = F.col("dist") > F.lit(radius)
    sums = per.groupBy("plan").agg(
        F.sum(F.when(~far, F.col("weight")).otherwise(F.lit(0.0))).alias("covered_weight"),
        F.sum(F.when(far, F.col("weight")).otherwise(F.lit(0.0))).alias("residual_weight"),
        F.count(F.when(far, F.lit(1))).cast("bigint").alias("n_uncovered"),
    )
    names = spark.createDataFrame([(p,) for p in sets], "plan string")
    return names.join(sums, "plan", "left").select(
        "plan",
        F.coalesce("covered_weight", F.lit(0.0)).alias("covered_weight"),
        F.coalesce("residual_weight", F.lit(0.0)).alias("residual_weight"),
        F.coalesce("n_uncovered", F.lit(0)).cast("bigint").alias("n_uncovered"),
    )


def cluster_extents(spark: SparkSession, tables_dir: str, z: int = 100, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Per depot: non-outlier count, max and mean distance, and outliers assigned to it."""
    centers = _plan(spark, tables_dir, plan)
    a = _assigned(_trips(spark, tables_dir), centers)
    outliers = scoring.farthest_points(a, z).select("id", F.lit(True).alias("_out"))
    # At most z ids: a broadcast side whose size is the parameter.
    marked = a.join(F.broadcast(outliers), "id", "left").withColumn("_out", F.coalesce("_out", F.lit(False)))
    stats = marked.groupBy("center_rank").agg(
        F.count(F.when(~F.col("_out"), F.lit(1))).alias("n"),
        F.max(F.when(~F.col("_out"), F.col("dist"))).alias("max_dist"),
        F.avg(F.when(~F.col("_out"), F.col("dist"))).alias("mean_dist"),
        F.count(F.when(F.col("_out"), F.lit(1))).alias("n_outliers"),
    )
    return centers.join(stats, "center_rank", "left").select(
        F.col("center_id").alias("depot_id"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "max_dist",
        "mean_dist",
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def distance_histogram(spark: SparkSession, tables_dir: str, width: float = 0.005, plan: str = DEFAULT_PLAN) -> DataFrame:
    """Histogram of nearest-depot distances of trip points with cumulative counts."""
    a = _assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    buckets = a.groupBy(F.floor(F.col("dist") / F.lit(width)).cast("bigint").alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    # One row per non-empty bucket, so the running sum runs over a small table.
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    return buckets.select(
        "bucket", (F.col("bucket") * F.lit(width)).alias("lower"), "n", F.sum("n").over(w).cast("bigint").alias("cum_n")
    )


def center_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between every two depots of each plan."""
    depots = read_table(spark, tables_dir, "depots").select("plan", "plan_rank", "depot_id", "lat", "lon")
    a = depots.select(*[F.col(c).alias(f"a_{c}") for c in depots.columns])
    b = depots.select(*[F.col(c).alias(f"b_{c}") for c in depots.columns])
    pairs = a.join(b, (F.col("a_plan") == F.col("b_plan")) & (F.col("a_plan_rank") < F.col("b_plan_rank")))
    dlat = F.col("a_lat") - F.col("b_lat")
    dlon = F.col("a_lon") - F.col("b_lon")
    return pairs.select(
        F.col("a_plan").alias("plan"),
        F.col("a_depot_id").alias("depot_a"),
        F.col("b_depot_id").alias("depot_b"),
        F.sqrt(dlat * dlat + dlon * dlon).alias("dist"),
    )


def ball_weights(spark: SparkSession, tables_dir: str, radius: float = 0.01) -> DataFrame:
    """Weight and count of demand points within an open ball around every demand point."""
    return cover.ball_weights(_demand(spark, tables_dir), radius)


def densest_point(spark: SparkSession, tables_dir: str, radius: float = 0.01) -> DataFrame:
    """The demand point whose open ball holds the most weight."""
    return cover.densest_point(_demand(spark, tables_dir), radius)


def approx_objective(spark: SparkSession, tables_dir: str, plan: str = DEFAULT_PLAN, eps: float = 0.001) -> DataFrame:
    """Objective of the plan with z = 1% of the points, from a quantile sketch with rank error under eps*N."""
    a = _assigned(_trips(spark, tables_dir), _plan(spark, tables_dir, plan))
    n = a.count()
    z = n // 100
    if n == 0:
        return spark.createDataFrame([(z, None)], "z int, objective_approx double")
    accuracy = int(10 / eps)
    # The (z+1)-th largest value sits at ascending rank n - z.
    frac = (n - z) / n
    return a.agg(
        F.lit(z).cast("int").alias("z"), F.percentile_approx("dist", frac, accuracy).alias("objective_approx")
    )


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of nearest-depot distance of trip points for every plan."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]

    def run(points: DataFrame) -> DataFrame:
        per, _ = _per_plan(spark, tables_dir, points)
        dec = per.groupBy("plan").agg(F.percentile_approx("dist", qs, 10000).alias("_v"))
        return dec.select("plan", F.posexplode("_v").alias("_i", "value")).select(
            "plan", ((F.col("_i") + 1) / F.lit(10.0)).alias("q"), "value"
        )

    return persisted_result(spark, "approx_distance_quantiles", _trips(spark, tables_dir), run)


# Reference SQL (DuckDB, tables as views under their names) for the fixed-center jobs.
# Distances add squared differences left to right, as the Spark expressions do.
_TRIPS = f"trip_pts AS ({TRIP_POINTS_SQL})"
_DEMAND = f"demand_pts AS ({DEMAND_POINTS_SQL})"


def _pairs(points: str, plan_filter: str) -> str:
    return f"""pairs AS (
  SELECT p.*, d.plan, d.depot_id, d.plan_rank,
         (p.features[1] - d.lat) * (p.features[1] - d.lat) + (p.features[2] - d.lon) * (p.features[2] - d.lon) AS d2
  FROM {points} p CROSS JOIN (SELECT * FROM depots WHERE {plan_filter}) d
), nearest AS (
  SELECT *, sqrt(d2) AS dist FROM pairs
  QUALIFY row_number() OVER (PARTITION BY plan, id ORDER BY sqrt(d2), plan_rank) = 1
)"""


CENTER_DISTANCES_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")}
SELECT id, depot_id, d2, sqrt(d2) AS dist FROM pairs
"""

ASSIGN_NEAREST_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_ties'")}
SELECT id, depot_id, plan_rank, dist FROM nearest
"""

CENTER_WEIGHTS_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_ties'")}
SELECT d.depot_id, d.plan_rank, count(n.id) AS n
FROM (SELECT * FROM depots WHERE plan = 'plan_ties') d LEFT JOIN nearest n USING (depot_id)
GROUP BY d.depot_id, d.plan_rank
"""

DEMAND_CENTER_WEIGHTS_SQL = f"""
WITH {_DEMAND}, {_pairs("demand_pts", "plan = 'plan_core'")}
SELECT d.depot_id, d.plan_rank, count(n.id) AS n_cells, coalesce(sum(n.weight), 0.0) AS demand
FROM (SELECT * FROM depots WHERE plan = 'plan_core') d LEFT JOIN nearest n USING (depot_id)
GROUP BY d.depot_id, d.plan_rank
"""

FARTHEST_POINTS_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")}
SELECT CAST(row_number() OVER (ORDER BY dist DESC, id) - 1 AS INTEGER) AS rank, id, dist,
       row_number() OVER (ORDER BY dist DESC, id) - 1 < 100 AS is_outlier
FROM nearest ORDER BY dist DESC, id LIMIT 101
"""

OBJECTIVE_FIXED_CENTERS_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")}
SELECT (SELECT count(*) FROM trip_pts) AS n, 100 AS z,
       (SELECT min(dist) FROM (SELECT dist FROM nearest ORDER BY dist DESC LIMIT 101)) AS objective
"""

OBJECTIVE_BY_PLAN_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "true")},
ranked AS (SELECT plan, dist, row_number() OVER (PARTITION BY plan ORDER BY dist DESC, id) AS rk FROM nearest)
SELECT d.plan, CAST(count(*) AS INTEGER) AS n_centers,
       (SELECT min(dist) FROM ranked r WHERE r.plan = d.plan AND r.rk <= 101) AS objective
FROM depots d GROUP BY d.plan
"""

OBJECTIVE_Z_SWEEP_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")},
ranked AS (SELECT dist, row_number() OVER (ORDER BY dist DESC, id) - 1 AS rk FROM nearest)
SELECT CAST(z AS INTEGER) AS z, (SELECT min(dist) FROM ranked WHERE rk <= z) AS objective
FROM range(0, 201) t(z)
"""

UNCOVERED_DEMAND_SQL = f"""
WITH {_DEMAND}, {_pairs("demand_pts", "plan = 'plan_core'")}
SELECT id, weight, dist FROM nearest WHERE dist > 0.02
"""

RESIDUAL_WEIGHT_BY_PLAN_SQL = f"""
WITH {_DEMAND}, {_pairs("demand_pts", "true")}
SELECT plan,
       coalesce(sum(CASE WHEN dist <= 0.02 THEN weight ELSE 0.0 END), 0.0) AS covered_weight,
       coalesce(sum(CASE WHEN dist > 0.02 THEN weight ELSE 0.0 END), 0.0) AS residual_weight,
       count(CASE WHEN dist > 0.02 THEN 1 END) AS n_uncovered
FROM nearest GROUP BY plan
"""

CLUSTER_EXTENTS_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")},
marked AS (SELECT *, row_number() OVER (ORDER BY dist DESC, id) <= 100 AS is_out FROM nearest)
SELECT d.depot_id,
       count(CASE WHEN NOT m.is_out THEN 1 END) AS n,
       max(CASE WHEN NOT m.is_out THEN m.dist END) AS max_dist,
       avg(CASE WHEN NOT m.is_out THEN m.dist END) AS mean_dist,
       count(CASE WHEN m.is_out THEN 1 END) AS n_outliers
FROM (SELECT * FROM depots WHERE plan = 'plan_core') d LEFT JOIN marked m USING (depot_id)
GROUP BY d.depot_id
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH {_TRIPS}, {_pairs("trip_pts", "plan = 'plan_core'")},
b AS (SELECT CAST(floor(dist / CAST(0.005 AS DOUBLE)) AS BIGINT) AS bucket, count(*) AS n FROM nearest GROUP BY 1)
SELECT bucket, bucket * CAST(0.005 AS DOUBLE) AS lower, n, sum(n) OVER (ORDER BY bucket) AS cum_n FROM b
"""

CENTER_SEPARATION_SQL = """
SELECT a.plan, a.depot_id AS depot_a, b.depot_id AS depot_b,
       sqrt((a.lat - b.lat) * (a.lat - b.lat) + (a.lon - b.lon) * (a.lon - b.lon)) AS dist
FROM depots a JOIN depots b ON a.plan = b.plan AND a.plan_rank < b.plan_rank
"""

BALL_WEIGHTS_SQL = f"""
WITH {_DEMAND}
SELECT a.id, sum(b.weight) AS ball_weight, count(*) AS n_in_ball
FROM demand_pts a JOIN demand_pts b
  ON sqrt((a.features[1] - b.features[1]) * (a.features[1] - b.features[1])
        + (a.features[2] - b.features[2]) * (a.features[2] - b.features[2])) < 0.01
GROUP BY a.id
"""

DENSEST_POINT_SQL = f"""
WITH {_DEMAND}, balls AS ({BALL_WEIGHTS_SQL.replace("WITH " + _DEMAND, "")})
SELECT b.id, p.features, b.ball_weight FROM balls b JOIN demand_pts p USING (id)
ORDER BY round(b.ball_weight, 6) DESC, b.id LIMIT 1
"""
