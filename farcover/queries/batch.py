"""The request queue: validate clustering requests, then run every valid one.

Requests are checked before any clustering work and rejected ones are written
with the first rule they break.  Valid requests run the two-round job on their
dataset with their own k, z, L, alpha and seed.  Requests on rides all read the
same points, which are never copied.  Requests on another kind of
point set share one plan: the points are joined to their requests, and each
request is one group in every stage (shards, coreset, solver and scoring).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.plans import kcenter as plans
from farcover.sources import point_text
from farcover.sources import points as src
from farcover.sources.tables import read_table

DEFAULT_SEED = 42
RESULT_COLUMNS = ["request_id", "dataset", "alpha", "seed"] + plans.SUMMARY_FIELDS


def point_sets(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, str | None]]:
    """Each kind of point set with a ``dataset`` column naming the set, and its weight column."""
    lines = read_table(spark, tables_dir, "point_lines")
    text = point_text.parse_point_lines(lines).select(
        F.col("point_id").alias("id"), F.concat(F.lit("points/"), F.col("dataset")).alias("dataset"), "features"
    )
    vectors = src.vector_points(read_table(spark, tables_dir, "feature_vectors")).select(
        "id", F.concat(F.lit("vectors/"), F.col("collection")).alias("dataset"), "features"
    )
    trips = src.trip_points(read_table(spark, tables_dir, "trips")).select("id", F.lit("trips").alias("dataset"), "features")
    demand = src.demand_points(read_table(spark, tables_dir, "demand_cells")).select(
        "id", F.lit("demand_cells").alias("dataset"), "features", "weight"
    )
    return {"trips": (trips, None), "demand_cells": (demand, "weight"), "points": (text, None), "vectors": (vectors, None)}


def dataset_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point set name, including sets without a valid point."""
    lines = read_table(spark, tables_dir, "point_lines")
    vectors = read_table(spark, tables_dir, "feature_vectors")
    fixed = spark.createDataFrame([("trips",), ("demand_cells",)], "dataset string")
    text = lines.select(F.concat(F.lit("points/"), point_text.dataset_of(F.col("file_path"))).alias("dataset"))
    vec = vectors.select(F.concat(F.lit("vectors/"), F.col("collection")).alias("dataset"))
    return fixed.unionByName(text).unionByName(vec).distinct()


def validate_requests(requests: DataFrame, names: DataFrame) -> DataFrame:
    """Requests with ``reason``: NULL when valid, else the first rule broken."""
    known = names.select("dataset", F.lit(True).alias("_known"))
    df = requests.join(known, "dataset", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_dataset"))
        .when(F.col("k").isNull() | (F.col("k") < 1), F.lit("invalid_k"))
        .when(F.col("z").isNull() | (F.col("z") < 0), F.lit("invalid_z"))
        .when(F.col("num_shards").isNull() | (F.col("num_shards") < 1), F.lit("invalid_num_shards"))
        .when(F.col("alpha").isNull() | F.isnan("alpha") | (F.col("alpha") < 0), F.lit("invalid_alpha"))
    )
    return df.withColumn("reason", reason).drop("_known").withColumn(
        "seed", F.coalesce(F.col("seed"), F.lit(DEFAULT_SEED).cast("bigint"))
    )


def _kind(dataset: str) -> str:
    return dataset.split("/", 1)[0]


def _run_together(points: DataFrame, requests: DataFrame) -> DataFrame:
    """A summary for each request, all on the same points; requests with equal parameters share a run."""
    asked = {r["request_id"]: (r["k"], r["z"], r["num_shards"], r["seed"], float(r["alpha"])) for r in requests.collect()}
    runs = sorted(set(asked.values()))
    table = points.sparkSession.createDataFrame([(i, runs.index(run)) for i, run in asked.items()], "request_id long, run int")
    return table.join(plans.numbered_summaries(points, runs), "run")


def run_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes rejected requests, runs every valid one and returns one result row per valid request."""
    root = config.new_output_dir(spark, "run_request_batch")
    requests = read_table(spark, tables_dir, "run_requests")
    checked = validate_requests(requests, dataset_names(spark, tables_dir))
    checked.write.parquet(f"{root}/checked")
    checked = spark.read.parquet(f"{root}/checked")
    checked.filter(F.col("reason").isNotNull()).select("request_id", "dataset", "reason").write.parquet(f"{root}/rejected")
    valid = checked.filter(F.col("reason").isNull()).select("request_id", "dataset", "k", "z", "num_shards", "alpha", "seed")
    kinds = sorted({_kind(r["dataset"]) for r in valid.select("dataset").distinct().collect()})
    sets = point_sets(spark, tables_dir)
    n_valid = valid.count()
    trips = sets["trips"][0].persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for kind in kinds:
        points, weight = sets[kind]
        mine = valid.filter(F.col("dataset").startswith(kind))
        if kind == "trips":
            parts.append(_run_together(trips, mine).select("request_id", "n", "r_init", "r_final", "n_guesses", "objective"))
            continue
        side = F.broadcast(mine) if n_valid <= config.broadcast_max_rows(spark) else mine
        runs = points.join(side, "dataset").drop("dataset")
        parts.append(
            plans.cluster_summary(runs, "k", "z", "num_shards", "alpha", "seed", by=["request_id"], weight=weight)
            .select("request_id", "n", "r_init", "r_final", "n_guesses", "objective")
        )
    results = valid
    if parts:
        done = parts[0]
        for p in parts[1:]:
            done = done.unionByName(p)
        results = valid.join(done, "request_id", "left")
    else:
        results = valid.select(
            "*", *[F.lit(None).cast(t).alias(c) for c, t in
                   (("n", "bigint"), ("r_init", "double"), ("r_final", "double"), ("n_guesses", "int"), ("objective", "double"))]
        )
    out = results.select(
        "request_id", "dataset", F.col("alpha").cast("double"), F.col("seed").cast("bigint"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("k").cast("int"), F.col("z").cast("int"), F.col("num_shards").cast("int"),
        F.col("r_init").cast("double"), F.col("r_final").cast("double"),
        F.coalesce(F.col("n_guesses"), F.lit(0)).cast("int").alias("n_guesses"),
        F.col("objective").cast("double"),
    )
    out.write.parquet(f"{root}/results")
    trips.unpersist()
    return spark.read.parquet(f"{root}/results")
