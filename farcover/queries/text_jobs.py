"""The text point job: headerless comma-separated point files in, one summary row per dataset out.

Lines are read with the fixed (file_path, line_no, line) schema, validated with
built-in expressions, and invalid lines are either written to a quarantine
table or, in strict mode, make the job fail naming the first one.  Points keep
their text id (``file_path:line_no``).  Each dataset is clustered on its own
(its own dimension, shards and order) in one shared plan keyed by dataset.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.plans import kcenter as plans
from farcover.sources import point_text
from farcover.sources.tables import read_table

ALPHA, SEED = 2.0, 42


def _lines(spark: SparkSession, tables_dir: str, dataset: str | None) -> DataFrame:
    lines = read_table(spark, tables_dir, "point_lines").select(
        *[F.col(f.name).cast(f.dataType) for f in point_text.LINE_SCHEMA.fields]
    )
    if dataset is not None:
        lines = lines.filter(point_text.dataset_of(F.col("file_path")) == F.lit(dataset))
    return lines


def cluster_point_lines(
    lines: DataFrame,
    out_dir: str,
    k: int,
    z: int,
    num_shards: int,
    alpha: float = ALPHA,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Validates, clusters and scores point lines per dataset; writes quarantine, centers and summary.

    Returns the summary: dataset, n, k, z, num_shards, r_init, r_final, n_guesses, objective.
    """
    plans.validate_parameters(k, z, num_shards, alpha)
    spark = lines.sparkSession
    classified = point_text.classify_point_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    bad = classified.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    if strict:
        first = bad.orderBy("file_path", "line_no").limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"invalid point line {r['file_path']}:{r['line_no']} ({r['reason']}): {r['line']!r}")
    else:
        bad.write.parquet(f"{out_dir}/quarantine")
    points = classified.filter(F.col("reason").isNull()).select(
        F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")).alias("id"),
        "dataset",
        F.col("_values").alias("features"),
    )
    plans.kcenter_outliers(points, k, z, num_shards, alpha, seed, by=["dataset"]).write.parquet(f"{out_dir}/centers")
    centers = spark.read.parquet(f"{out_dir}/centers")
    summary = plans.cluster_summary(points, k, z, num_shards, alpha, seed, by=["dataset"], centers=centers)
    summary.write.parquet(f"{out_dir}/summary")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/summary").select("dataset", *plans.SUMMARY_FIELDS)


def cluster_text_folder(
    spark: SparkSession, path: str, out_dir: str, k: int, z: int, num_shards: int, alpha: float = ALPHA, seed: int = SEED, strict: bool = False
) -> DataFrame:
    """From a path to a summary: clusters all headerless text point files below it as one dataset.

    Points are known by what their lines say (see ``read_lines_by_content``), so the result does not depend on how the lines
    are spread over files.  Writes ``quarantine`` (invalid lines with a reason), ``centers`` and ``summary`` to ``out_dir``;
    ``strict`` fails on the first invalid line instead.  Returns n, n_invalid and the fields of the summary.
    """
    plans.validate_parameters(k, z, num_shards, alpha)
    lines = point_text.read_lines_by_content(spark, path).withColumn("file_path", F.lit("lines"))
    classified = point_text.classify_point_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    bad = classified.where("reason IS NOT NULL").select("line", "reason")
    if strict and (first := bad.orderBy("line").first()):
        raise ValueError(f"invalid point line ({first['reason']}): {first['line']!r}")
    bad.write.parquet(f"{out_dir}/quarantine")
    points = classified.where("reason IS NULL").select("id", F.col("_values").alias("features"))
    summary = summarise_points(points, spark.read.parquet(f"{out_dir}/quarantine").count(), out_dir, k, z, num_shards, alpha, seed)
    classified.unpersist()
    return summary


def summarise_points(points: DataFrame, n_invalid: int, out_dir: str, k: int, z: int, num_shards: int, alpha: float, seed: int) -> DataFrame:
    """Writes the ``centers`` and the ``summary`` of valid points, and returns the summary with ``n_invalid`` beside it."""
    spark = points.sparkSession
    plans.kcenter_outliers(points, k, z, num_shards, alpha, seed).write.parquet(f"{out_dir}/centers")
    summary = plans.cluster_summary(points, k, z, num_shards, alpha, seed, centers=spark.read.parquet(f"{out_dir}/centers"))
    summary.select("n", F.lit(n_invalid).cast("bigint").alias("n_invalid"), *plans.SUMMARY_FIELDS[1:]).write.parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def cluster_point_file(
    spark: SparkSession, tables_dir: str, dataset: str = "toy", k: int = 4, z: int = 100, num_shards: int = 4, strict: bool = False
) -> DataFrame:
    """The text job on one dataset of the point files."""
    out = config.new_output_dir(spark, "cluster_point_file")
    return cluster_point_lines(_lines(spark, tables_dir, dataset), out, k, z, num_shards, strict=strict)


def cluster_point_datasets(spark: SparkSession, tables_dir: str, k: int = 4, z: int = 50, num_shards: int = 4) -> DataFrame:
    """The text job on every dataset of the point files, one summary row each."""
    out = config.new_output_dir(spark, "cluster_point_datasets")
    return cluster_point_lines(_lines(spark, tables_dir, None), out, k, z, num_shards)
