"""Clustering any table: name its id and its numeric columns, or a column of arrays, and get points or a summary."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.plans.kcenter import validate_parameters
from farcover.queries.text_jobs import ALPHA, SEED, summarise_points
from farcover.sources import points as src
from farcover.sources.tables import read_table

# Tables of a shop and its bases: the id column, and the columns that place a row.
SHOP_TABLES = {
    "part": ("p_partkey", ["p_size", "p_retailprice"]),
    "orders": ("o_orderkey", ["o_totalprice"]),
    "bases": ("base_code", ["lat", "lon"]),
    "embeddings": ("vec_id", ["embedding"]),
}

TABLE_POINTS_SQL = """
WITH lengths AS (
    SELECT len(embedding) AS length FROM embeddings WHERE len(embedding) > 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), points AS (
    SELECT 'part' AS source, p_partkey::VARCHAR AS id, [p_size::DOUBLE, p_retailprice::DOUBLE] AS features FROM part
    UNION ALL SELECT 'orders', o_orderkey::VARCHAR, [o_totalprice::DOUBLE] FROM orders
    UNION ALL SELECT 'bases', base_code, [lat::DOUBLE, lon::DOUBLE] FROM bases
    UNION ALL SELECT 'embeddings', vec_id::VARCHAR, embedding::DOUBLE[] FROM embeddings WHERE len(embedding) = (SELECT length FROM lengths)
)
SELECT * FROM points WHERE len(list_filter(features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""


def cluster_table(
    table: DataFrame, columns: list[str], id_column: str, out_dir: str, k: int, z: int, num_shards: int,
    alpha: float = ALPHA, seed: int = SEED, strict: bool = False,
) -> DataFrame:
    """From any table to a summary: n, n_invalid and the fields of a cluster summary, in one row.

    Writes ``quarantine`` (ids of invalid rows with a reason), ``centers`` and ``summary`` to ``out_dir``; ``strict`` fails on an invalid
    row instead.  A null or repeated id always fails.
    """
    validate_parameters(k, z, num_shards, alpha)
    rows = src.classify_rows(table, columns, id_column).persist(StorageLevel.MEMORY_AND_DISK)
    src.check_ids(rows)
    bad = rows.where("reason IS NOT NULL").select("id", "reason")
    if strict and (first := bad.first()):
        raise ValueError(f"row {first['id']!r} is no point: {first['reason']}")
    bad.write.parquet(f"{out_dir}/quarantine")
    n_invalid = table.sparkSession.read.parquet(f"{out_dir}/quarantine").count()
    summary = summarise_points(rows.where("reason IS NULL").drop("reason"), n_invalid, out_dir, k, z, num_shards, alpha, seed)
    rows.unpersist()
    return summary


def table_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of several quite different tables, with their ids as text."""
    found = [
        src.to_points(read_table(spark, tables_dir, name), columns, id_column).select(F.lit(name).alias("source"), F.col("id").cast("string").alias("id"), "features")
        for name, (id_column, columns) in SHOP_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, found)


def cluster_any_table(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 10, num_shards: int = 4) -> DataFrame:
    """One summary row for each of several quite different tables."""
    root = config.new_output_dir(spark, "cluster_any_table")
    found = [
        cluster_table(read_table(spark, tables_dir, name), columns, id_column, f"{root}/{name}", k, z, num_shards).select(F.lit(name).alias("source"), "*")
        for name, (id_column, columns) in SHOP_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, found)
