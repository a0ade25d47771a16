"""Position of every row within its group, without a per-group window.

A window ``row_number() over (partition by g order by o)`` sorts each group in
one task, which fails when one group holds a large share of the rows.  Here a
global range-partitioned sort spreads even a single huge group over many
tasks.  The sorted rows are stored, so counts and rows see the same partitions; per-partition row counts (a table of at most partitions + groups rows)
then give each partition's offset inside each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farcover import config


def position_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Adds ``name``: the 0-based position of the row in its group when sorted by ``order``."""
    group = list(group)
    keys = [F.col(c) for c in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    ordered = df.orderBy(*keys)
    # Row index inside the sorted partition: the low 33 bits of the increasing id.
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    config.checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    blocks = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_idx").alias("_start"))
    w = Window.partitionBy(*group).orderBy("_pid") if group else Window.orderBy("_pid")
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per (partition, group) block; AQE broadcasts it when small.
    joined = tagged.join(blocks.select("_pid", *group, "_off", "_start"), on=["_pid"] + group)
    return joined.withColumn(name, (F.col("_off") + F.col("_idx") - F.col("_start")).cast("bigint")).drop(
        "_pid", "_idx", "_off", "_start"
    )
