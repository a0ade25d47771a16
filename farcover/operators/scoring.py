"""Scoring a center set: the farthest points and the objective with z outliers.

The objective is the (z+1)-th largest nearest-center distance, counting equal
values and repeated points separately; with at most z points it is the
smallest distance, and NULL with none.  In every case that equals the minimum
of the z+1 largest distances, which Spark computes as a partial top-(z+1) per
partition merged once (``TakeOrderedAndProject``), never a global sort.  Per
key, the partial top-(z+1) runs before the shuffle (``WindowGroupLimit``), so a
hot key sends at most z+1 rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import _arrow, kernels


def _check_z(z: int) -> None:
    if z < 0:
        raise ValueError("z must be non-negative")


def join_by_key(left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner") -> DataFrame:
    """Joins on the ``key`` columns of both sides, where null is a key like any other."""
    same = reduce(lambda a, b: a & b, (F.col(f"`{c}`").eqNullSafe(F.col(f"`_right_{c}`")) for c in key))
    return left.join(right.withColumnsRenamed({c: f"_right_{c}" for c in key}), same, how).drop(*(f"_right_{c}" for c in key))


def farthest_points(assigned: DataFrame, n: int, extra: Sequence[str] = ()) -> DataFrame:
    """The n points with the largest ``dist`` (ties by id): rank, id, dist, extra columns."""
    if n < 0:
        raise ValueError("n must be non-negative")
    top = assigned.orderBy(F.col("dist").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("dist").desc(), F.col("id").asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("rank"), "id", "dist", *extra
    )


def top_distances_by_key(assigned: DataFrame, key: Sequence[str], n: int) -> DataFrame:
    """Per key, the n rows with the largest dist (ties by id), with their 0-based rank."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.col("dist").desc(), F.col("id").asc())
    return assigned.withColumn("rank", (F.row_number().over(w) - 1).cast("int")).filter(F.col("rank") < n)


def objective(assigned: DataFrame, z: int) -> DataFrame:
    """One row: n (points), z, objective."""
    _check_z(z)
    top = assigned.select("dist", "id").orderBy(F.col("dist").desc(), F.col("id").asc()).limit(z + 1)
    obj = top.agg(F.min("dist").alias("objective"))
    n = assigned.agg(F.count(F.lit(1)).alias("n"))
    return one_row_join(n, obj).select(F.col("n").cast("bigint"), F.lit(z).cast("int").alias("z"), "objective")


def weighted_objective(assigned: DataFrame, z: float, buckets: int = 1024) -> dict:
    """The smallest ``dist`` beyond which at most ``z`` weight lies: n, total_weight, objective and unserved_weight.

    ``unserved_weight`` is the weight farther out than the objective.  The distances are never sorted: each pass
    sums the weights of ``buckets`` ranges of distance and goes on in the one range where the sum, taken from
    the farthest point inwards, passes z.  A range always splits unless it holds a single distance, so a
    few passes are enough for any table.  Sums are compared after rounding to 6 decimals.
    Without points n is 0, total_weight 0.0 and the rest None.
    """
    _check_z(z)
    ends = assigned.agg(F.count("*"), F.sum("weight"), F.min("dist"), F.max("dist")).first()
    found = {"n": ends[0], "total_weight": float(ends[1] or 0), "objective": None, "unserved_weight": None}
    low, high = ends[2], ends[3]
    if low is None:
        return found
    beyond = 0.0
    while low < high:
        place = F.floor((F.col("dist") - F.lit(low)) / F.lit(high - low) * (buckets - 1))
        ranges = (
            assigned.where(F.col("dist").between(low, high)).groupBy(place.alias("place"))
            .agg(F.sum("weight").alias("weight"), F.min("dist").alias("low"), F.max("dist").alias("high"))
            .orderBy(F.desc("place")).collect()  # at most one row per bucket
        )
        for i, row in enumerate(ranges, 1):
            low, high = row["low"], row["high"]
            if round(beyond + row["weight"], 6) > z or i == len(ranges):
                break
            beyond += row["weight"]
    return found | {"objective": high, "unserved_weight": min(beyond, float(z))}


def objective_by_key(assigned: DataFrame, key: Sequence[str], z: int | str) -> DataFrame:
    """Per key: n and objective with that key's z (an int or a column of ``assigned``)."""
    key = list(key)
    zc = F.col(z) if isinstance(z, str) else F.lit(int(z))
    w = Window.partitionBy(*key).orderBy(F.col("dist").desc(), F.col("id").asc())
    if isinstance(z, str):
        # A literal bound first lets Spark keep only the top rows of each key
        # before the shuffle (WindowGroupLimit); the per-key z then trims them.
        bound = assigned.agg(F.max(F.col(z))).collect()[0][0]
        ranked = assigned.withColumn("_rk", F.row_number().over(w))
        top = ranked.filter(F.col("_rk") <= int(bound or 0) + 1).filter(F.col("_rk") <= zc + 1)
    else:
        top = assigned.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= int(z) + 1)
    obj = top.groupBy(*key).agg(F.min("dist").alias("objective"))
    n = assigned.groupBy(*key).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    return join_by_key(n, obj, key, "left")


def objectives(points: DataFrame, center_sets: dict[int, np.ndarray], z: dict[int, int]) -> DataFrame:
    """``run``, n and objective of several small center sets, each with its own z, from one reading of the points.

    Every task sends on the z+1 largest distances of each table it measures.
    """
    config.ship_package(points.sparkSession)

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _arrow.tables(batches):
            X = np.asfortranarray(_arrow.features_matrix(table))
            for run, centers in center_sets.items():
                d2 = kernels.nearest_distances(X, centers)[0]
                top = np.sqrt(np.partition(d2, -z[run] - 1)[-z[run] - 1 :] if len(d2) > z[run] else d2)
                n = np.zeros(len(top), np.int64)
                n[0] = len(d2)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), run), pa.int32()), pa.array(n), pa.array(top)], ["run", "n", "dist"])

    found = points.select("features").mapInArrow(farthest, "run int, n long, dist double")
    limits = points.sparkSession.createDataFrame([(run, most + 1) for run, most in z.items()], "run int, _most int")
    ranked = found.withColumn("_rank", F.row_number().over(Window.partitionBy("run").orderBy(F.desc("dist")))).join(F.broadcast(limits), "run")
    return ranked.groupBy("run").agg(F.sum("n").alias("n"), F.min(F.when(F.col("_rank") <= F.col("_most"), F.col("dist"))).alias("objective"))


def objective_sweep(assigned: DataFrame, max_z: int) -> DataFrame:
    """Objective for every z in 0..max_z from one top-(max_z+1): z, objective."""
    _check_z(max_z)
    top = farthest_points(assigned, max_z + 1)
    spark = assigned.sparkSession
    zs = spark.range(max_z + 1).select(F.col("id").cast("int").alias("z"))
    # objective(z) = min over ranks <= z = the dist at rank min(z, count-1).
    counted = top.agg(F.count(F.lit(1)).alias("_cnt"))
    zs = one_row_join(zs, counted).withColumn("rank", F.least(F.col("z"), F.col("_cnt") - 1).cast("int"))
    return zs.join(top.select("rank", "dist"), "rank", "left").select("z", F.col("dist").alias("objective"))


def one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attaches the columns of a one-row frame to every row of ``left`` (an equi-join on a constant)."""
    return left.withColumn("_one", F.lit(1)).join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one")
