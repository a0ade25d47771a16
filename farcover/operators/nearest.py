"""Nearest-center joins: each point's closest center, distances to all centers, weights.

A center set is a small table with ``center_rank`` (earlier wins ties),
``center_id`` and ``center`` (features).  A global set of up to
``farcover.literalCenters.maxRows`` rows is collected and inlined as
literals, so the points are never shuffled and every distance stays in
whole-stage codegen.  A larger one meets the points block by block, through an index (see ``center_index``).  Center sets keyed by a column (one set per base, per
event type, ...) are sent to every task when their measured size is small, and
points meet the centers of their key there, a batch at a time.  Larger ones are packed into one array per key and joined on the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover import config
from farcover.functions.distance import squared_distance, squared_distance_to_literal
from farcover.operators.center_index import assign_nearest_indexed
from farcover.operators.scoring import join_by_key, one_row_join


# Numbers in a keyed center set that is broadcast (32 MB).
BROADCAST_VALUES = 1 << 22


class TooManyCenters(ValueError):
    pass


def collect_centers(centers: DataFrame, cap: int | None = None) -> list[tuple[int, object, list[float]]]:
    """The (rank, id, features) rows of a small center set, in rank order."""
    spark = centers.sparkSession
    limit = cap if cap is not None else config.literal_centers_max(spark)
    rows = centers.select("center_rank", "center_id", "center").orderBy("center_rank").limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyCenters(f"center set has more than {limit} rows; raise {config.LITERAL_CENTERS_MAX_CONF}")
    return [(int(r["center_rank"]), r["center_id"], [float(x) for x in r["center"]]) for r in rows]


def literal_centers(centers: DataFrame) -> list[tuple[int, object, list[float]]] | None:
    """As ``collect_centers``; None if the set is too large to be inlined."""
    try:
        return collect_centers(centers)
    except TooManyCenters:
        return None


def id_literal(value: object) -> Column:
    """A center id as a literal: integers are always bigint, whatever their size."""
    return F.lit(value).cast("bigint") if isinstance(value, int) else F.lit(value)


def _nearest_struct(features: str, centers: list[tuple[int, object, list[float]]], by_distance: bool) -> Column:
    options = []
    for rank, cid, c in centers:
        d2 = squared_distance_to_literal(features, c)
        key = F.sqrt(d2) if by_distance else d2
        options.append(F.struct(key.alias("k"), F.lit(rank).alias("r"), d2.alias("d2"), id_literal(cid).alias("cid")))
    return options[0] if len(options) == 1 else F.least(*options)


def assign_nearest(
    points: DataFrame,
    centers: DataFrame | list[tuple[int, object, list[float]]],
    by_distance: bool = True,
) -> DataFrame:
    """Adds center_rank, center_id, d2 and dist of each point's nearest center.

    Ties go to the lower center_rank: by true distance when ``by_distance``,
    otherwise by squared distance.  With no centers the columns are NULL.
    """
    rows = centers if isinstance(centers, list) else literal_centers(centers)
    if rows is None:
        return assign_nearest_indexed(points, centers, by_distance)
    if not rows:
        raise ValueError("no centers to assign points to")
    best = _nearest_struct("features", rows, by_distance)
    return (
        points.withColumn("_best", best)
        .withColumn("center_rank", F.col("_best.r"))
        .withColumn("center_id", F.col("_best.cid"))
        .withColumn("d2", F.col("_best.d2"))
        .withColumn("dist", F.sqrt(F.col("_best.d2")))
        .drop("_best")
    )


def _search_by_key(centers: pa.Table, by_distance: bool, result: T.StructType) -> Callable[..., Column]:
    """A column function from points and the numbers of their sets to rank, id and squared distance of the nearest center in that set.

    ``centers`` is sorted by ``_set`` and rank.  All points of a batch meet the first center of their sets at once, then the second, and so on.
    """
    ranks, ids = centers["center_rank"].combine_chunks(), centers["center_id"].combine_chunks()
    sets, features = centers["_set"].to_numpy(), centers["center"].combine_chunks()
    sizes = features.value_lengths().to_numpy()
    values, place = features.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    first = np.searchsorted(sets, np.arange(sets.max(initial=-1) + 2))

    def nearest(features: pa.Array, sets: pa.Array) -> pa.Array:
        sets = sets.to_numpy()
        best, found, known = first[sets], np.zeros(len(sets)), np.zeros(len(sets), bool)
        lengths = features.value_lengths().fill_null(0).to_numpy()
        for length in np.unique(lengths[lengths > 0]):
            # A point of another length than its centers has no distance.
            rows = np.flatnonzero((lengths == length) & (sizes[best] == length))
            X = features.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length).T.copy()
            start, last = best[rows], first[sets[rows] + 1] - 1
            least = d2 = np.zeros(0)
            for turn in range((last - start).max(initial=-1) + 1):
                center = np.minimum(start + turn, last)
                at, total = place[center], np.zeros(len(rows))
                for i, x in enumerate(X):
                    gap = x - values[at + i]
                    total += gap * gap
                key = np.sqrt(total) if by_distance else total
                if turn == 0:
                    least, d2 = key.copy(), total
                    continue
                closer = np.flatnonzero(key < least)
                least[closer], d2[closer], best[rows[closer]] = key[closer], total[closer], center[closer]
            found[rows], known[rows] = d2, True
        chosen = pa.array(best)
        return pa.StructArray.from_arrays([ranks.take(chosen), ids.take(chosen), pa.array(found, mask=~known)], names=["r", "cid", "d2"])

    return F.arrow_udf(nearest, result)


def assign_nearest_by_key(points: DataFrame, centers: DataFrame, key: Sequence[str], by_distance: bool = True) -> DataFrame:
    """Nearest center within the point's own key; points of keys without centers are dropped."""
    key = list(key)
    centers = centers.select(*key, F.col("center_rank").cast("int").alias("center_rank"), "center_id", "center").persist(StorageLevel.MEMORY_AND_DISK)
    values = centers.agg(F.sum(F.size("center") + 4)).first()[0] or 0
    if values > BROADCAST_VALUES:
        centers.unpersist()
        best, joined = _nearest_of_joined(points, centers, key, by_distance)
    else:
        config.ship_package(points.sparkSession)
        # Few rows, as just measured, so one ordered window over them is cheap.
        table = centers.withColumn("_set", F.dense_rank().over(Window.orderBy(*key)) - 1).orderBy("_set", "center_rank").toArrow()
        centers.unpersist()
        fields = [T.StructField("r", T.IntegerType()), T.StructField("cid", centers.schema["center_id"].dataType), T.StructField("d2", T.DoubleType())]
        sets = points.sparkSession.createDataFrame(table.select([*key, "_set"]), T.StructType([*(centers.schema[c] for c in key), T.StructField("_set", T.IntegerType())]))
        joined = join_by_key(points, F.broadcast(sets.distinct()), key)
        best = _search_by_key(table, by_distance, T.StructType(fields))("features", "_set")
    return (
        joined.withColumn("_best", best)
        .select(
            *[c for c in points.columns],
            F.col("_best.r").alias("center_rank"),
            F.col("_best.cid").alias("center_id"),
            F.col("_best.d2").alias("d2"),
            F.sqrt(F.col("_best.d2")).alias("dist"),
        )
    )


def _nearest_of_joined(points: DataFrame, centers: DataFrame, key: list[str], by_distance: bool) -> tuple[Column, DataFrame]:
    """The nearest center as a column of the points joined to all centers of their key, for sets that are too large to be sent to every task."""
    packed = centers.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("center_rank", "center_id", "center"))).alias("_cs"))

    def option(c: Column) -> Column:
        d2 = squared_distance(F.col("features"), c["center"])
        k = F.sqrt(d2) if by_distance else d2
        return F.struct(k.alias("k"), c["center_rank"].alias("r"), d2.alias("d2"), c["center_id"].alias("cid"))

    return F.array_min(F.transform("_cs", option)), join_by_key(points, packed, key)


def center_distances(points: DataFrame, centers: DataFrame) -> DataFrame:
    """One row per (point, center): id, center_id, d2, dist.

    A small center set is inlined, so this is a projection and explode of
    the point table, not a join.
    """
    rows = literal_centers(centers)
    if rows is None:
        packed = centers.agg(F.collect_list(F.struct("center_id", "center")).alias("_cs"))
        pairs = one_row_join(points.select("id", "features"), packed).select("id", "features", F.explode("_cs").alias("_c"))
        d2 = squared_distance(F.col("features"), F.col("_c.center"))
        return pairs.select("id", F.col("_c.center_id").alias("center_id"), d2.alias("d2")).withColumn("dist", F.sqrt("d2"))
    per = F.array(
        *[
            F.struct(id_literal(cid).alias("center_id"), squared_distance_to_literal("features", c).alias("d2"))
            for _, cid, c in rows
        ]
    )
    return points.select("id", F.explode(per).alias("_c")).select(
        "id", F.col("_c.center_id").alias("center_id"), F.col("_c.d2").alias("d2"), F.sqrt(F.col("_c.d2")).alias("dist")
    )


def center_weights(points: DataFrame, centers: DataFrame, weight: str | None = None) -> DataFrame:
    """Points (and their summed weight) nearest to each center, zero rows included."""
    assigned = assign_nearest(points, centers)
    aggs = [F.count(F.lit(1)).alias("n")]
    if weight:
        aggs.append(F.sum(weight).alias("w"))
    counts = assigned.groupBy("center_rank").agg(*aggs)
    out = centers.select("center_rank", "center_id").join(counts, "center_rank", "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    )
    if weight:
        out = out.withColumn("w", F.coalesce(F.col("w"), F.lit(0.0)).cast("double"))
    return out


def depot_centers(depots: DataFrame, plan: str | None = None) -> DataFrame:
    """Depots of a plan as a center set (all plans, keyed by ``plan``, when None)."""
    src = depots if plan is None else depots.filter(F.col("plan") == plan)
    return src.select(
        "plan",
        F.col("plan_rank").alias("center_rank"),
        F.col("depot_id").alias("center_id"),
        F.array(F.col("lat"), F.col("lon")).alias("center"),
    )


def collect_center_sets(centers: DataFrame, key: str) -> dict[str, list[tuple[int, object, list[float]]]]:
    """Small keyed center sets (such as depot plans) as {key: rows in rank order}."""
    spark = centers.sparkSession
    limit = config.literal_centers_max(spark)
    rows = centers.select(key, "center_rank", "center_id", "center").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"center sets hold more than {limit} rows; raise {config.LITERAL_CENTERS_MAX_CONF}")
    sets: dict[str, list] = {}
    for r in rows:
        sets.setdefault(r[key], []).append((int(r["center_rank"]), r["center_id"], [float(x) for x in r["center"]]))
    return {k: sorted(v, key=lambda t: t[0]) for k, v in sorted(sets.items())}


def assign_nearest_per_set(points: DataFrame, sets: dict[str, list], key: str = "plan") -> DataFrame:
    """Every point against every small center set: one row per (point, set).

    Each set is inlined into its own projection of the points, and the
    projections are unioned; the sets stay separate so each generated method
    stays small, while Spark reuses the points' shared shuffle for all of them.
    """
    parts = []
    for name, rows in sets.items():
        best = _nearest_struct("features", rows, True)
        parts.append(
            points.withColumn("_b", best).select(
                *points.columns,
                F.lit(name).alias(key),
                F.col("_b.r").alias("center_rank"),
                F.col("_b.cid").alias("center_id"),
                F.col("_b.d2").alias("d2"),
                F.sqrt(F.col("_b.d2")).alias("dist"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
