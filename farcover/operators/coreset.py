"""Round 1: a weighted coreset made of each shard's farthest-first picks.

Each shard (points with the same ``h mod L``) is summarised alone by m
farthest-first picks; every point of the shard is assigned to its nearest pick
by squared distance (ties to the lower rank), and a pick's weight is the number
of points assigned to it, itself included, or their summed weight for weighted
input.  The union over shards has at most L*m rows and its order, "earliest"
for round 2, is (shard, rank).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover import config
from farcover.functions.hashing import DEFAULT_SEED, point_hash, shard_of
from farcover.operators import _arrow, kernels
from farcover.operators.farthest_first import farthest_first_picks

# Shards that are packed one by one in every task; more would leave each with too few points to be worth it.
FEW_SHARDS = 64


def weighted_coreset(
    points: DataFrame,
    m: int | str,
    num_shards: int | str,
    seed: int | str = DEFAULT_SEED,
    by: Sequence[str] = (),
    weight: str | None = None,
    plan: str = "auto",
) -> DataFrame:
    """by..., shard, rank, id, features, weight for every pick of every shard.

    ``m``, ``num_shards`` and ``seed`` are numbers, or names of columns that are
    constant within each group of ``by`` (one clustering run per group).
    """
    if isinstance(num_shards, int) and num_shards < 1:
        raise ValueError("num_shards must be at least 1")
    if isinstance(m, int) and m < 1:
        raise ValueError("m must be at least 1")
    by = list(by)
    params = [p for p in (m, num_shards, seed) if isinstance(p, str) and p not in by]
    cols = list(dict.fromkeys(by + ["id", "features"] + ([weight] if weight else []) + params))
    h = point_hash(F.col("id"), F.col(seed) if isinstance(seed, str) else seed)
    shards = F.col(num_shards) if isinstance(num_shards, str) else num_shards
    sharded = points.select(*cols).withColumn("_h", h).withColumn("shard", shard_of(F.col("_h"), shards))
    if plan == "auto" and not by and isinstance(m, int) and isinstance(num_shards, int) and num_shards <= FEW_SHARDS:
        plan = "packed"
    picks = farthest_first_picks(sharded, m, by + ["shard"], seed, weight or "_count", plan)
    return picks.select(*by, "shard", "rank", "id", "features", "weight")


def nested_coresets(points: DataFrame, sizes: Sequence[int], num_shards: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The coresets of the same shards for several numbers of picks: m, shard, rank, id, features, weight.

    The first m picks are the same however many follow, so they are made once, for the largest m; one more pass over the points then
    weighs them for every m.
    """
    core = weighted_coreset(points, max(sizes), num_shards, seed)
    if len(set(sizes)) == 1:
        return core.withColumn("m", F.lit(sizes[0]))
    core = core.checkpoint()
    centers: dict[int, list] = {}
    for row in core.select("shard", "features").orderBy("shard", "rank").collect():  # at most num_shards * m
        centers.setdefault(row["shard"], []).append(row["features"])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _arrow.tables(batches):
            shards = _arrow.column_values(table, "shard")
            for shard in np.unique(shards).tolist():
                X = np.asfortranarray(_arrow.features_matrix(table.take(pa.array(np.flatnonzero(shards == shard)))))
                for m, sums in kernels.nested_weights(X, np.array(centers[shard]), sizes):
                    columns = [np.full(len(sums), m), np.full(len(sums), shard), np.arange(len(sums)), sums]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64()))], ["m", "shard", "rank", "weight"])

    sharded = points.select("features", shard_of(point_hash(F.col("id"), seed), num_shards).alias("shard"))
    weights = sharded.mapInArrow(weigh, "m int, shard int, rank int, weight long").groupBy("m", "shard", "rank").agg(F.sum("weight").alias("weight"))
    return weights.join(core.drop("weight"), ["shard", "rank"]).select("m", "shard", "rank", "id", "features", "weight")


def merged_coreset(cores: DataFrame, m: int, batch: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The coreset that is left when each batch's picks join those kept so far, and m of both are picked anew.

    ``cores`` holds a coreset for each value of ``batch``; batches join in its order.  Returns shard, rank, id, features
    and weight.  A shard's task holds up to m rows of each batch, never the points behind them.
    """
    config.ship_package(cores.sparkSession)
    id_type = cores.schema["id"].dataType.simpleString()

    def fold(table: pa.Table) -> pa.Table:
        X, ids, h = _arrow.features_matrix(table), _arrow.column_values(table, "id"), _arrow.column_values(table, "_h")
        weights = _arrow.column_values(table, "weight").astype(np.float64)
        _, turn = np.unique(_arrow.column_values(table, "_batch"), return_inverse=True)
        kept = np.empty(0, np.int64)
        for t in range(turn.max() + 1):
            rows = np.concatenate((kept, np.flatnonzero(turn == t)))
            rows = rows[_arrow.tiebreak_order(h[rows], ids[rows], X[rows])]
            found = kernels.farthest_first(X[rows], m)
            kept, sums = rows[found.picks], np.bincount(found.owner, weights[rows])
            weights[kept] = sums
        picked = table.take(pa.array(kept))
        return pa.table({
            "shard": picked["shard"], "rank": pa.array(np.arange(len(kept), dtype=np.int32)), "id": picked["id"],
            "features": picked["features"], "weight": pa.array(weights[kept].astype(np.int64)),
        })

    rows = cores.select("shard", "id", "features", "weight", F.col(batch).alias("_batch"), point_hash(F.col("id"), seed).alias("_h"))
    return rows.groupBy("shard").applyInArrow(fold, f"shard int, rank int, id {id_type}, features array<double>, weight bigint")
