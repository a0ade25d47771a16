"""Nearest centers from sets of any size: the points stay where they are and meet the centers block by block.

A block of centers is bounded in size and broadcast.  Inside it, centers lie in small boxes, found by splitting at the median
of the widest side again and again.  A point looks into its nearest box first, and then only into those
boxes that could hold a center as close as the best one so far, which it carries from block to block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import _arrow, kernels

BLOCK_VALUES = 1 << 22  # coordinates in a block (32 MB)
_BOX = 128  # centers
_POINTS = 4096  # searched at once
_SLACK = 1 - 1e-9  # rounding must not rule out a box that holds an equally close center


class Boxes:
    """One block of centers, in rank order within each box."""

    def __init__(self, centers: np.ndarray, ranks: np.ndarray):
        order = np.argsort(ranks, kind="stable")
        self.centers, self.ranks, self.members = centers, ranks, [order[box] for box in kernels.split_boxes(centers[order], _BOX)]
        self.low = np.array([centers[m].min(axis=0) for m in self.members])
        self.high = np.array([centers[m].max(axis=0) for m in self.members])

    def improve(self, points: np.ndarray, key: np.ndarray, rank: np.ndarray, place: np.ndarray, d2: np.ndarray, by_distance: bool) -> None:
        """Updates each point's best distance ``key``, its center's ``rank`` and ``place`` in this block, and ``d2``."""
        floor = kernels.box_distances(points, points, self.low, self.high)[0] * _SLACK

        def look(box: int, rows: np.ndarray) -> None:
            members = self.members[box]
            found = kernels.squared_distances(points[rows], self.centers[members])
            keys = np.sqrt(found) if by_distance else found
            best = keys.argmin(axis=1)  # the lowest rank among equal ones
            line = np.arange(len(rows))
            new, ranks = keys[line, best], self.ranks[members[best]]
            better = (new < key[rows]) | ((new == key[rows]) & (ranks < rank[rows]))
            at = rows[better]
            key[at], rank[at], place[at], d2[at] = new[better], ranks[better], members[best[better]], found[line, best][better]

        nearest = floor.argmin(axis=1)
        for box in np.unique(nearest):
            look(box, np.flatnonzero(nearest == box))
        for box in range(len(self.members)):
            rows = np.flatnonzero((floor[:, box] <= d2) & (nearest != box))
            if len(rows):
                look(box, rows)


def assign_nearest_indexed(points: DataFrame, centers: DataFrame, by_distance: bool = True) -> DataFrame:
    """Adds center_rank, center_id, d2 and dist of each point's nearest center; ties go to the lower rank.

    Neither points nor centers are shuffled by a common key, and no task or driver holds more than one block of centers.
    """
    spark = points.sparkSession
    config.ship_package(spark)
    centers = centers.select(F.col("center_rank").cast("int").alias("center_rank"), "center_id", "center").persist(StorageLevel.MEMORY_AND_DISK)
    values = centers.agg(F.sum(F.size("center"))).first()[0] or 0
    blocks = max(1, math.ceil(values / BLOCK_VALUES))
    own = [c for c in points.columns if c not in ("center_rank", "center_id", "d2", "dist")]
    id_type = centers.schema["center_id"].dataType.simpleString()
    found = points.select(*(f"`{c}`" for c in own)).withColumns(
        {"center_rank": F.lit(None).cast("int"), "center_id": F.lit(None).cast(id_type), "d2": F.lit(None).cast("double")}
    )
    for block in range(blocks):
        table = centers.where(F.pmod(F.xxhash64("center_rank"), F.lit(blocks)) == block).toArrow()
        if table.num_rows:
            found = found.mapInArrow(_search(spark.sparkContext.broadcast(table), by_distance), found.schema)
    centers.unpersist()
    return found.withColumn("dist", F.sqrt("d2"))


def _search(shared, by_distance: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.combine_chunks()
        boxes, ids = Boxes(_arrow.features_matrix(table, "center"), table["center_rank"].to_numpy()), table["center_id"].combine_chunks()
        for whole in batches:
            for at in range(0, whole.num_rows, _POINTS):
                batch = whole.slice(at, _POINTS)
                d2 = batch["d2"].fill_null(np.inf).to_numpy().copy()
                key = np.sqrt(d2) if by_distance else d2.copy()
                rank = batch["center_rank"].fill_null(np.iinfo(np.int32).max).to_numpy().copy()
                place = np.full(len(d2), -1)
                boxes.improve(_arrow.features_matrix(pa.table(batch)), key, rank, place, d2, by_distance)
                new = pa.array(place >= 0)
                chosen = ids.take(pa.array(np.maximum(place, 0)))
                columns = {"center_rank": pa.array(rank), "center_id": pc.if_else(new, chosen, batch["center_id"]), "d2": pa.array(d2)}
                yield pa.RecordBatch.from_arrays([columns.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)

    return search
