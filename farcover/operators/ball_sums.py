"""The weight around every position, from sums over boxes of positions.

Positions lie in boxes of neighbours, and each box knows its total weight.  For a ball, boxes wholly inside add their total, boxes
wholly outside are skipped, and only positions of boxes on the edge are compared one by one.  Whole groups of neighbouring
balls settle most boxes together.  Boxes are broadcast in blocks of bounded size, and each position carries its
sums from block to block, so nothing is shuffled and no pairs are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover import config
from farcover.operators import _arrow, kernels

BLOCK_VALUES = 1 << 22  # numbers in a block (32 MB)
_BOX = 64  # positions
_SLACK = 1e-9  # boxes this close to the radius are compared one by one, so rounding changes nothing


def in_place_order(positions: DataFrame, dim: int) -> DataFrame:
    """Brings neighbours together: strips of the first coordinate, each sorted by the second."""
    if dim < 1:
        return positions
    return positions.repartitionByRange(F.col("features")[0]).sortWithinPartitions(F.col("features")[min(1, dim - 1)])


def ball_sums(positions: DataFrame, radius: float) -> DataFrame:
    """Adds ``ball_weight`` and ``n_in_ball``: the summed ``weight`` and ``n_points`` of positions strictly closer than ``radius``, their own included.

    ``positions`` has distinct ``features`` of one dimension; it is read several times, so store it first (in the
    order of ``in_place_order``, which keeps the number of comparisons low).
    """
    spark = positions.sparkSession
    config.ship_package(spark)
    found = positions.withColumns({"ball_weight": F.lit(0.0), "n_in_ball": F.lit(0).cast("bigint")})
    if radius <= 0:
        return found
    values = positions.agg(F.sum(F.size("features") + 2)).first()[0] or 0
    blocks = max(1, math.ceil(values / BLOCK_VALUES))
    # Blocks are strips too, so that most lie wholly inside or outside the balls of a task.
    ends = positions.select(F.percentile_approx(F.col("features")[0], [i / blocks for i in range(1, blocks)], 10_000)).first()[0] if blocks > 1 else []
    for low, high in zip([None, *ends], [*ends, None]):
        strip = F.lit(True)
        if low is not None:
            strip &= F.col("features")[0] > low
        if high is not None:
            strip &= F.col("features")[0] <= high
        table = positions.where(strip).select("features", F.col("weight").cast("double").alias("weight"), F.col("n_points").cast("double").alias("n_points")).toArrow()
        if table.num_rows:
            found = found.mapInArrow(_add_block(spark.sparkContext.broadcast(table), radius), found.schema)
    return found


def _add_block(shared, radius: float):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        X = _arrow.features_matrix(table)
        sums = np.stack((table["weight"].to_numpy(), table["n_points"].to_numpy()), axis=1)
        boxes = kernels.split_boxes(X, _BOX)
        low, high = np.array([X[b].min(axis=0) for b in boxes]), np.array([X[b].max(axis=0) for b in boxes])
        totals = np.array([sums[b].sum(axis=0) for b in boxes])
        inside, outside = (radius * (1 - _SLACK)) ** 2, (radius * (1 + _SLACK)) ** 2
        for batch in batches:
            own = _arrow.features_matrix(pa.table(batch))
            found = np.stack((batch["ball_weight"].to_numpy(), batch["n_in_ball"].to_numpy().astype(float)), axis=1)
            for rows in kernels.split_boxes(own, 512) if len(own) else []:
                points = own[rows]
                near, far = (d[0] for d in kernels.box_distances(points.min(axis=0)[None], points.max(axis=0)[None], low, high))
                found[rows] += totals[far < inside].sum(axis=0)
                edge = np.flatnonzero((far >= inside) & (near < outside))
                near, far = kernels.box_distances(points, points, low[edge], high[edge])
                found[rows] += (far < inside) @ totals[edge]
                for column, box in enumerate(edge):
                    some = np.flatnonzero((far[:, column] >= inside) & (near[:, column] < outside))
                    if len(some):
                        members = boxes[box]
                        found[rows[some]] += (np.sqrt(kernels.squared_distances(points[some], X[members])) < radius) @ sums[members]
            columns = {"ball_weight": pa.array(found[:, 0]), "n_in_ball": pa.array(found[:, 1].astype(np.int64))}
            yield pa.RecordBatch.from_arrays([columns.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)

    return add
