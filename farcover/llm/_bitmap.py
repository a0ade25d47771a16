"""A bitmap of fixed size over 64-bit hashes, to skip rows early that no other row needs.

It never rules out a hash that was added.  The more are added, the fewer rows it spares, but
results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def share_bitmap(hashes: DataFrame, column: str, bits: int) -> Broadcast:
    """Broadcasts ``bits`` / 8 bytes (``bits`` is a power of two) in which each hash has set its bit."""
    bit = hashes.select(F.expr(f"`{column}` & {bits - 1}L").alias("bit"))
    words = bit.groupBy(F.expr("shiftright(bit, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")
    ).toArrow()  # at most bits / 64 rows
    bitmap = np.zeros(max(1, bits // 64), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been added."""
    bit = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
