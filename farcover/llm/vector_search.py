"""Exact top-k search by inner product, pruned with segment statistics from coarse to fine.

A vector is cut into equal segments, each known by its mean and deviation.  For two
vectors these bound the distance from below by the sum over segments of
``n * ((mean - mean')^2 + (dev - dev')^2)``, and so the inner product from above by that of
``n * (mean * mean' + dev * dev')``.  More and shorter segments bound it more tightly.  Every level drops the
candidates that cannot reach a query's k-th best score so far; only the survivors are multiplied out.

Vectors travel in blocks.  Each block of candidates meets each block of queries in
some task and leaves k rows per query, so no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
LEVELS = (1, 4, 16)
_BLOCK = "ids array<long>, sizes array<int>, parts array<long>"


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``id`` and ``parts``: each component x as floor(scale * x).

    Rows whose id or vector is null, or whose vector holds a null or a non-finite component, are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("parts")
    )


def _blocks(vectors: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                columns = [part["id"], part["parts"].value_lengths(), part["parts"].flatten()]
                yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy()], pa.list_(c.type)) for c in columns], ["ids", "sizes", "parts"])

    return vectors.mapInArrow(pack, _BLOCK)


def _matrix(sizes: np.ndarray, parts: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = parts
    return out


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that their inner product bounds that of the rows."""
    found = []
    for part in np.array_split(matrix.astype(np.float64), min(segments, matrix.shape[1]), axis=1):
        found += [part.mean(axis=1), part.std(axis=1)]
        found[-2:] = [x * math.sqrt(part.shape[1]) for x in found[-2:]]
    return np.stack(found, axis=1)


def best_of(query: np.ndarray, own_id: int, ids: np.ndarray, matrix: np.ndarray, bounds: list[np.ndarray], slack: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows, of those that reach ``least``.

    ``bounds`` has a function's value for each level: what each row can score at most.
    """
    alive = np.flatnonzero(ids != own_id)
    if len(alive) > k:  # the most promising rows set a first mark
        seeds = alive[np.argpartition(-bounds[-1][alive], k - 1)[:k]]
        least = max(least, float((matrix[seeds] @ query).min()))
    for bound in bounds:
        alive = alive[bound[alive] + slack[alive] >= least]
    scores = matrix[alive] @ query
    order = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][order], scores[order]


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors, ties to the smaller id.

    ``vectors`` has ``id`` (long) and ``parts`` (array of long); ``is_query`` picks the queries by ``id``.  Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``.  Shorter vectors count as padded with zeros.  Rows that repeat an
    id are candidates of their own, except for the query of that id; as a query, an id counts once, with its least vector.
    """
    queries = vectors.where(is_query).groupBy("id").agg(F.min("parts").alias("parts")).checkpoint()
    parts = max(1, math.ceil(queries.count() / BLOCK_ROWS))
    asked = _blocks(queries.repartition(parts, "id")).select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "sizes", "parts")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, values, own, own_sizes, own_values = (batch[c][row].values.to_numpy() for c in ("ids", "sizes", "parts", "q_ids", "q_sizes", "q_parts"))
                width = max(1, int(sizes.max()), int(own_sizes.max()))
                matrix, asked = _matrix(sizes, values, width), _matrix(own_sizes, own_values, width)
                levels = [(segment_statistics(asked, n), segment_statistics(matrix, n)) for n in LEVELS]
                norms = np.sqrt((matrix.astype(np.float64) ** 2).sum(axis=1))
                for i, query_id in enumerate(own.tolist()):
                    known = best.get(query_id, (ids[:0], values[:0]))
                    least = float(known[1][-1]) if len(known[1]) == k else -math.inf
                    slack = 1e-9 * norms * np.sqrt((asked[i].astype(np.float64) ** 2).sum()) + 1e-6  # for rounding
                    found = best_of(asked[i], query_id, ids, matrix, [x @ q[i] for q, x in levels], slack, k, least)
                    merged_ids, scores = (np.concatenate(pair) for pair in zip(known, found))
                    order = np.lexsort((merged_ids, -scores))[:k]
                    best[query_id] = merged_ids[order], scores[order]
        for query_id, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)], ["query_id", "id", "score"])

    # Not a join of rows: a stated set of queries meets all candidates, block by block.
    found = _blocks(vectors).crossJoin(asked).mapInArrow(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
