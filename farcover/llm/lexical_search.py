"""Ranked lexical search for many queries at once, which computes what queries share only once.

Queries ("items") are sets of terms, and a document's score is a sum over an item's terms.  Terms that
several items hold together need to be summed once for all of them:

1. Shared term sets are mined from the items: the pair of terms that most items hold side by side becomes a
   node of its own, pairs of nodes become further nodes, until no two items share a pair.  The nodes form a
   graph in which each is the sum of two others.
2. Documents are reduced to the counts of terms that any item asks for, and stored.
3. For a block of documents, every node holds one accumulator for each document.  They are filled from the
   terms upwards, each once, and an item adds up the few nodes that are left of it.

Scores are 64-bit integers, so that neither the order of the sums nor the way they are shared changes them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farcover.llm._bitmap import may_hold, share_bitmap
from farcover.llm._files import stored
from farcover.llm._words import token_bounds, token_hashes, utf8_rows

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])  # ASCII letters and digits, and all other characters
_CELLS = 1 << 21  # accumulators held at once


class Plan(NamedTuple):
    """Items of one block as sums over nodes; the first nodes are the ``terms``."""

    items: list  # their ids
    terms: np.ndarray  # hashes, ascending
    weights: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]  # the two parts of each further node, in turn
    parts: list[list[int]]  # the nodes that make up each item


def share_sums(items: list[list[int]], nodes: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[list[int]]]:
    """Replaces pairs of nodes that several items hold side by side by new nodes, the most frequent pairs first.

    Returns the parts of the new nodes, numbered on from ``nodes`` in levels that need only earlier ones, and
    what is left of each item.
    """
    used = Counter(node for item in items for node in item)
    items = [sorted(item, key=lambda node: (-used[node], node)) for item in items]
    levels = []
    while True:
        best: dict[int, tuple] = {}
        for pair, n in Counter(pair for item in items for pair in zip(item, item[1:])).items():
            if n > 1:
                for node in pair:
                    best[node] = max(best.get(node, (0,)), (n, pair))
        chosen = sorted(pair for n, pair in set(best.values()) if best[pair[0]] == best[pair[1]])
        if not chosen:
            return levels, items
        names = {pair: nodes + i for i, pair in enumerate(chosen)}  # no node is in two of these pairs
        nodes += len(chosen)
        levels.append(tuple(np.array(chosen).T))
        seconds = {b: a for a, b in chosen}
        items = [
            [names.get((node, after), node) for before, node, after in zip([None, *item], item, [*item[1:], None]) if seconds.get(node, node) != before]
            for item in items
        ]


def item_terms(items: DataFrame, key: str) -> DataFrame:
    """The distinct ``item`` and ``term`` of a table of texts; rows that share a key make up one item."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_terms(text) for text in utf8_rows(batch["text"])]
            if found:
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays([batch["item"].take(rows), pa.array(np.concatenate(found).view(np.int64))], ["item", "term"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(F.col(f"`{key}`").alias("item"), "text").mapInArrow(terms, f"item {kind}, term long").distinct()


def _terms(text: np.ndarray) -> np.ndarray:
    text = _LOWER[text]
    return token_hashes(text, *token_bounds(text, _INSIDE))


def count_terms(docs: DataFrame, wanted: DataFrame, bitmap_bits: int = 1 << 26) -> DataFrame:
    """``doc_id``, the length ``n`` in terms, and the distinct ``terms`` with their ``counts``, for each text with a term.

    Leaves out most terms that ``wanted`` (column ``term``) does not hold.
    """
    asked = share_bitmap(wanted, "term", bitmap_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts, rows = [], [], [], []
            for row, text in enumerate(utf8_rows(batch["text"])):
                found = _terms(text)
                if len(found):
                    own, times = np.unique(found[may_hold(asked.value, found)].view(np.int64), return_counts=True)
                    rows.append(row), sizes.append(len(found)), terms.append(own), counts.append(times)
            if rows:
                ends = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v).astype(t))) for v, t in ((terms, np.int64), (counts, np.int32))]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows)), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(count, "doc_id long, n long, terms array<long>, counts array<int>")


def _document_frequencies(counted: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, n = np.unique(batch["terms"].flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n)], ["term", "n"])

    return counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


def _plan(rows: pa.Table, documents: int) -> Plan:
    """Plans one block of items from its ``item``, ``term`` and ``df``."""
    terms, first, places = np.unique(rows["term"].to_numpy(), return_index=True, return_inverse=True)
    df = rows["df"].to_numpy()[first].tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df], np.int64)
    sets: dict = {}
    for item, place in zip(rows["item"].to_pylist(), places.tolist()):
        sets.setdefault(item, []).append(place)
    levels, parts = share_sums(list(sets.values()), len(terms))
    return Plan(list(sets), terms, weights, levels, parts)


def _scores(plan: Plan, sizes: np.ndarray, batch: pa.RecordBatch, mean: tuple[int, int]) -> np.ndarray:
    """The score of each item (rows) for each document (columns) of a small batch."""
    documents, length = mean
    damping = 8 * (10 + 90 * batch["n"].to_numpy() * documents // length)
    terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
    place = np.minimum(np.searchsorted(plan.terms, terms), len(plan.terms) - 1)
    column = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
    asked = plan.terms[place] == terms
    place, column, counts = place[asked], column[asked], counts[asked]
    sums = np.zeros((int(sizes[-1]), batch.num_rows), np.int64)
    sums[place, column] = plan.weights[place] * (1_000_000_000 * counts // (1000 * counts + damping[column]))
    for (left, right), start, end in zip(plan.levels, sizes, sizes[1:]):
        sums[start:end] = sums[left] + sums[right]
    return np.stack([sums[nodes].sum(axis=0) for nodes in plan.parts])


def rank_documents(items: DataFrame, docs: DataFrame, key: str = "item_id", k: int = 10, block_terms: int = 50_000) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``key``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``items`` has ``key`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Terms are runs of ASCII
    letters, digits and other characters beyond ASCII, with A-Z in lower case.  Only scores above zero count, and equal ones
    go to the smaller ``doc_id``, null ids last.  Items without a term, or whose terms no document holds, return no row; rows that repeat a key are one
    item; documents that repeat an id each rank on their own.

    Items are dealt into blocks of about ``block_terms`` terms.  Documents are tokenised once for all blocks.
    """
    spark = docs.sparkSession
    asked = item_terms(items, key).checkpoint()
    counted = stored(count_terms(docs, asked), "term-counts")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    blocks = max(1, math.ceil(asked.count() / block_terms))
    known = asked.join(_document_frequencies(counted), "term").withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))).checkpoint()

    def best(plan, sizes):
        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = plan.value
            step = max(1, _CELLS // int(sizes[-1]))
            kept = np.zeros((4, 0), np.int64)  # item, negative score, whether the id is null, id
            least = np.ones(len(own.items), np.int64)  # what a score needs to be among the best so far
            for whole in batches:
                for batch in (whole.slice(at, step) for at in range(0, whole.num_rows, step)):
                    scores = _scores(own, sizes, batch, (documents, length))
                    item, row = np.nonzero(scores >= least[:, None])
                    ids, missing = batch["doc_id"].fill_null(0).to_numpy(), batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
                    kept = np.concatenate((kept, np.stack((item, -scores[item, row], missing[row], ids[row]))), axis=1)
                    kept = kept[:, np.lexsort(kept[::-1])]
                    place = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                    full = place == k - 1
                    least[kept[0, full]] = -kept[1, full]
                    kept = kept[:, place < k]
            if kept.shape[1]:
                names = pa.array(own.items, batch_type).take(pa.array(kept[0]))
                yield pa.RecordBatch.from_arrays([names, pa.array(kept[3], mask=kept[2].astype(bool)), pa.array(-kept[1])], ["item", "doc_id", "score"])

        return rank

    kind = asked.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {kind}, doc_id long, score long")
    for block in range(blocks):
        rows = known.where(F.col("block") == block).select("item", "term", "df").toArrow()  # at most one block
        if rows.num_rows:
            plan, batch_type = _plan(rows, documents), rows.schema.field("item").type
            sizes = np.cumsum([len(plan.terms), *(len(left) for left, _ in plan.levels)])
            found = found.union(counted.mapInArrow(best(spark.sparkContext.broadcast(plan), sizes), f"item {kind}, doc_id long, score long"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(key), "rank", "doc_id", "score")
