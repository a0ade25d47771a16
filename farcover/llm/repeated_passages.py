"""Removal of passages that an earlier document already holds, by factoring texts against the corpus.

The corpus itself is the reference.  Every run of ``width`` words picks one
anchor among the half-width blocks inside it (the block of least hash), so equal
runs always share an anchor, wherever they stand.

1. All documents index their anchor blocks; a block is kept if several
   documents hold it.
2. Documents are parsed against the index: each run whose anchor is kept is
   looked up among the runs of all documents.
3. Parsing is greedy: a factor goes on for as long as the next run of words
   also starts in a document with a smaller id.  Runs are checked one by one up to
   and across factor boundaries, so a factor is never shorter than ``width`` words
   and never longer than what the reference holds.

Anchors are about 7 % of the words, so the index is a small part of the text.
Between steps 1 and 2 the kept blocks become a bitmap of fixed size.  It only
spares lookups: a full bitmap costs more shuffling, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farcover.llm._bitmap import may_hold, share_bitmap
from farcover.llm._words import run_hashes, utf8_rows, word_bounds, word_hashes

_ADDED = "n_words long, n_removed long, cut array<struct<start: long, end: long>>, kept string"


def _runs(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and of each run's anchor block."""
    words = word_hashes(text)
    runs = run_hashes(words, width)
    if not len(runs):
        return runs, runs
    half = width // 2
    blocks = run_hashes(words, half)
    return runs, np.lib.stride_tricks.sliding_window_view(blocks, width - half + 1).min(axis=1)


def _version() -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.pmod(F.xxhash64("text"), F.lit(1 << 20)).cast("int")


def _shared_blocks(keyed: DataFrame, width: int) -> DataFrame:
    """The anchor blocks that several documents hold."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_rows(batch["text"])):
                own = np.unique(_runs(text, width)[1])
                found.append(own.view(np.int64))
                ids.append(np.full(len(own), doc_id, np.int64))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], ["block", "doc_id"])

    return (
        keyed.select("doc_id", "text")
        .mapInArrow(anchors, "block long, doc_id long")
        .groupBy("block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )


def repeated_runs(docs: DataFrame, width: int = 50, bitmap_bits: int = 1 << 26) -> DataFrame:
    """Where each text repeats ``width`` words of a document with a smaller id.

    Returns ``doc_id``, ``version`` (see ``_version``) and ``starts``, the word positions
    at which a repeated run begins.  Rows without an id neither repeat nor are repeated.
    """
    keyed = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), _version().alias("version"), "text")
    shared = share_bitmap(_shared_blocks(keyed, width), "block", bitmap_bits)

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for doc_id, version, text in zip(batch["doc_id"].to_pylist(), batch["version"].to_pylist(), utf8_rows(batch["text"])):
                runs, blocks = _runs(text, width)
                at = np.flatnonzero(may_hold(shared.value, blocks))
                for column, values in zip(columns, (runs[at].view(np.int64), np.full(len(at), doc_id, np.int64), np.full(len(at), version, np.int32), at.astype(np.int32))):
                    column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["run", "doc_id", "version", "start"])

    runs = keyed.mapInArrow(lookups, "run long, doc_id long, version int, start int")
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("run", "first").checkpoint()  # apart from the join, which can then split a run of many documents
    return (
        runs.join(first, "run").where("first < doc_id")
        .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts"))
    )


def remove_repeated_passages(docs: DataFrame, width: int = 50, bitmap_bits: int = 1 << 26) -> DataFrame:
    """Cuts every word that a repeated run of ``width`` words covers.

    ``docs`` needs ``doc_id`` and ``text``.  Returns its rows and columns, with ``n_words``, ``n_removed``, ``cut``
    (the factors cut out, as word ranges with exclusive ends) and ``kept`` (the other words, joined by one
    space) in place of columns of these names.  A null or empty text has no words.  The smallest id among
    equal runs keeps its words; rows that repeat an id do not count as earlier ones.
    Runs are judged on the input, not on what is left of it.
    """
    own = [f.name for f in docs.schema if f.name not in ("n_words", "n_removed", "cut", "kept")]
    names = [*own, "n_words", "n_removed", "cut", "kept"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for starts, text in zip(batch["__starts"], utf8_rows(batch["text"])):
                begins, ends = word_bounds(text)
                factors = _factors(starts.values.to_numpy() if starts.is_valid else None, width)
                keep = np.ones(len(begins), bool)
                for a, b in factors:
                    keep[a:b] = False
                data = text.tobytes()
                kept = b" ".join([data[a:b] for a, b in zip(begins[keep].tolist(), ends[keep].tolist())])
                rows.append((len(begins), int(len(begins) - keep.sum()), [{"start": a, "end": b} for a, b in factors], kept.decode("utf-8", "replace")))
            if rows:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    repeated = repeated_runs(docs, width, bitmap_bits).select(F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("starts").alias("__starts"))
    rows = docs.select(*(f"`{c}`" for c in own))
    joined = rows.join(repeated, (F.col("doc_id") == F.col("__id")) & (_version() == F.col("__version")), "left").drop("__id", "__version")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return joined.mapInArrow(cut, f"{fields}, {_ADDED}")


def _factors(starts: np.ndarray | None, width: int) -> list[tuple[int, int]]:
    """Joins repeated runs that touch or overlap into the longest factors."""
    if starts is None or not len(starts):
        return []
    starts = np.sort(starts)
    breaks = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.r_[0, breaks + 1]].tolist(), (starts[np.r_[breaks, len(starts) - 1]] + width).tolist()))
