"""Removal of long strings that occur more than once, by longest-previous-factor arrays over suffixes.

A suffix array of the whole corpus fits no machine, but only suffixes with a long common prefix have to be ordered
against each other.  They are brought together by what they contain:

1. Every window of ``width`` bytes has an anchor, the short string in it whose hash is least.  Equal windows have
   equal anchors.  Windows in a row with the same anchor make a segment, so texts fall into a few segments each.
2. Equal segments are counted, and one of each is kept.  Where segments differ but share their anchor, they can still have windows in common.
3. These segments are dealt into blocks of a few hundred KB by anchor.  Each block sorts its suffixes by their first ``width`` bytes,
   equal ones by position.  There the previous smaller position of a suffix, which holds its longest
   previous factor, stands right before it if that factor reaches ``width`` bytes; so does the next one behind it.
4. An anchor in very many different segments, such as a common line, makes no block.  Its windows are counted one by one, by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.llm._bitmap import may_hold, share_bitmap
from farcover.llm._files import stored
from farcover.llm._words import gram_hashes, mix, token_hashes, utf8_rows

GRAM = 50  # bytes of an anchor
_PLACE = np.uint64(28)  # bits for the place of an anchor in its text
_SEGMENTS = "anchor long, segment long, doc_id long, row long, at int, low int, high int"


def segments(text: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, place of the anchor, and first and last window of each segment of a text."""
    grams = gram_hashes(text, GRAM)
    span = width - GRAM + 1  # grams in a window
    if len(grams) < span:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    least = grams >> _PLACE << _PLACE | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach < span:  # least[i] covers ``reach`` grams from i on
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    low = np.flatnonzero(np.diff(anchors, prepend=-1))
    high = np.append(low[1:], len(anchors)) - 1
    at = anchors[low]
    return mix(grams[at]).view(np.int64), token_hashes(text, low, high + width).view(np.int64), at, low, high


def _segment_rows(docs: DataFrame, width: int) -> DataFrame:
    """All segments of all texts; ``row`` tells texts apart, and rows that repeat id and text count as one text read twice."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments(text, width) for text in utf8_rows(batch["text"])]
            if found:
                anchor, segment, *places = (np.concatenate(c) for c in zip(*found))
                rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(segment), batch["doc_id"].take(rows), batch["row"].take(rows), *(pa.array(p.astype(np.int32)) for p in places)],
                    ["anchor", "segment", "doc_id", "row", "at", "low", "high"],
                )

    return docs.mapInArrow(cut, _SEGMENTS)


def _held(rows: DataFrame, anchors: DataFrame, bits: int) -> DataFrame:
    """``rows`` without most of those whose ``anchor`` is not among ``anchors``."""
    bitmap = share_bitmap(anchors, "anchor", bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(bitmap.value, batch["anchor"].to_numpy().view(np.uint64))))

    return rows.mapInArrow(keep, rows.schema)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key among the distinct ones."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)
    return ranks


def repeated_suffixes(text: np.ndarray, starts: np.ndarray, width: int, keep_first: bool) -> np.ndarray:
    """For each start (ascending), whether the ``width`` bytes from there on also begin at an earlier start, or, unless ``keep_first``, at a later one.

    Suffixes are ranked by ever longer prefixes, each from two shorter ones.
    """
    padded = np.concatenate((text, np.zeros(width, np.uint8))).astype(np.uint64)
    reach = 1
    while reach < min(8, width):  # up to eight bytes fit a number
        step = min(reach, width - reach)
        padded = (padded[:-step] << np.uint64(8 * step)) | (padded[step:] & np.uint64((1 << 8 * step) - 1))
        reach += step
    ranks = _ranks(padded)
    while 2 * reach < width:
        ranks = _ranks(ranks[:-reach] << 32 | ranks[reach:])
        reach *= 2
    keys = ranks[starts] << 32 | ranks[starts + width - reach]
    order = np.argsort(keys, kind="stable")  # the suffix order, equal ones by position
    same = np.diff(keys[order]) == 0
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][same]] = True  # the previous smaller position holds a factor of that length
    if not keep_first:
        repeated[order[:-1][same]] = True
    return repeated


def _match_blocks(pieces: DataFrame, width: int, keep_first: bool, block_bytes: int) -> DataFrame:
    """``anchor``, ``segment`` and the repeated windows ``first`` to ``last``, counted from the segment's own first."""
    size = pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(max(1, math.ceil(size / block_bytes)))))

    def match(table: pa.Table) -> pa.Table:
        order = pc.sort_indices(table, sort_keys=[(c, "ascending") for c in ("doc_id", "row", "at")], null_placement="at_start")
        table = table.take(order).combine_chunks()
        lengths = np.array([len(b) for b in table["bytes"].to_pylist()])
        text = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
        begins, windows = np.cumsum(lengths) - lengths, lengths - width + 1
        owner = np.repeat(np.arange(len(lengths)), windows)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = repeated_suffixes(text, begins[owner] + offset, width, keep_first)
        owner, offset = owner[repeated], offset[repeated]
        new = (np.diff(owner, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1 if len(first) else first
        rows = pa.array(owner[first])
        return pa.table({"anchor": table["anchor"].take(rows), "segment": table["segment"].take(rows), "first": offset[first].astype(np.int32), "last": offset[last].astype(np.int32)})

    return dealt.groupBy("block").applyInArrow(match, "anchor long, segment long, first int, last int")


def _match_windows(pieces: DataFrame, width: int, keep_first: bool) -> DataFrame:
    """The same as ``_match_blocks``, by a count of each window on its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data in enumerate(batch["bytes"].to_pylist()):
                text = np.frombuffer(data, np.uint8)
                starts = np.arange(len(text) - width + 1)
                own = pa.array(np.full(len(starts), row))
                window = pa.array(token_hashes(text, starts, starts + width).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(batch[c].take(own) for c in names), window, pa.array(starts.astype(np.int32))], [*names, "window", "first"])

    names = ["anchor", "segment", "doc_id", "row", "at"]
    windows = stored(pieces.select(*names, "bytes").mapInArrow(split, "anchor long, segment long, doc_id long, row long, at int, window long, first int"), "windows")
    order = F.struct("doc_id", "row", "at")
    known = windows.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min(order).alias("earliest")).where("n > 1").checkpoint()
    found = windows.join(known, ["anchor", "window"])
    return (found.where(order > F.col("earliest")) if keep_first else found).select("anchor", "segment", "first", F.col("first").alias("last"))


def _bytes_of(docs: DataFrame, wanted: DataFrame, width: int, bits: int) -> DataFrame:
    """``wanted`` segments with their ``bytes``, each cut from the text that holds it first."""
    bitmap = share_bitmap(wanted.select(F.expr("segment ^ row").alias("key")), "key", bits)
    texts = share_bitmap(wanted, "row", bits)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(texts.value, batch["row"].to_numpy().view(np.uint64))))
            columns = [[], [], [], []]
            for row, text in zip(batch["row"].to_pylist(), utf8_rows(batch["text"])):
                _, segment, at, low, high = segments(text, width)
                data = text.tobytes()
                for i in np.flatnonzero(may_hold(bitmap.value, (segment ^ row).view(np.uint64))).tolist():
                    for column, value in zip(columns, (int(segment[i]), row, int(at[i]), data[low[i] : high[i] + width])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["segment", "row", "at", "bytes"])

    found = docs.select("row", "text").mapInArrow(fetch, "segment long, row long, at int, bytes binary")
    return wanted.join(found, ["segment", "row", "at"]).dropDuplicates(["anchor", "segment"])


def repeated_spans(docs: DataFrame, width: int = 200, keep_first: bool = True, block_bytes: int = 1 << 19, bitmap_bits: int = 1 << 26) -> DataFrame:
    """``row`` and ``spans`` (``start``, ``end``; they may overlap) of what ``remove_repeated_strings`` cuts; ``docs`` has ``doc_id``, ``row`` and ``text``."""
    rows = stored(_segment_rows(docs, width), "segments")
    shared = rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    rows = _held(rows, shared, bitmap_bits)
    kinds = rows.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "row", "at")).alias("earliest")).checkpoint()

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").checkpoint()
    wanted = kinds.join(several, "anchor")
    if not keep_first:
        wanted = wanted.withColumn("settled", F.col("copies") > 1)
    pieces = _bytes_of(docs, wanted.select("anchor", "segment", "earliest.*", "kinds").checkpoint(), width, bitmap_bits).checkpoint()
    most = block_bytes // width
    matched = _match_blocks(pieces.where(F.col("kinds") <= most), width, keep_first, block_bytes).unionByName(_match_windows(pieces.where(F.col("kinds") > most), width, keep_first))
    matched = matched.groupBy("anchor", "segment").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    found = kinds.join(matched, ["anchor", "segment"], "left").where("copies > 1 OR runs IS NOT NULL").checkpoint()
    spans = f"transform(runs, r -> struct(low + r.first AS start, low + r.last + {width} AS end))"
    whole = "copies > 1 AND struct(doc_id, row, at) > earliest" if keep_first else "copies > 1"
    spans = F.expr(f"if({whole}, array(struct(low AS start, high + {width} AS end)), {spans})")
    return rows.join(found, ["anchor", "segment"]).select("row", spans.alias("spans")).where("spans IS NOT NULL").groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeated_strings(docs: DataFrame, width: int = 200, keep_first: bool = True, block_bytes: int = 1 << 19, bitmap_bits: int = 1 << 26) -> DataFrame:
    """Cuts every byte that a string of ``width`` bytes covers which also begins elsewhere: in a text before it or further up in its own.

    Without ``keep_first`` all occurrences go, the first one too.  Texts come in the order of ``doc_id``, null ids first; rows that repeat
    an id and its text are the same place, so the first of them stay together.  ``docs`` needs ``doc_id`` and ``text``.
    Returns its rows and columns with ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut) and ``kept`` (the bytes
    left, which can end within a character) in place of columns of these names.  A null text is empty.
    Strings are judged on the input, not on what is left of it.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    own = [c for c in docs.columns if c not in added]
    row = F.xxhash64(F.col("doc_id"), F.col("text"))
    spans = repeated_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"), "text"), width, keep_first, block_bytes, bitmap_bits).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for spans, text in zip(batch["__spans"], utf8_rows(batch["text"])):
                edges = np.zeros(len(text) + 2, np.int64)
                if spans.is_valid:
                    np.add.at(edges, spans.values.field("start").to_numpy() + 1, 1)
                    np.add.at(edges, spans.values.field("end").to_numpy() + 1, -1)
                gone = np.cumsum(edges)[:-1] > 0  # led by one that is not
                found.append((len(text), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1])), text[~gone[1:]].tobytes()))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), *columns], [*own, *added])

    rows = docs.select(*(f"`{c}`" for c in own)).withColumn("__row", row)
    bitmap = share_bitmap(spans, "row", bitmap_bits)

    def part(touched: bool) -> DataFrame:
        """The texts that may have spans, or those that have none and need not be shuffled."""

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(bitmap.value, batch["__row"].to_numpy().view(np.uint64)) == touched))

        return rows.mapInArrow(keep, rows.schema)

    touched = part(True).join(spans.select(F.col("row").alias("__row"), F.col("spans").alias("__spans")), "__row", "left")
    joined = touched.unionByName(part(False), allowMissingColumns=True).drop("__row")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("__row").schema)
    return joined.mapInArrow(cut, f"{fields}n_bytes long, n_removed long, n_spans long, kept binary")
