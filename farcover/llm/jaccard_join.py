"""Near-duplicate documents: a join on the Jaccard similarity of word runs, by chosen paths.

Documents become sets of five-word runs; equal sets are one.  In each run of the join, all sets start in one
bucket.  A bucket is split by a token that each set draws from its own, the same way for all, so
that similar sets draw alike.  Small buckets are compared pair by pair.  Larger ones are split
again, down to a fixed depth.  A pair of similarity s stays together on a path of depth d with
probability s^d, and runs are repeated until the chance to meet at least once reaches the recall asked for.

What is still large at the end holds near copies by the hundred.  It is compared whole, but dealt out
to many tasks by pairs of blocks.  No task emits pairs: it reports for each set how many partners it has
and which one stands for those it is connected to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.llm._bitmap import may_hold, share_bitmap
from farcover.llm._words import mix, run_hashes, utf8_rows, word_hashes

DEPTH = 3
BLOCK = 512  # sets
_USUAL = 2048  # tokens of a set; longer ones take the room of several
_COLUMNS = 4096
_CANDIDATE_BITS = 1 << 26


def word_runs(text: np.ndarray, words: int = 5) -> np.ndarray:
    """The distinct hashes of a text's word runs; a text of fewer words is one run, one without words has none."""
    hashes = word_hashes(text)
    return np.unique(run_hashes(hashes, min(words, max(1, len(hashes)))))


def _set_hash(runs: np.ndarray) -> np.uint64:
    return mix(np.array([mix(runs).sum() + np.uint64(len(runs))]))[0]


def _sets(docs: DataFrame, runs: int, words: int) -> DataFrame:
    """``doc_id``, ``set`` (null without words), ``n``, its tokens, and ``draws``: the tokens drawn on each path."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = np.random.default_rng(runs).integers(1, 2**63, runs * DEPTH, dtype=np.uint64)
        for batch in batches:
            sets, sizes, draws = [], [], []
            for text in utf8_rows(batch["text"]):
                tokens = word_runs(text, words)
                sets.append(int(_set_hash(tokens).view(np.int64)) if len(tokens) else None)
                sizes.append(len(tokens))
                draws.append(np.array([mix(tokens ^ seed).min() for seed in seeds]).view(np.int64).astype(np.int32) if len(tokens) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.int64()), pa.array(sizes, pa.int64()), pa.array(draws, pa.list_(pa.int32()))], ["doc_id", "set", "n", "draws"])

    return docs.mapInArrow(draw, "doc_id long, set long, n long, draws array<int>")


def _buckets(sets: DataFrame, runs: int, block: int) -> DataFrame:
    """The final bucket of each set in each run, where it has company: ``set``, ``first``, ``run``, ``path`` and the bucket's ``size``.

    The size counts sets, or for long sets their tokens in units of ``_USUAL``, so that it bounds the memory that comparing takes.
    """
    turns = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.struct(r.alias("run"), F.slice("draws", r * DEPTH + 1, DEPTH).alias("draws")))
    open_sets = sets.select("set", "first", "n", F.explode(turns).alias("turn")).select("set", "first", "n", "turn.*", F.xxhash64("turn.run").alias("path"))
    done = None
    for depth in range(DEPTH):
        open_sets = open_sets.withColumn("path", F.xxhash64("path", F.get("draws", F.lit(depth))))
        sizes = open_sets.groupBy("path").agg(F.count("*").alias("sets"), F.sum("n").alias("tokens")).where("sets > 1")
        # A set is dealt to no more tasks than the bucket has sets.
        sizes = sizes.select("path", F.expr(f"greatest(sets, least(tokens div {_USUAL}, sets * {block}))").alias("size"))
        split = open_sets.join(sizes, "path").checkpoint()
        small = split.where(F.col("size") <= (block if depth < DEPTH - 1 else 2**62)).drop("draws", "n")
        done = small if done is None else done.unionByName(small)
        open_sets = split.where(F.col("size") > block).drop("size")
        if depth == DEPTH - 1 or open_sets.isEmpty():
            return done


def _linked(tokens: pa.ListArray, threshold: float) -> np.ndarray:
    """Which sets are similar, as a square of booleans."""
    sizes = tokens.value_lengths().to_numpy()
    values, where, times = np.unique(tokens.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[where] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[shared]
    columns = (np.cumsum(times > 1) - 1)[where[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS):
        a, b = np.searchsorted(columns, [start, start + _COLUMNS])
        held = np.zeros((len(sizes), _COLUMNS), np.float32)
        held[rows[a:b], columns[a:b] - start] = 1
        common += held @ held.T
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Partners of each set in one bucket or pair of blocks, and the least set that it is connected to."""
    table = table.combine_chunks().sort_by("set")
    sets, run = table["set"].to_numpy(), table["run"][0].as_py()
    linked = _linked(table["tokens"].combine_chunks(), threshold)
    part = table["part"].to_numpy()
    if table["low"][0] != table["high"][0]:  # pairs within a block belong to that block's own task
        linked &= part[:, None] != part[None, :]
    paths = table["paths"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
    fresh = linked.copy()
    for earlier in range(run):  # a pair counts in the first run that brings it together
        own = paths[:, earlier]
        fresh &= (own[:, None] != own[None, :]) | (own == 0)[:, None]
    leader = np.arange(len(sets))
    while True:
        near = np.where(linked, leader[None, :], len(sets)).min(axis=1)
        new = np.minimum(leader, near)
        new = new[new]
        if (new == leader).all():
            break
        leader = new
    some = linked.any(axis=1)
    return pa.table({"set": sets[some], "other": sets[leader[some]], "links": fresh.sum(axis=1)[some].astype(np.int64)})


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges ``a``, ``b``; nodes without edges are left out.

    Every round points the neighbours of each node at the least of them, first the larger ones, then the
    others, until nothing changes.  Rounds grow with the logarithm of a component's size.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = smaller.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        seen = state


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995, words: int = 5, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents are linked if their sets of word runs have a Jaccard similarity of ``threshold`` or more.  A class holds
    all documents that links connect, and is named after its smallest id.  ``n_links`` counts the other
    texts a document is linked to; copies count as one text.  Texts that are null or hold no word have no links and are each a class of
    their own.  ``docs`` needs ``doc_id`` and ``text``.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = _sets(docs, runs, words).checkpoint()
    sets = members.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first("draws").alias("draws"))
    buckets = _buckets(sets.where("first IS NOT NULL"), runs, block)

    places = buckets.groupBy("set", "first").agg(F.collect_list(F.struct("run", "path", "size")).alias("places")).checkpoint()
    wanted = share_bitmap(places.select(F.expr("set ^ first").alias("key")), "key", _CANDIDATE_BITS)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_rows(batch["text"])):
                tokens = word_runs(text, words)
                own = _set_hash(tokens)
                if len(tokens) and may_hold(wanted.value, np.array([own ^ np.int64(doc_id).view(np.uint64)]))[0]:
                    rows.append((doc_id, int(own.view(np.int64)), tokens.view(np.int64).astype(np.int32)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32())))], ["first", "set", "tokens"])

    tokens = docs.where("doc_id IS NOT NULL").mapInArrow(fetch, "first long, set long, tokens array<int>").dropDuplicates(["first", "set"])
    paths = F.expr(f"transform(sequence(0, {runs - 1}), r -> coalesce(get(filter(places, p -> p.run = r), 0).path, 0L))")
    parts = F.ceil(F.col("place.size") / block).cast("int")
    met = (
        places.join(tokens, ["set", "first"]).select("set", "tokens", paths.alias("paths"), F.explode("places").alias("place"))
        .select("set", "tokens", "paths", "place.run", "place.path", parts.alias("parts")).withColumn("part", F.expr("CAST(pmod(xxhash64(set), parts) AS INT)"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other")
    )
    linked = met.groupBy("path", "low", "high").applyInArrow(lambda table: _compare(table, threshold), "set long, other long, links long").checkpoint()

    roots = connected(linked.select(F.col("set").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "set")
    named = roots.join(places.select("set", "first"), "set").groupBy("root").agg(F.min("first").alias("class_id"))
    links = linked.groupBy("set").agg(F.sum("links").alias("n_links"))
    classes = sets.select("set", "first").join(roots.join(named, "root").join(links, "set").select("set", "class_id", "n_links"), "set", "left")
    return members.select("doc_id", "set").join(classes, "set", "left").select(
        "doc_id", F.coalesce("class_id", "first", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
