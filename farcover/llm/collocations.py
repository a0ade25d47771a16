"""Phrases whose words belong together, mined by joining sorted relations of word occurrences.

1. The occurrences of all words are stored in text order, a gap between any two pieces of a text.
2. Words are counted.  Occurrences of frequent words that follow each other within a piece are joined to pairs and counted.
3. Only occurrences whose pairs are frequent are joined to phrases of three words, and so on: a phrase
   cannot be more frequent than its parts.

The relation is sorted, so an occurrence's neighbour is the next entry and the join is a merge within
each text.  Before a phrase grows, its occurrences are semi-joined to the frequent groups through a
bitmap of fixed size.  It can let rare ones through, never hold a frequent one back; the
counts that follow are exact.

Words carry a hash of their language, so that all counts are kept by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farcover.llm._bitmap import may_hold, share_bitmap
from farcover.llm._files import stored
from farcover.llm._words import mix, token_bounds, token_hashes, utf8_rows

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_INSIDE = ~(_BREAKS | np.isin(np.arange(256), [*b" \t"]))
_TOKENS = 1 << 21  # word occurrences counted at once


def _words(text: np.ndarray, language: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A lower-cased text, its words' bounds and their hashes in the language."""
    text = _LOWER[text]
    starts, ends = token_bounds(text, _INSIDE)
    name = np.frombuffer(language.encode(), np.uint8)
    own = token_hashes(name, np.array([0]), np.array([len(name)]))
    return text, starts, ends, mix(token_hashes(text, starts, ends) * np.uint64(3) + own) | np.uint64(1)  # 0 is the gap between pieces


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row per text, in text order: ``lang`` and ``words``, hashes with a zero between pieces."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            relation = []
            for language, text in zip(batch["lang"].to_pylist(), utf8_rows(batch["text"])):
                text, starts, _, words = _words(text, language)
                pieces = np.cumsum(_BREAKS[text])[starts]
                relation.append(np.insert(words, np.flatnonzero(np.diff(pieces)) + 1, 0).view(np.int64))
            if relation:
                ends = pa.array(np.cumsum([0, *map(len, relation)]), pa.int32())
                yield pa.RecordBatch.from_arrays([batch["lang"], pa.ListArray.from_arrays(ends, pa.array(np.concatenate(relation)))], ["lang", "words"])

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(occurrences, "lang string, words array<long>")


def _phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each phrase, of which ``words`` holds the first words, the second ones and so on."""
    return reduce(lambda a, b: mix(a * np.uint64(3) + b), (w.view(np.uint64) for w in words))


def _columns(size: int) -> list[str]:
    return [f"w{i}" for i in range(1, size + 1)]


def count_phrases(occurrences: DataFrame, size: int, frequent: list, least: int) -> DataFrame:
    """Phrases of ``size`` words with at least ``least`` occurrences: ``w1``, ``w2``, ... and ``n``.

    ``frequent`` holds a bitmap of the frequent phrases of each smaller size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lists = whole["words"]
            step = max(1, _TOKENS * whole.num_rows // max(1, len(lists.flatten())))
            for at in range(0, whole.num_rows, step):
                part = lists.slice(at, step)
                texts = part.value_lengths().to_numpy()
                words = np.insert(part.flatten().to_numpy(), np.cumsum(texts), 0)
                start = np.flatnonzero(words)
                for known, bitmap in enumerate(frequent, 1):  # both parts of a phrase of one more word have to be frequent
                    held = np.zeros(len(words) + 1, bool)
                    held[start] = may_hold(bitmap.value, _phrase_hashes([words[start + i] for i in range(known)]))
                    start = start[held[start] & held[start + 1]]
                phrases = [words[start + i] for i in range(size)]
                order = np.argsort(_phrase_hashes(phrases), kind="stable")
                phrases = [column[order] for column in phrases]
                new = np.ones(len(order), bool)
                new[1:] = np.any([column[1:] != column[:-1] for column in phrases], axis=0)
                first = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays([*(pa.array(c[first]) for c in phrases), pa.array(np.diff(first, append=len(order)))], [*names, "n"])

    names = _columns(size)
    counted = occurrences.select("words").mapInArrow(count, ", ".join(f"{c} long" for c in [*names, "n"]))
    return counted.groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bitmap(phrases: DataFrame, size: int, bits: int):
    """A bitmap of the phrases' hashes."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hashes([c.to_numpy() for c in batch.columns]).view(np.int64))], ["hash"])

    return share_bitmap(phrases.select(*_columns(size)).mapInArrow(hashes, "hash long"), "hash", bits)


def _spelled(docs: DataFrame, wanted: DataFrame, bits: int) -> DataFrame:
    """``word`` and its ``spelling`` for the hashes in ``wanted``."""
    bitmap = share_bitmap(wanted, "word", bits)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {}
            for language, text in zip(batch["lang"].to_pylist(), utf8_rows(batch["text"])):
                text, starts, ends, words = _words(text, language)
                at = np.flatnonzero(may_hold(bitmap.value, words))
                for i, word in zip(at.tolist(), words[at].view(np.int64).tolist()):
                    if word not in seen:
                        seen.add(word)
                        found[word] = text[starts[i] : ends[i]].tobytes().decode()
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["word", "spelling"])

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(spell, "word long, spelling string").join(wanted, "word", "left_semi").distinct()


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, held_by_longer: int = 50, bitmap_bits: int = 1 << 26) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang`` (null: "und").  A-Z are lower-cased.  Pieces end at ``. , ; : ! ?`` and line ends; their words are
    parted by blanks and tabs.  Phrases have 2 to ``longest`` words and occur ``a`` times, ``least`` or more, overlaps included.
    The score is a million times a * a / (l * r), rounded down, for the cut into two parts (which occur ``l`` and ``r`` times) where it
    is lowest, at equal scores the first.  ``n`` counts the words of the language.  A phrase goes if a longer one that
    contains it has at least ``held_by_longer`` percent of its occurrences.  Null and empty texts hold no words.
    """
    docs = docs.select("text", "lang")
    occurrences = stored(word_occurrences(docs), "word-occurrences")
    words = _count_words(occurrences).checkpoint()
    tables = [words.where(F.col("n") >= least).select("w1", "n")]
    frequent = []
    for size in range(2, longest + 1):
        frequent.append(_bitmap(tables[-1], size - 1, bitmap_bits))
        tables.append(count_phrases(occurrences, size, frequent, least).checkpoint())

    empty = F.lit(None).cast("long")
    found = None
    for size in range(2, longest + 1):
        scored = _scored(tables, size)
        for longer in range(size + 1, longest + 1):
            for at in range(longer - size + 1):
                inner = tables[longer - 1].select(*(F.col(f"w{at + i}").alias(f"w{i}") for i in range(1, size + 1)), "n")
                inner = inner.groupBy(*_columns(size)).agg(F.max("n").alias("longer"))
                scored = scored.join(inner, _columns(size), "left").where(f"longer IS NULL OR 100 * longer < {held_by_longer} * a").drop("longer")
        scored = scored.select(*(F.col(c) if i < size else empty.alias(c) for i, c in enumerate(_columns(longest))), "a", "cut.*")
        found = scored if found is None else found.union(scored)

    languages = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = [F.desc("score"), F.desc("a")]
    found = found.join(words.select("w1", "lang"), "w1")
    for part in ([F.pmod(F.xxhash64(*_columns(longest)), F.lit(64))], []):  # parts of a language first, so that no task ranks all its phrases
        found = found.withColumn("rank", F.rank().over(Window.partitionBy("lang", *part).orderBy(*order))).where(F.col("rank") <= best)
    found = found.checkpoint()
    spellings = _spelled(docs, found.select(F.explode(F.array(*_columns(longest))).alias("word")).where("word IS NOT NULL").distinct(), bitmap_bits).checkpoint()
    for column in _columns(longest):
        found = found.join(spellings.select(F.col("word").alias(column), F.col("spelling").alias(f"s{column}")), column, "left")
    found = found.withColumn("phrase", F.concat_ws(" ", *(f"s{c}" for c in _columns(longest))))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= best)
    return found.join(languages, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _count_words(occurrences: DataFrame) -> DataFrame:
    """``lang``, ``w1`` and ``n`` for each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first, n = np.unique(batch["words"].flatten().to_numpy(), return_index=True, return_counts=True)
            rows = np.searchsorted(np.cumsum(batch["words"].value_lengths().to_numpy()), first, side="right")
            real = words != 0
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(rows[real])), pa.array(words[real]), pa.array(n[real])], ["lang", "w1", "n"])

    return occurrences.mapInArrow(count, "lang string, w1 long, n long").groupBy("lang", "w1").agg(F.sum("n").alias("n"))


def _scored(tables: list[DataFrame], size: int) -> DataFrame:
    """The phrases of ``size`` words with their occurrences ``a`` and the lowest-scoring ``cut``: ``l``, ``r`` and ``score``."""
    phrases = tables[size - 1].withColumnRenamed("n", "a")
    cuts: list[Column] = []
    for k in range(1, size):
        left = tables[k - 1].withColumnRenamed("n", f"l{k}")
        right = tables[size - k - 1].select(*(F.col(f"w{i}").alias(f"w{k + i}") for i in range(1, size - k + 1)), F.col("n").alias(f"r{k}"))
        phrases = phrases.join(left, _columns(k)).join(right, [f"w{k + i}" for i in range(1, size - k + 1)])
        a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", f"l{k}", f"r{k}"))
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), l * r)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
    cut = F.array_min(F.array(*cuts))
    return phrases.select(*_columns(size), "a", F.struct(cut["l"].alias("l"), cut["r"].alias("r"), cut["score"].alias("score")).alias("cut"))
