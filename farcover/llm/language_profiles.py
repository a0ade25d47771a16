"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text or a language, most frequent first.  A
document is as far from a language as its n-grams are out of place there: the sum of the
differences in rank, with the profile's length for an n-gram that the language's profile lacks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_BLOCK = 1 << 20  # characters counted at once, to bound the memory that a very long text takes
_BLANK = 1  # stands for whatever lies around a word
_letters: np.ndarray | None = None


def _code_points(text: str) -> np.ndarray:
    """The lower-cased text's letters, with blanks in place of all else and around it."""
    global _letters
    if _letters is None:
        _letters = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(_letters[points], points, _BLANK).astype(np.uint64)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    values, where = np.unique(np.concatenate([v for v, _ in parts]), return_inverse=True)
    return values, np.bincount(where, np.concatenate([c for _, c in parts])).astype(np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1-, 2- and 3-grams of a text's words, each word with a blank on either side."""
    points, parts, shift = _code_points(text), [], np.uint64(21)
    for at in range(0, len(points), _BLOCK):
        one = points[at : at + _BLOCK + 2]
        two = one[:-1] << shift | one[1:]
        three = two[:-1] << shift | one[2:]
        letter = one != _BLANK
        singles = letter[:_BLOCK]
        pairs = (letter[:-1] | letter[1:])[:_BLOCK]
        triples = letter[1:-1][:_BLOCK]
        parts.append(np.unique(np.concatenate((one[:_BLOCK][singles], two[:_BLOCK][pairs], three[:_BLOCK][triples])), return_counts=True))
    return _merge(parts)


def _top(values: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return values[np.lexsort((values, -counts))[:size]]


def train_profiles(docs: DataFrame, size: int = 300) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang``, counted over all texts that have one.

    The result holds ``size`` numbers for each language, whatever the corpus holds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                values, counts = _merge(parts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])
            held.clear()

        waiting = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held.setdefault(lang, []).append(count_ngrams(text.as_py()))
                waiting += len(held[lang][-1][0])
                if waiting > 2_000_000:
                    held = {k: [_merge(v)] for k, v in held.items()}
                    waiting = sum(len(v[0][0]) for v in held.values())
                    if waiting > 1_000_000:
                        yield from rows()
                        waiting = 0
        yield from rows()

    grams = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), "text")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in grams.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class ProfileDistance:
    """Measures documents against the profiles of all languages."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.size, self.languages = size, []
        for lang, grams in sorted(profiles.items()):
            order = np.argsort(np.array(grams, np.uint64))
            self.languages.append((lang, np.array(grams, np.uint64)[order], order))

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is: 1 for the same order, 0 for no shared n-gram."""
        own = _top(*count_ngrams(text), self.size)
        best = (UNDETERMINED, 0.0)
        if not len(own) or not self.languages:
            return best
        places, distances = np.arange(len(own)), []
        for lang, grams, order in self.languages:
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            out = np.where(grams[at] == own, np.abs(order[at] - places), self.size)
            distances.append((int(np.minimum(out, self.size).sum()), lang))
        distance, lang = min(distances)
        return lang, 1 - distance / (self.size * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = 300) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to every document, judged by its whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    distance = ProfileDistance(profiles, size)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts):
        import pandas as pd

        return pd.DataFrame([distance.nearest(t or "") for t in texts], columns=["lang_pred", "score"])

    return docs.withColumn("_nearest", nearest("text")).select(*(docs[c] for c in docs.columns), "_nearest.*")
