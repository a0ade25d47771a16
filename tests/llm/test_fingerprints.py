"""Fingerprints of equal texts are equal, and their likeness follows the Jaccard similarity of the texts."""

from __future__ import annotations

import random

from farcover.llm.fingerprints import add_fingerprint, likeness


def test_likeness_follows_jaccard_similarity(spark):
    rng = random.Random(9)
    rows = [(None, ""), ("", " \n"), ("one", "two"), ("a b c", "a  b\nc")]
    for length in (8, 40, 400, 3000):
        for keep in (0.0, 0.5, 0.9):
            words = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            cut = int(keep * length)
            rows.append((" ".join(words), " ".join(words[:cut] + [f"v{rng.randrange(10**6)}" for _ in range(length - cut)])))

    def runs(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    docs = spark.createDataFrame([(a, b, 0) for a, b in rows], "a string, b string, words int")
    found = add_fingerprint(add_fingerprint(docs, "a", "pa"), "b", "pb").select("*", likeness("pa", "pb").alias("near")).collect()
    assert len(found) == len(rows) and all(len(r.pa) == 256 for r in found)
    for r in found:
        true = len(runs(r.a) & runs(r.b)) / len(runs(r.a) | runs(r.b))
        assert abs(r.near - true) < 0.2 and (true < 1 or r.pa == r.pb)
