"""The join's classes and link counts agree with comparing all pairs of texts."""

from __future__ import annotations

import random
import re

import pytest

from farcover.llm.jaccard_join import near_duplicates


def plain(rows, threshold):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[doc_id] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else None
    texts = [s for s in set(sets.values()) if s]
    links = {s: [t for t in texts if t != s and len(s & t) >= threshold * len(s | t)] for s in texts}
    out = {}
    for doc_id, own in sets.items():
        reached, queue = {own}, [own]
        while own and queue:
            for t in links[queue.pop()]:
                if t not in reached:
                    reached.add(t)
                    queue.append(t)
        same = [d for d, s in sets.items() if s in reached] if own else [doc_id]
        out[doc_id] = (min(same), len(links[own]) if own else 0)
    return out


@pytest.mark.parametrize("block", [512, 4])  # small blocks split buckets and deal large ones out in pairs
def test_agrees_with_all_pairs(spark, block):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "one"), (5, "one two")]
    shared = [f"s{i}" for i in range(60)]
    for group in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(120)] + (shared if group % 2 else [])
        for _ in range(rng.choice([1, 2, 3, 25])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 9])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame([(i, t, 0, "c") for i, t in rows], "doc_id long, text string, size int, path string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs, recall=0.99999, block=block).collect()}
    assert got == plain(rows, 0.8)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_texts_are_dealt_to_several_tasks_and_stay_linked(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(20_000)]
    rows = [(i, " ".join([*words[: 1000 * i], f"other{i}", *words[1000 * i :]])) for i in range(1, 7)] + [(9, "short and alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), block=2).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (1, 5) for i in range(1, 7)} | {9: (9, 0)}
