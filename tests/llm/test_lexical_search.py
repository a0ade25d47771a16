"""Ranked search agrees with a plain scorer, and shared sums add up to each item's own."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from farcover.llm.lexical_search import rank_documents, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(items, docs, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text, *_ in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in asked.items():
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def test_agrees_with_plain_scorer(spark):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Zé", "b", "ß7", "the") for b in range(15)]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.randrange(1, 61)]) + rng.choice([" ", "-", ". ", "\x00"]) for _ in range(n))
    shared = text(12)
    items = [(i, shared[: rng.randrange(len(shared))] + text(rng.randrange(9)), i) for i in range(40)]
    items += [(3, "b1 b2", 0), (None, "b3", 0), (77, None, 0), (78, "", 0), (79, "nowhere", 0), (80, items[5][1], 0)]
    docs = [(i, text(rng.randrange(60)), 0.5) for i in range(150)]
    docs += [(i + 500, docs[7][1], 1.0) for i in range(15)] + [(7, docs[7][1], 1.0), (None, docs[7][1], 0.0), (900, None, 0.0), (901, " . ", 0.0), (902, "b1 " * 30_000, 0.0)]
    items_table = spark.createDataFrame(items, "item_id long, text string, term long")
    docs_table = spark.createDataFrame(docs, "doc_id long, text string, score double")
    for block_terms in (50_000, 60):  # one block of items, and several
        got = rank_documents(items_table, docs_table, block_terms=block_terms).collect()
        assert sorted((tuple(r) for r in got), key=repr) == plain(items, docs, 10)


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert rank_documents(items.limit(0), docs).collect() == []
    assert rank_documents(items, docs.limit(0)).collect() == []


def test_items_keep_their_sums():
    rng = random.Random(1)
    items = [rng.sample(range(30), rng.randrange(1, 20)) for _ in range(25)] + [[1, 2, 3]] * 4
    levels, parts = share_sums(items, 30)
    values = [1 << i for i in range(30)]
    for left, right in levels:
        values += [values[a] + values[b] for a, b in zip(left, right)]
    assert [sum(values[node] for node in nodes) for nodes in parts] == [sum(1 << t for t in item) for item in items]
    assert sum(map(len, parts)) + len(values) - 30 < sum(map(len, items))
    assert len(parts[-1]) == 1
