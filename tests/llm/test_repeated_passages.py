"""Cutting repeated passages agrees with a plain search over all windows."""

from __future__ import annotations

import random
import re

from farcover.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, width):
    texts = [(doc_id, WORDS.findall(text or "")) for doc_id, text, *_ in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - width + 1) if doc_id is not None else ():
            run = tuple(words[i : i + width])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - width + 1) if doc_id is not None else ():
            if first[tuple(words[i : i + width])] < doc_id:
                gone.update(range(i, i + width))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def test_agrees_with_plain_search(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(n)] for n in (49, 50, 51, 90, 200)]
    rows = [(1, None, 5), (2, "", 6), (3, " \t\n", 7), (None, " ".join(passages[3]), 8), (3, " ".join(passages[4]), 9)]
    for doc_id in range(4, 60):
        words = []
        for _ in range(rng.randrange(4)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += rng.choice([passage, passage[cut:], passage[:cut]])
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words), doc_id))
    rows += [(7, rows[9][1], 1), (7, rows[9][1], 1), (100, "again " * 400, 0), (101, "again " * 130, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    for bits in (64, 1 << 20):  # a full bitmap changes nothing
        got = remove_repeated_passages(docs, bitmap_bits=bits).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=repr) == plain(rows, 50)
        assert all(sum(c.end - c.start for c in r.cut) == r.n_removed for r in got)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
