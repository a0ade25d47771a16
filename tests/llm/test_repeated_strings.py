"""Cutting repeated strings agrees with a plain search over all windows of bytes."""

from __future__ import annotations

import random

import pytest

from farcover.llm.repeated_strings import remove_repeated_strings


def plain(rows, width, keep_first):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    places = {}
    for doc_id, text in texts:
        for i in range(len(text) - width + 1):
            places.setdefault(text[i : i + width], []).append((doc_id is not None, doc_id or 0, hash(text), i))
    out = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - width + 1):
            found = places[text[i : i + width]]
            if min(found) < (doc_id is not None, doc_id or 0, hash(text), i) if keep_first else len(found) > 1:
                gone[i : i + width] = b"\1" * width
        stretches = sum(1 for a, b in zip(b"\0" + gone, gone) if b > a)
        out.append((doc_id, len(text), sum(gone), stretches, bytes(c for c, g in zip(text, gone) if not g)))
    return sorted(out, key=repr)


def sample_rows():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdé \n𝕏") for _ in range(n))
    passages = [text(n) for n in (40, 130, 150, 190, 210, 400, 900)]
    rows = [(1, None, 5), (2, "", 6), (None, passages[5] + text(30), 7), (3, "x" * 199, 7), (4, "ab" * 400, 0), (5, "y" * 260, 0)]
    for doc_id in range(6, 90):
        parts = [text(rng.randrange(250))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts += [rng.choice([passage, passage[cut:], passage[:cut]]), text(rng.randrange(80))]
        rows.append((doc_id, "".join(parts), doc_id))
    return rows + [(500, rows[20][1], 1), (501, rows[20][1], 1), (502, text(20_000) + passages[6] * 3, 2)], rows[30]


@pytest.mark.parametrize(("keep_first", "block_bytes", "bits"), [(False, 1 << 19, 1 << 20), (True, 1 << 19, 64), (False, 800, 64), (True, 1600, 1 << 20)])
def test_agrees_with_plain_search(spark, keep_first, block_bytes, bits):
    """Small blocks send common anchors to the count of single windows; a full bitmap changes nothing."""
    rows, again = sample_rows()
    rows += [] if keep_first else [again, again]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = remove_repeated_strings(docs, 200, keep_first, block_bytes, bits).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=repr) == plain(rows, 200, keep_first)


def test_rows_that_repeat_stay_alike(spark):
    docs = spark.createDataFrame([(1, "abc" * 100)] * 2 + [(2, "abc" * 100)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_strings(docs).collect()) == [(1, 297), (1, 297), (2, 300)]


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
