"""Encoders, archives, language profiles and vector search against plain versions of themselves."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farcover.llm import arc_archives, language_profiles, piece_encoding, vector_search


def test_pieces_are_the_librarys_and_spans_cover_the_text(spark):
    texts = [None, "", " ", "  a  b ", "Größe▁x\n\tdé😀 中文", "x" * 50, "a ́b"]
    encoded = piece_encoding.encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in piece_encoding.decode_pieces(encoded).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == (library.decode(row.ids) if row.ids else "")
        assert not row.ids or (row.starts[0], row.ends[-1]) == (0, len(text.encode())) and row.starts[1:] == row.ends[:-1]


def test_archives_of_both_versions_become_responses_and_revisits(spark, tmp_path):
    # Made up for the test: the second payload repeats the first and holds what looks like a record.
    payload = "x" * 100 + "\r\n\r\nWARC/1.0\r\nhttp://a 1 2 3 4\n"
    rows = []
    for number, (version, body) in enumerate([("1", payload), ("2", payload), ("1", "short"), ("2", "short"), ("1", "")]):
        block = f"{version} 0 test\nfields\n"
        content = f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\n\r\n{body}"
        middle = "" if version == "1" else "200 - - 0 f.arc "
        rows.append((f"filedesc://f 0.0.0.0 20260101000000 text/plain {len(block)}\n{block}\nhttp://h/a b 0.0.0.0 20260102030405 text/html {middle}{len(content)}\n{content}",))
    spark.createDataFrame(rows, "value string").coalesce(1).write.text(str(tmp_path / "arc"), compression="gzip")
    records = arc_archives.read_arc(spark, str(tmp_path / "arc"))
    arc_archives.write_warc(arc_archives.to_warc(records, F.regexp_extract("headers", "X-Number: ([0-9]+)", 1)), str(tmp_path / "warc"))
    found = sorted(arc_archives.read_warc(spark, str(tmp_path / "warc")).collect(), key=lambda r: r.number)
    assert [(r.record_type, r.refers_to, r.payload_bytes) for r in found] == [
        ("response", None, len(payload)), ("revisit", 0, len(payload)), ("response", None, 5), ("response", None, 5), ("response", None, 0)]
    assert bytes(found[0].payload).decode() == payload and found[0].url == "http://h/a b" and found[0].date == "2026-01-02T03:04:05Z"


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and that with from this have".split(), "de": "der die und nicht auch über sich eine".split()}
    rng = random.Random(8)
    rows = [(i, lang, " ".join(rng.choices(words[lang], k=30))) for i in range(40) for lang in words]
    rows += [(100, None, None), (101, "en", "12 3.4"), (102, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = language_profiles.identify_languages(docs, language_profiles.train_profiles(docs.where("doc_id < 20"))).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 100 else "und") and 0 <= r.score <= 1 for r in found)


def test_search_agrees_with_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 20)), 1)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [None]), (402, [float("nan")]), (None, [1.0])]
    table = vector_search.quantised(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v")
    found = {(r.query_id, r.rank, r.id, r.score) for r in vector_search.nearest_by_inner_product(table, F.col("id") % 25 == 0).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 300, 25):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected
