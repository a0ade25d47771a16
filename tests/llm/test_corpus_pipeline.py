"""The stages hand on documents of the same columns, and each one's decisions take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_apply_in_turn(spark, tmp_path):
    passage = " ".join(f"word{i % 7}x{i}y" for i in range(80))
    text = lambda n, m: " ".join(f"th{'abcdefghij'[i % 10]}nk{'klmnopqrst'[(i * n) % 10]}{'uvwxyz'[i * n % 6]}" for i in range(m))
    rows = [(1, passage + " " + text(3, 200), "en"), (2, text(7, 250) + " " + passage, "en"), (3, "12 34", None), (4, None, "en")]
    rows += [(5, rows[0][1], "en"), (6, "write to made.up@mail.example.com soon", "en"), (7, "", "en")]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 2, 6}
    cut = {r.doc_id: r for r in corpus_pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert cut[2].text == text(7, 250) and cut[2].n_chars == len(cut[2].text) and 5 not in cut and cut[1].text == rows[0][1]


def test_documents_without_any_label_stay_if_they_have_a_letter(spark):
    docs = spark.createDataFrame([(1, "some clean words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 4}


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_null(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("c")), (None, text("d")), (None, text("d")), (None, text("e")), (None, text("a"))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 1), ("b", 2), ("c", 3), ("d", None), ("e", None)]
