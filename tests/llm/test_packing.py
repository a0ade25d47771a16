"""Pieces hold exactly the tokenizer's ids, and sequences are filled first-fit, longest first."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from farcover.llm.packing import WordIds, first_fit, pack_documents


def test_first_fit_agrees_with_a_plain_search():
    rng = random.Random(4)
    for n in (0, 1, 2, 300):
        sizes = np.array([rng.randrange(1, 101) for _ in range(n)], np.int64)
        room, expected = [], {}
        for i in np.argsort(-sizes, kind="stable").tolist():
            at = next((j for j, left in enumerate(room) if left >= sizes[i]), len(room))
            room += [100] * (at == len(room))
            expected[i] = at, 100 - room[at]
            room[at] -= sizes[i]
        sequences, offsets = first_fit(sizes, 100)
        assert {i: (sequences[i], offsets[i]) for i in range(n)} == expected


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark):
    words = ["Don't", "don't,", "Straße.", "STRASSE", "İx,", "A.", "a", "12", "ΣΑΣ", "éa,", "\x1cb", " ", "<|endoftext|>", "x.,", "中文。", "'S", "I'm,"]
    rng = random.Random(6)
    rows = [(None, None, 1), (1, "", 1), (2, " \n", 1)] + [(i, rng.choice(" \n\t").join(rng.choice(words) for _ in range(rng.randrange(60))), i) for i in range(3, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long")
    found = pack_documents(docs, 64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((p for p in found if p.doc_id == doc_id), key=lambda p: p.start)
        assert [i for p in pieces for i in p.ids] == ids
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.doc_tokens == len(ids) for p in pieces)
    for sequence in {p.sequence_id for p in found}:
        at = 0
        for piece in sorted((p for p in found if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64


def test_a_full_table_keeps_the_ids_of_words_still_in_use():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        words = WordIds(file.read(), most=3)
    words.encode(["the cat sat there"])
    common = words["the"]
    assert words.encode(["the Dog."]) == [common + words["dog"] + words["."]]
    assert words["the"] is common and "cat" not in words


def test_words_that_differ_in_case_or_marks_alone_share_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        words = WordIds(file.read())
    texts = ["Word, word. WORD é", "J\u030c, T\u0308. I\u0307 ", "a.b,,c... 1,000.5 x'S, www.A.b", "<|ENDOFTEXT|> A.", "A. <|endoftext|>, B", "É, ΣΑΣ. İX, Straße.", "", ","]
    assert words.encode(texts) == [np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert "word" in words and "word," not in words
