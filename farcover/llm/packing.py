"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence.  The pieces are dealt into random
groups, and each group is packed by itself: longest piece first, into the first
sequence that still has room.  A tournament tree over the room left in each
sequence finds it in a logarithm of their number.
"""

from __future__ import annotations

import functools
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.llm._files import shared_file

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_MARKS = ".,;:!?$%#*"  # may follow a word of letters without changing its ids
_IS_MARK = np.isin(np.arange(256), list(_MARKS.encode()))
_IS_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz"))
_JOINED = 256  # words encoded as one text
_CHARACTERS = 1 << 21  # of several texts encoded together


class WordIds(dict):
    """Token ids (little-endian, 32 bits) of white-space separated words.

    The tokenizer drops white space before it merges anything, so a text's ids are
    those of its words in turn.  Each distinct word is encoded once and kept for later texts, up to ``most`` words;
    rare words fill the table again and again, so a larger one would save little and cost each worker memory.
    A full table keeps the words that the texts at hand use, common ones above all.
    Where the tokenizer ignores case and splits letters from punctuation, "Word," shares the ids of "word".
    """

    def __init__(self, model: bytes, most: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(model.decode()), most
        self.splits = len(self.tokenizer.pre_tokenizer.pre_tokenize_str("a,")) == 2
        self.lowers = self.tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]  # found before anything else
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.tokenizer.get_vocab_size())]) if suffix else None

    def _simpler(self, text: str) -> str:
        """The text with A-Z in small letters and a space before each mark that follows a letter: fewer words differ, and the ids are the same.

        Texts with combining accents stay as they are, since some accents join small letters only.
        """
        if not (self.splits and self.lowers):
            return text
        lower = text.encode().lower()
        if b"\xcc" in lower or any(token in lower for token in self.special):
            return text
        data = np.frombuffer(lower, np.uint8)
        return np.insert(data, np.flatnonzero(_IS_MARK[data[1:]] & _IS_LETTER[data[:-1]]) + 1, 32).tobytes().decode()

    def _parts(self, word: str) -> tuple[str, str]:
        """The word's letters and the marks behind them, where they can be encoded apart; else the word and nothing."""
        core = word.rstrip(_MARKS) if self.splits else word
        if not core.isalpha():
            return word, ""
        return core.lower() if self.lowers and core.isascii() else core, word[len(core) :]

    def _encode_apart(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def _encode_joined(self, words: list[str]) -> None:
        """Encodes words of letters many at a time and cuts the ids where a word closes."""
        groups = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            if len(ends) == len(group):  # each word closes at least once, so here each closes just once
                data = ids.tobytes()
                self.update(zip(group, (data[a:b] for a, b in zip([0, *ends], ends))))
            else:
                self._encode_apart(group)

    def add(self, words: set[str]) -> None:
        if len(self) > self.most:
            kept = {word: self[word] for word in words.intersection(self)}
            self.clear()
            self.update(kept)
        self[""] = b""
        missing = words.difference(self)
        new = {word: self._parts(word) for word in missing if not (word.islower() and word.isalpha() and word.isascii())}
        missing.difference_update(new)
        missing.update({part for parts in new.values() for part in parts}.difference(self))
        letters = [part for part in missing if self.closes is not None and part.isalpha()]
        self._encode_joined(letters)
        self._encode_apart(list(missing.difference(letters)))
        self.update((word, self[core] + self[tail]) for word, (core, tail) in new.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._simpler(text).replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for text in texts]
        self.add(set().union(*split))
        return [b"".join(map(self.__getitem__, words)) for words in split]


def _some_at_once(batch: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of a batch, a bounded number of characters at a time (or one longer text)."""
    ids, texts, characters = [], [], 0
    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        characters += len(texts[-1])
        if characters >= _CHARACTERS:
            yield ids, texts
            ids, texts, characters = [], [], 0
    yield ids, texts


@functools.lru_cache(maxsize=1)
def _word_ids(model: bytes) -> WordIds:
    return WordIds(model)


def cut_documents(docs: DataFrame, length: int = 4096, tokenizer: str | None = None, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Encodes each text, adds ``end_id`` and cuts the ids every ``length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and ``doc_tokens`` for each piece, and with
    ``keep_ids`` the ``ids``.  A null or empty text is the end id alone.  ``tokenizer``
    is the path of a word-level vocabulary that drops white space.
    """
    model = shared_file(docs.sparkSession, tokenizer, "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(model.value)
        for batch in batches:
            rows, pieces = [], []
            for doc_id, ids in ((i, ids + end) for some, texts in _some_at_once(batch) for i, ids in zip(some, words.encode(texts))):
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    if keep_ids:
                        pieces.append(np.frombuffer(piece, "<u4").astype(np.int32))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(pieces, pa.list_(pa.int32()))] * keep_ids, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES + ", ids array<int>" * keep_ids)


def first_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Packs sizes (each at most ``length``) longest first; returns each one's sequence and offset there."""
    leaves = 1 << max(1, int(len(sizes)) - 1).bit_length()
    room = [length] * (2 * leaves)  # room[i] is the most that any sequence below node i has left
    sequences, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[i]), 1
        while node < leaves:
            node = 2 * node + (room[2 * node] < size)
        sequences[i], offsets[i] = node - leaves, length - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequences, offsets


def pack_pieces(pieces: DataFrame, length: int = 4096, group_pieces: int = 8192) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Groups are dealt by a hash of the piece and hold about ``group_pieces`` each, however many pieces there are.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", "doc_tokens"), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequences, offsets = first_fit(table["length"].to_numpy(), length)
        ids = (table["sequence_id"].to_numpy() << 32) + sequences
        return table.drop_columns("sequence_id").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("sequence_id").applyInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, length: int = 4096, tokenizer: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenises, cuts and packs documents; see ``cut_documents`` and ``pack_pieces``.

    The pieces are checkpointed in between, so losing an executor while packing encodes nothing again.
    """
    return pack_pieces(cut_documents(docs, length, tokenizer, keep_ids=keep_ids).checkpoint(), length)
