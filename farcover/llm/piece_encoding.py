"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

A text is normalised by the longest entry of the model's character map that
starts at each position.  Each normalised byte remembers the source byte it
came from.  The model then cuts the normalised text into pieces, and the pieces' ends,
looked up in that alignment, give their byte spans in the source.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farcover.llm._files import shared_file

SPACE = "▁"  # stands for a space in pieces
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """The compiled character map of a model: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at byte ``at``."""
        node, found = self._child(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child(unit)
            if unit & 0x100:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        return found and (found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])])

    @staticmethod
    def _child(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class PieceEncoder:
    """Encodes texts to ids and source byte spans, exactly as the model's own normaliser and merges do."""

    def __init__(self, model: bytes, most: int = 800_000):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined symbols or white space as a suffix are not supported")
        self.rules, self.map = type(proto.normalizer_spec)(), CharacterMap(proto.normalizer_spec.precompiled_charsmap)
        self.rules.CopyFrom(proto.normalizer_spec)
        self.sizes = np.array([1 if p.type == p.BYTE else 0 if p.type == p.CONTROL else len(p.piece.encode()) for p in proto.pieces], np.int32)
        # No merge can cross from a word to the next if no piece does, so each distinct word is encoded once.
        self.by_word = proto.trainer_spec.model_type == 2 and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        proto.normalizer_spec.Clear()
        for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(proto.normalizer_spec, option, False)
        self.processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.most = most
        self._forget()

    def _forget(self) -> None:
        # Segments are numbered as they are first seen.  Their pieces lie one behind the other, those of segment i from bounds[i] to bounds[i + 1].
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.bounds, self.ids, self.widths = np.zeros(1, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it stems from."""
        source, rules = text.encode(), self.rules
        if not source:
            return "", np.zeros(1, np.int64)
        if self.map.units or rules.remove_extra_whitespaces:
            data, origin, end = self._mapped(source)
            if not data:
                return "", np.zeros(1, np.int64)
        else:
            data, origin, end = source, np.arange(len(source)), len(source)
        if rules.add_dummy_prefix:
            data, origin = b" " + data, np.concatenate((origin[:1], origin))
        if rules.escape_whitespaces:
            origin = np.repeat(origin, np.where(np.frombuffer(data, np.uint8) == 32, 3, 1))
            data = data.replace(b" ", SPACE.encode())
        return data.decode(), np.append(origin, end)

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray, int]:
        out, origin, at, squeeze = bytearray(), [], 0, self.rules.remove_extra_whitespaces
        while at < len(source):
            width = 1 if source[at] < 0x80 else 2 if source[at] < 0xE0 else 3 if source[at] < 0xF0 else 4
            width, new = self.map.units and self.map.longest(source, at) or (width, source[at : at + width])
            if squeeze and (not out or out[-1] == 32):
                new = new.lstrip(b" ")
            out += new
            origin += [at] * len(new)
            at += width
        end = at
        while squeeze and out and out[-1] == 32:
            out.pop()
            end = origin.pop()
        return bytes(out), np.array(origin, np.int64), end

    def _learn(self) -> None:
        """Encodes the segments that have got a number since the last call."""
        new = list(islice(reversed(self.known), len(self.known) - len(self.bounds) + 1))[::-1]
        found = self.processor.encode(new, num_threads=1) if new else []
        ends = np.cumsum([len(ids) for ids in found], dtype=np.int64)
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        widths = self.sizes[ids]
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(ids == self.processor.unk_id()), "right")):
            # An unknown piece covers as many characters as no other piece has.
            pieces = self.processor.encode(new[i], out_type=str)
            widths[ends[i] - len(pieces) : ends[i]] = [
                len(piece.encode()) if number == self.processor.unk_id() else self.sizes[number] for piece, number in zip(pieces, found[i])
            ]
        self.bounds = np.append(self.bounds, self.bounds[-1] + ends)
        self.ids, self.widths = np.append(self.ids, ids), np.append(self.widths, widths)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and the first and the last byte (exclusive) of each in the source."""
        if len(self.known) > self.most or not self.by_word:
            self._forget()
        numbers, origins, found = [], [], []
        for data, origin in map(self.normalise, texts):
            segments = _SEGMENT.findall(data) if self.by_word else [data] if data else []
            numbers.append(np.fromiter(map(self.known.__getitem__, segments), np.int64, len(segments)))
            origins.append(origin)
        self._learn()
        for at, origin in zip(numbers, origins):
            first, counts = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
            pieces = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
            ends = np.cumsum(self.widths[pieces], dtype=np.int64)
            found.append((self.ids[pieces], origin[np.append(0, ends[:-1])[: len(ends)]], origin[ends]))
        return found


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """Kept while a worker lives, with the words that it knows."""
    return PieceEncoder(model)


def _portions(column: pa.Array, rows: int = 256, characters: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Texts a few at a time, so that long ones take bounded memory: the first one's row, and the texts."""
    texts, size, start = [], 0, 0
    for row, text in enumerate(column):
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if len(texts) == rows or size >= characters or row == len(column) - 1:
            yield start, texts
            texts, size, start = [], 0, row + 1


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, ``ids``, and ``starts`` and ``ends``: the byte span of each piece in the text.

    Whole texts are encoded, without begin and end ids.  A null or empty text
    has no ids.  Other columns of ``docs`` are ignored.
    """
    file = shared_file(docs.sparkSession, model, "piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for batch in batches:
            for at, texts in _portions(batch["text"]):
                part, found = batch.slice(at, len(texts)), encoder.encode(texts)
                offsets = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in found]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(column).astype(np.int32))) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *lists], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Adds ``decoded``, the text that the model gives for ``ids``; null ids decode to an empty text."""
    file = shared_file(encoded.sparkSession, model, "piece_bpe_32k.model")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=file.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [processor.decode(ids) if ids else "" for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")
