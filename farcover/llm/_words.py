"""Words of UTF-8 texts as NumPy arrays: their bounds, their hashes and hashes of word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes are 64-bit, depend on the content alone and
are computed for all words of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each string; nulls are empty."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for start, end, valid in zip(offsets, offsets[1:], column.is_valid().to_pylist()):
        yield data[start:end] if valid else data[:0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = 1 << (size - 1).bit_length()
        steps = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.cumprod(steps), np.cumprod(back)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of bounds."""
    _grow_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive bytes; only its high bits are well spread (see ``mix``)."""
    count = len(text) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    _grow_powers(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTES[text] * _powers[: len(text)], out=sums[1:])
    return (sums[size:] - sums[:count]) * _inverses[:count]


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, in bytes."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def token_bounds(text: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of the bytes that ``inside``, a table of 256 booleans, allows."""
    run = np.zeros(len(text) + 2, np.int8)
    run[1:-1] = inside[text]
    edges = np.flatnonzero(np.diff(run))
    return edges[::2], edges[1::2]


def token_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for the bytes between each pair of bounds."""
    return _run_hashes(_BYTES[text], starts, ends)


def word_hashes(text: np.ndarray) -> np.ndarray:
    """One hash for each word, in order."""
    starts, ends = word_bounds(text)
    return _run_hashes(_BYTES[text], starts, ends)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; none if there are fewer words."""
    starts = np.arange(max(0, len(words) - width + 1))
    return _run_hashes(words, starts, starts + width)
