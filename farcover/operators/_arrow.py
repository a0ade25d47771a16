"""Helpers for moving one group between Arrow tables and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows and bytes that a task measures at once.
TABLE_ROWS, TABLE_BYTES = 1 << 17, 1 << 25


def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A partition's rows in tables large enough for NumPy, and small enough for any task."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TABLE_ROWS or sum(b.nbytes for b in held) >= TABLE_BYTES:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def features_matrix(table: pa.Table, column: str = "features") -> np.ndarray:
    """The list column as an (n, d) float64 matrix; all rows must have the same length."""
    col = table.column(column).combine_chunks()
    n = len(col)
    if n == 0:
        return np.zeros((0, 0), dtype=np.float64)
    lengths = np.diff(np.asarray(col.offsets))
    if lengths.min() != lengths.max():
        raise ValueError("points of one group must all have the same dimension")
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return flat.reshape(n, int(lengths[0]))


def sort_key(values: np.ndarray) -> np.ndarray:
    """Integer ranks that sort like the values; text sorts by code point, as UTF-8 bytes do."""
    if values.dtype.kind in "iuf":
        return values
    _, inverse = np.unique(values.astype(object), return_inverse=True)
    return inverse


def tiebreak_order(h: np.ndarray, ids: np.ndarray, X: np.ndarray) -> np.ndarray:
    """Permutation sorting rows by (h, id, features position by position)."""
    keys = [X[:, i] for i in range(X.shape[1] - 1, -1, -1)] + [sort_key(ids), h]
    return np.lexsort(keys)


def column_values(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy(zero_copy_only=False)


def list_array(X: np.ndarray) -> pa.Array:
    """An (n, d) matrix as an Arrow list<double> array of n rows."""
    n = X.shape[0]
    d = X.shape[1] if X.ndim == 2 else 0
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * d)
    values = pa.array(np.ascontiguousarray(X, dtype=np.float64).reshape(-1), type=pa.float64())
    return pa.ListArray.from_arrays(offsets, values)


def repeat_keys(table: pa.Table, names: list[str], n: int) -> dict[str, pa.Array]:
    """Group key columns repeated n times (every row of a group shares them)."""
    out = {}
    for name in names:
        col = table.column(name)
        value = col[0] if len(col) else None
        out[name] = pa.array([value.as_py() if value is not None else None] * n, type=col.type)
    return out
