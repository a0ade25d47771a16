"""Euclidean distance as built-in Spark expressions.

Every distance in the library is the square root of the sum, over positions in
order, of squared differences.  The sum is accumulated left to right so that
the grouped NumPy kernels, which add one dimension at a time, produce the same
doubles bit for bit; a flipped tie would change every later farthest-first pick.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum_left_to_right(terms: list[Column]) -> Column:
    return reduce(lambda acc, t: acc + t, terms)


def squared_distance(a: Column, b: Column, dim: int | None = None) -> Column:
    """Squared distance of two ``array<double>`` columns.

    With ``dim`` known the sum is unrolled into plain arithmetic that stays in
    whole-stage codegen; without it a higher-order ``aggregate`` handles any
    length.  Arrays of different lengths give NULL, never a silent truncation.
    """
    if dim is not None:
        if dim < 1:
            raise ValueError("dimension must be at least 1")
        terms = [(a[i] - b[i]) * (a[i] - b[i]) for i in range(dim)]
        same = F.size(a) == F.size(b)
        return F.when(same, _sum_left_to_right(terms))
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), total)


def _double_literal(x: float) -> str:
    # repr gives the shortest text that reads back to the same double.
    return f"CAST('{float(x)!r}' AS DOUBLE)" if x != x or x in (float("inf"), float("-inf")) else f"{float(x)!r}D"


def squared_distance_to_literal(a: Column | str, center: Sequence[float]) -> Column:
    """Squared distance from an array column to one fixed point, unrolled.

    With a column name the sum is written as one SQL expression, so building it
    costs a single call into the JVM whatever the dimension.
    """
    if isinstance(a, str):
        terms = [f"((`{a}`[{i}] - {_double_literal(c)}) * (`{a}`[{i}] - {_double_literal(c)}))" for i, c in enumerate(center)]
        return F.expr(" + ".join(terms))
    terms = [(a[i] - F.lit(float(c))) * (a[i] - F.lit(float(c))) for i, c in enumerate(center)]
    return _sum_left_to_right(terms)


def distance_to_literal(a: Column, center: Sequence[float]) -> Column:
    return F.sqrt(squared_distance_to_literal(a, center))


def as_double_array(col: Column) -> Column:
    return col.cast("array<double>")


def normalized_zero(features: Column) -> Column:
    """Maps -0.0 to 0.0 in every position so equal numbers compare and hash equal."""
    return F.transform(features, lambda x: x + F.lit(0.0))


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))
