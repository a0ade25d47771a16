"""Round 2 on bounded weighted tables: the radius search run inside Arrow tasks.

A coreset has at most L*(k+z+1) rows whatever the input size, so each key's
coreset is one grouped Arrow task.  The group is sorted by the caller's order
columns ("earliest" in the greedy cover), then the NumPy radius search runs.
The same stage can report the chosen centers, every guess, or every pick of
every guess.  Parameters may be fixed numbers or columns that are constant
within a group (one clustering request per group).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover import config
from farcover.operators import _arrow, kernels

_CENTERS = "centers"
_GUESSES = "guesses"
_PICKS = "picks"


def _schema(df: DataFrame, by: list[str], output: str, weight_type: T.DataType) -> T.StructType:
    fields = [T.StructField(c, df.schema[c].dataType, True) for c in by]
    id_type = df.schema["id"].dataType
    if output == _CENTERS:
        fields += [
            T.StructField("center_rank", T.IntegerType(), False),
            T.StructField("center_id", id_type, True),
            T.StructField("center", T.ArrayType(T.DoubleType()), True),
            T.StructField("r_init", T.DoubleType(), True),
            T.StructField("r_final", T.DoubleType(), True),
            T.StructField("n_guesses", T.IntegerType(), True),
        ]
    elif output == _GUESSES:
        fields += [
            T.StructField("guess", T.IntegerType(), False),
            T.StructField("r", T.DoubleType(), True),
            T.StructField("n_centers", T.IntegerType(), True),
            T.StructField("residual_weight", weight_type, True),
            T.StructField("success", T.BooleanType(), True),
        ]
    else:
        fields += [
            T.StructField("guess", T.IntegerType(), False),
            T.StructField("r", T.DoubleType(), True),
            T.StructField("center_rank", T.IntegerType(), False),
            T.StructField("center_id", id_type, True),
            T.StructField("ball_weight", weight_type, True),
            T.StructField("removed_weight", weight_type, True),
            T.StructField("residual_weight", weight_type, True),
        ]
    return T.StructType(fields)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.LongType: pa.int64(),
        T.IntegerType: pa.int32(),
        T.DoubleType: pa.float64(),
        T.StringType: pa.string(),
        T.BooleanType: pa.bool_(),
        T.DateType: pa.date32(),
    }
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"unsupported type {dt}")


def _param(table: pa.Table, value, cast):
    if isinstance(value, str):
        return cast(table.column(value)[0].as_py())
    return cast(value)


def _order_permutation(table: pa.Table, order: Sequence[str], X: np.ndarray) -> np.ndarray:
    keys = []
    for name in reversed(list(order)):
        if name == "features":
            keys.extend(X[:, i] for i in range(X.shape[1] - 1, -1, -1))
        else:
            keys.append(_arrow.sort_key(_arrow.column_values(table, name)))
    return np.lexsort(keys) if keys else np.arange(X.shape[0])


def solve_grouped(
    weighted: DataFrame,
    k: int | str,
    z: float | str,
    alpha: float | str,
    order: Sequence[str],
    by: Sequence[str] = (),
    output: str = _CENTERS,
    integral_weights: bool = True,
) -> DataFrame:
    """Weighted k-center with z outliers per group of ``by`` (one group when empty).

    ``weighted`` needs id, features, weight and the ``order`` columns.  Output
    ``centers``: by..., center_rank, center_id, center, r_init, r_final,
    n_guesses; ``guesses``: by..., guess, r, n_centers, residual_weight,
    success; ``picks``: by..., guess, r, center_rank, center_id, ball_weight,
    removed_weight, residual_weight.
    """
    config.ship_package(weighted.sparkSession)
    by = list(by)
    params = [p for p in (k, z, alpha) if isinstance(p, str)]
    needed = list(dict.fromkeys(by + ["id", "features", "weight"] + list(order) + params))
    df = weighted.select(*needed)
    grouping = by if by else []
    if not by:
        df = df.withColumn("_g", F.lit(0))
        grouping = ["_g"]
    wtype = T.LongType() if integral_weights else T.DoubleType()
    schema = _schema(df, by, output, wtype)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    wcast = (lambda v: int(round(v))) if integral_weights else float

    def run(table: pa.Table) -> pa.Table:
        X = _arrow.features_matrix(table)
        perm = _order_permutation(table, order, X)
        X = X[perm]
        w = np.asarray(_arrow.column_values(table, "weight"), dtype=np.float64)[perm]
        ids = _arrow.column_values(table, "id")[perm]
        kk = _param(table, k, int)
        zz = _param(table, z, float)
        aa = _param(table, alpha, float)
        search = kernels.radius_search(X, w, kk, zz, aa)
        rows: list[dict] = []
        if output == _CENTERS and search.guesses:
            final = search.final
            for rank, p in enumerate(final.cover.picks):
                rows.append(
                    dict(center_rank=rank, center_id=ids[p.index], center=X[p.index].tolist(), r_init=search.r_init,
                         r_final=final.r, n_guesses=len(search.guesses))
                )
        elif output == _GUESSES:
            for g, guess in enumerate(search.guesses, start=1):
                rows.append(
                    dict(guess=g, r=guess.r, n_centers=len(guess.cover.picks),
                         residual_weight=wcast(guess.residual_weight), success=guess.residual_weight <= zz)
                )
        elif output == _PICKS:
            for g, guess in enumerate(search.guesses, start=1):
                for rank, p in enumerate(guess.cover.picks):
                    rows.append(
                        dict(guess=g, r=guess.r, center_rank=rank, center_id=ids[p.index], ball_weight=wcast(p.ball_weight),
                             removed_weight=wcast(p.removed_weight), residual_weight=wcast(p.residual_weight))
                    )
        keys = _arrow.repeat_keys(table, by, len(rows))
        cols = []
        for f in arrow_schema:
            if f.name in keys:
                cols.append(keys[f.name])
            else:
                values = [r[f.name] for r in rows]
                if f.name == "center_id":
                    values = [v.item() if hasattr(v, "item") else v for v in values]
                cols.append(pa.array(values, type=f.type))
        return pa.table(cols, schema=arrow_schema)

    return df.groupBy(*grouping).applyInArrow(run, schema)
