"""Farthest-first traversal (k-center without outliers) and its per-pick weights.

Within a group the points are ordered by (h(id), id, features), where h is the
seeded md5 hash.  Pick 0 is the first point; each next pick is the point
farthest (by squared distance) from its nearest earlier pick, the earliest
winning ties.  Picking stops after m picks or when that distance is 0, so
groups with fewer than m distinct points give fewer rows and no padding.

A group that fits a task is picked from in one go, by a NumPy kernel.  Larger
ones, such as a hot key or a shard of many points, send only their farthest points to a
task, which picks among them for as long as nothing left out can be farther; a
few passes over the points then give the same picks.  Null is a key like any other.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover import config
from farcover.functions.hashing import DEFAULT_SEED, point_hash
from farcover.operators import _arrow, kernels
from farcover.operators.scoring import join_by_key

ORDER = ["_h", "id", "features"]
# Coordinates of a group that one task holds at most (8 MB, and several times that with ids and copies).
TASK_VALUES = 1 << 20


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _pick_schema(df: DataFrame, group: Sequence[str], weight_type: T.DataType | None) -> T.StructType:
    fields = [T.StructField(g, _field_type(df, g), True) for g in group]
    fields += [
        T.StructField("rank", T.IntegerType(), False),
        T.StructField("id", _field_type(df, "id"), True),
        T.StructField("features", T.ArrayType(T.DoubleType()), True),
        T.StructField("d2", T.DoubleType(), True),
    ]
    if weight_type is not None:
        fields.append(T.StructField("weight", weight_type, True))
    return T.StructType(fields)


def _grouped(df: DataFrame, m: int | str, group: list[str], weight: str | None, weight_type) -> DataFrame:
    config.ship_package(df.sparkSession)
    schema = _pick_schema(df, group, weight_type)
    arrow_schema = pa.schema(
        [pa.field(f.name, _to_arrow(f.dataType)) for f in schema.fields]
    )

    def run(table: pa.Table) -> pa.Table:
        X = _arrow.features_matrix(table)
        ids = _arrow.column_values(table, "id")
        h = _arrow.column_values(table, "_h")
        perm = _arrow.tiebreak_order(h, ids, X)
        X, ids = X[perm], ids[perm]
        picks_wanted = int(table.column(m)[0].as_py()) if isinstance(m, str) else m
        res = kernels.farthest_first(X, picks_wanted)
        n = len(res.picks)
        cols = _arrow.repeat_keys(table, group, n)
        cols["rank"] = pa.array(np.arange(n, dtype=np.int32))
        cols["id"] = pa.array(ids[res.picks].tolist() if n else [], type=arrow_schema.field("id").type)
        cols["features"] = _arrow.list_array(X[res.picks] if n else np.zeros((0, 0)))
        cols["d2"] = pa.array([None if i == 0 else v for i, v in enumerate(res.pick_d2)], type=pa.float64())
        if weight is not None:
            if weight == "_count":
                wsum = np.bincount(res.owner, minlength=n)[:n].astype(np.int64)
            else:
                w = np.asarray(_arrow.column_values(table, weight), dtype=np.float64)[perm]
                wsum = np.bincount(res.owner, weights=w, minlength=n)[:n]
            cols["weight"] = pa.array(wsum, type=arrow_schema.field("weight").type)
        return pa.table([cols[f.name] for f in arrow_schema], schema=arrow_schema)

    return df.groupBy(*group).applyInArrow(run, schema)


def _to_arrow(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_to_arrow(dt.elementType))
    raise TypeError(f"unsupported group column type {dt}")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each group in each of a partition's tables as one Arrow stream, which costs next to nothing to read again."""
    for table in _arrow.tables(batches):
        groups = _arrow.column_values(table, "_g")
        for g in np.unique(groups).tolist():
            part = table.take(pa.array(np.flatnonzero(groups == g))).combine_chunks()
            with pa.BufferOutputStream() as stream:
                with pa.ipc.new_stream(stream, part.schema) as writer:
                    writer.write_table(part)
                packed = stream.getvalue().to_pybytes()
            sizes = [pa.array([n], pa.int64()) for n in (len(part), pc.sum(pc.list_value_length(part["features"])).as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([g], pa.int32()), *sizes, pa.array([packed], pa.binary())], ["_g", "_rows", "_values", "packed"])


def _packed(df: DataFrame, weight: str | None) -> DataFrame:
    """The points of the groups numbered by ``_g``, packed by group and kept where they lie."""
    config.ship_package(df.sparkSession)
    kept = ["_g", *ORDER, *([weight] if weight not in (None, "_count") else [])]
    return df.select(*kept).mapInArrow(_pack, "_g int, _rows long, _values long, packed binary").persist(StorageLevel.MEMORY_AND_DISK)


def _parts(batches: Iterator[pa.RecordBatch], wanted: Collection[int]) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Number, rows and features of each wanted group in packed tables."""
    for batch in batches:
        for g, packed in zip(batch["_g"].to_pylist(), batch["packed"]):
            if g in wanted:
                part = pa.ipc.open_stream(packed.as_buffer()).read_all()
                yield g, part, np.asfortranarray(_arrow.features_matrix(part))


def _by_passes(points: DataFrame, large: DataFrame, group: list[str], weight: str | None, id_type: str) -> DataFrame:
    """Farthest-first for many groups of any size at once, exact, with a few passes over the points.

    ``points`` are packed; ``large`` names the groups by ``_g``, with their ``_m``, ``_rows`` and ``_values``.  In each pass every task measures its
    own points against the picks so far and sends on a share of each group, the farthest; one task per group goes on picking among
    these.  Points left out are no farther than the nearest one sent on, and distances only shrink, so a candidate
    strictly farther than that is the true next pick.  The farthest point of a pass always is.  The points
    stay where they are, and nothing but the picks is carried from pass to pass.
    """
    spark = points.sparkSession
    candidates = config.farthest_first_candidates(spark)
    sizes = {r["_g"]: r for r in large.collect()}  # few: each holds more than a task does
    wanted = {g: r["_m"] for g, r in sizes.items()}
    share = {g: max(candidates, TASK_VALUES // 8 * r["_rows"] // max(1, r["_values"])) / r["_rows"] for g, r in sizes.items()}
    picks: dict[int, list] = {g: [] for g in sizes}

    def send_farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, part, X in _parts(batches, going_on):
            d2 = kernels.nearest_distances(X, centers[g])[0]
            most = math.ceil(share[g] * len(d2)) if len(centers[g]) else 1
            cut = float(np.partition(d2, -most)[-most]) if most < len(d2) else 0.0
            rows = np.flatnonzero(d2 > cut)
            if cut > 0:
                tied, h, free = np.flatnonzero(d2 == cut), _arrow.column_values(part, "_h"), most - len(rows)
                # Only the earliest are sorted; a null hash is never later than another.
                tied = tied[~(h[tied] > np.partition(h[tied], free - 1)[free - 1])]
                order = _arrow.tiebreak_order(h[tied], _arrow.column_values(part, "id")[tied], X[tied])
                rows = np.concatenate((rows, tied[order][:free]))
            sent = part.select(["_g", *ORDER]).take(pa.array(rows))
            sent = sent.append_column("d2", pa.array(d2[rows])).append_column("_beyond", pa.array(np.full(len(rows), cut)))
            yield from sent.combine_chunks().to_batches()

    def go_on(table: pa.Table) -> pa.Table:
        g, beyond = table["_g"][0].as_py(), max(table["_beyond"].to_numpy())
        X = _arrow.features_matrix(table)
        order = _arrow.tiebreak_order(_arrow.column_values(table, "_h"), _arrow.column_values(table, "id"), X)
        X, d2 = np.asfortranarray(X[order]), _arrow.column_values(table, "d2")[order]
        found: list[int] = []
        distances: list[float] = []
        while len(centers[g]) + len(found) < wanted[g]:
            j = int(np.argmax(d2))
            if not d2[j] > (beyond if found else 0.0):
                break
            found.append(j)
            distances.append(float(d2[j]))
            d2 = np.minimum(d2, kernels.sq_dist_to(X, X[j]))
        picked = table.select(["_g", "id", "features"]).take(pa.array(order[found], pa.int64()))
        ranks = np.arange(len(centers[g]), len(centers[g]) + len(found), dtype=np.int32)
        return picked.append_column("rank", pa.array(ranks)).append_column("d2", pa.array(distances, pa.float64()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, part, X in _parts(batches, centers):
            owner = kernels.nearest_distances(X, centers[g])[1]
            sums = np.bincount(owner, None if weight == "_count" else _arrow.column_values(part, weight), len(centers[g]))
            ranks = np.arange(len(sums), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(sums), g, np.int32)), pa.array(ranks), pa.array(sums.astype(np.float64))], ["_g", "rank", "weight"])

    going_on = {g for g, m in wanted.items() if m > 0}
    centers = {g: np.zeros((0, 0)) for g in picks}
    while going_on:
        sent = points.mapInArrow(send_farthest, f"_g int, _h long, id {id_type}, features array<double>, d2 double, _beyond double")
        new = sent.groupBy("_g").applyInArrow(go_on, f"_g int, id {id_type}, features array<double>, rank int, d2 double").collect()
        for row in sorted(new, key=lambda r: r["rank"]):
            picks[row["_g"]].append((row["_g"], row["rank"], row["id"], row["features"], row["d2"] if row["rank"] else None))
        going_on = {row["_g"] for row in new if len(picks[row["_g"]]) < wanted[row["_g"]]}
        centers = {g: np.array([p[3] for p in found]) for g, found in picks.items() if found}
    weights = {}
    if weight is not None and centers:
        summed = points.mapInArrow(weigh, "_g int, rank int, weight double").groupBy("_g", "rank").agg(F.sum("weight"))
        weights = {(g, rank): int(total) if weight == "_count" else total for g, rank, total in summed.collect()}
    points.unpersist()
    fields = ["rank int", f"id {id_type}", "features array<double>", "d2 double"]
    rows = [p for found in picks.values() for p in found]
    if weight is not None:
        fields.append("weight long" if weight == "_count" else "weight double")
        rows = [(*p, weights[p[:2]]) for p in rows]
    found = spark.createDataFrame(rows, ", ".join(["_g int", *fields]))
    return found.join(F.broadcast(large.select(*group, "_g")), "_g").select(*group, *(f.split()[0] for f in fields))


def farthest_first_picks(
    points: DataFrame,
    m: int | str,
    by: Sequence[str] = (),
    seed: int | str = DEFAULT_SEED,
    weight: str | None = None,
    plan: str = "auto",
) -> DataFrame:
    """Farthest-first picks per group of ``by`` (the whole table when empty).

    Returns group columns, rank, id, features, d2 (squared distance to the
    nearest earlier pick when picked; NULL for rank 0) and, when ``weight`` is
    given, the weight of the points whose nearest pick it is (``"_count"``
    counts points).  ``plan`` "grouped" hands every group to one task whatever
    its size; "auto" measures them first.  "packed" does so too, but packs all points at once and measures them packed, which
    spares large groups a second reading; it is for a few groups, numbered from 0 by one integer column, and a fixed ``m``.
    """
    if isinstance(m, int) and m < 1:
        raise ValueError("m must be at least 1")
    group = list(by)
    spark = points.sparkSession
    cols = group + ["id", "features"] + ([weight] if weight not in (None, "_count") else [])
    if isinstance(m, str) and m not in group:
        cols.append(m)
    if "_h" in points.columns:
        df = points.select(*cols, "_h")
    else:
        seed_col = F.col(seed) if isinstance(seed, str) else seed
        df = points.select(*cols, *([seed] if isinstance(seed, str) and seed not in cols else [])).withColumn(
            "_h", point_hash(F.col("id"), seed_col)
        )
    wtype = None
    if weight == "_count":
        wtype = T.LongType()
    elif weight is not None:
        wtype = T.DoubleType()
        df = df.withColumn(weight, F.col(weight).cast("double"))

    if not group and plan != "grouped":
        if isinstance(m, str):
            raise ValueError("a per-group number of picks needs group columns")
        whole = farthest_first_picks(df.withColumn("_all", F.lit(0)), m, ["_all"], seed, weight)
        return whole.drop("_all")
    if plan == "grouped":
        return _grouped(df, m, group, weight, wtype)
    id_type = _field_type(df, "id").simpleString()
    if plan == "packed":
        kept = _packed(df.withColumn("_g", F.coalesce(group[0], F.lit(-1))), weight)
        sizes = kept.groupBy("_g").agg(F.sum("_values").alias("_values"), F.sum("_rows").alias("_rows"), F.lit(m).alias("_m"))
        sizes = sizes.withColumn(group[0], F.nullif("_g", F.lit(-1))).checkpoint()
    else:
        wanted = F.lit(m) if isinstance(m, int) else F.col(m) if m in group else F.max(m)
        measured = [F.sum(F.size("features")).alias("_values"), F.count("*").alias("_rows"), wanted.cast("int").alias("_m")]
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)  # measured, and then picked from
        sizes = kept.groupBy(*group).agg(*measured).checkpoint()
    large = sizes.where(F.col("_values") > TASK_VALUES)  # few: each holds that much
    if large.isEmpty():
        kept.unpersist()
        return _grouped(df, m, group, weight, wtype)
    if plan == "packed":
        picks = _by_passes(kept, large, group, weight, id_type)
    else:
        large = large.withColumn("_g", F.row_number().over(Window.orderBy(*group))).checkpoint()
        points = _packed(join_by_key(kept, F.broadcast(large.select(*group, "_g")), group), weight)
        picks = _by_passes(points, large, group, weight, id_type)
    kept.unpersist()
    if sizes.where(F.col("_values") <= TASK_VALUES).isEmpty():
        return picks
    return picks.unionByName(_grouped(join_by_key(df, large.select(*group), group, "left_anti"), m, group, weight, wtype))


def farthest_first(points: DataFrame, m: int, seed: int = DEFAULT_SEED, plan: str = "auto") -> DataFrame:
    """The farthest-first picks of a whole point table: rank, id, features, d2."""
    return farthest_first_picks(points, m, (), seed, None, plan).select("rank", "id", "features", "d2")


def farthest_first_by_key(points: DataFrame, m: int, key: str, seed: int = DEFAULT_SEED, plan: str = "auto") -> DataFrame:
    """Independent farthest-first runs, one per value of ``key``."""
    return farthest_first_picks(points, m, [key], seed, None, plan).select(key, "rank", "id", "features", "d2")
