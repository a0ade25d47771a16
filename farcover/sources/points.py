"""Clean point sets built from the source tables.

Every point set has an ``id``, a ``features`` array of doubles, and for weighted
sets a non-negative ``weight``.  Rows that cannot be points are left out here
(and, where a job needs it, listed in a quarantine table by the caller).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover.functions.distance import is_finite


def classify_rows(table: DataFrame, columns: Sequence[str], id_column: str, weight: str | None = None) -> DataFrame:
    """Every row of any table as ``id``, ``features``, ``weight`` (where asked for) and ``reason``, which is null for a point.

    ``columns`` names numeric columns, whose values are taken in that order, or a single column of numeric arrays.  The dimension
    of arrays is their most common length, the shorter one at a tie.  Reasons are ``null``, ``empty`` and ``wrong_length``
    for arrays, ``bad_value`` for a coordinate that is null or not finite, and ``bad_weight`` for a weight that is null, negative or not finite.
    """
    types = {f.name: f.dataType for f in table.schema}
    arrays = len(columns) == 1 and isinstance(types.get(columns[0]), T.ArrayType) and isinstance(types[columns[0]].elementType, T.NumericType)
    wrong = [c for c in [*([] if arrays else columns), *([weight] if weight else [])] if not isinstance(types.get(c), T.NumericType)]
    if wrong or not columns:
        raise ValueError(f"not numeric columns: {wrong}" if columns else "no columns given")
    value = F.col(f"`{columns[0]}`") if arrays else F.array(*(F.col(f"`{c}`").cast("double") for c in columns))
    extra = [F.col(f"`{weight}`").cast("double").alias("weight")] if weight else []
    rows = table.select(F.col(f"`{id_column}`").alias("id"), value.cast("array<double>").alias("features"), *extra)
    reason = F.when(~F.forall("features", is_finite), F.lit("bad_value"))
    if arrays:
        size = F.size("features")
        lengths = rows.where(size > 0).groupBy(size.alias("length")).count()
        usual = lengths.orderBy(F.desc("count"), "length").first()
        wrong_length = size != F.lit(usual["length"] if usual else 0)
        reason = F.when(F.col("features").isNull(), "null").when(size == 0, "empty").when(wrong_length, "wrong_length").otherwise(reason)
    if weight:
        reason = F.coalesce(reason, F.when(~(is_finite(F.col("weight")) & (F.col("weight") >= 0)), F.lit("bad_weight")))
    return rows.withColumn("reason", reason)


def check_ids(rows: DataFrame) -> None:
    """Fails if an ``id`` is null or repeated."""
    bad = rows.groupBy("id").count().where("id IS NULL OR count > 1").first()
    if bad:
        raise ValueError("an id is null" if bad["id"] is None else f"id {bad['id']!r} is repeated")


def to_points(table: DataFrame, columns: Sequence[str], id_column: str, weight: str | None = None, strict: bool = False) -> DataFrame:
    """The valid rows of any table as points: ``id``, ``features`` and ``weight``; see ``classify_rows``, which also tells the others.

    Fails on a null or repeated id, and with ``strict`` on any invalid row.
    """
    rows = classify_rows(table, columns, id_column, weight)
    check_ids(rows)
    if strict and (bad := rows.where("reason IS NOT NULL").first()):
        raise ValueError(f"row {bad['id']!r} is no point: {bad['reason']}")
    return rows.where("reason IS NULL").drop("reason")


def latest_versions(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The latest delivery of every ride: the row with the largest ``received_ts``.

    Copies sharing (trip_id, received_ts) are identical, so the max over a struct
    led by received_ts is deterministic.  The aggregation combines map-side, so
    each trip id crosses the shuffle at most once per input partition.
    """
    cols = [c for c in columns if c not in ("trip_id", "received_ts")]
    latest = F.max(F.struct(F.col("received_ts"), *[F.col(c) for c in cols])).alias("v")
    return trips.groupBy("trip_id").agg(latest).select(
        "trip_id", F.col("v.received_ts").alias("received_ts"), *[F.col(f"v.{c}").alias(c) for c in cols]
    )


def trip_points(trips: DataFrame, *keep: str) -> DataFrame:
    """Pickup points of rides, one per trip id, taken from the latest version.

    The latest version decides: the trip is kept only when both pickup
    coordinates are present and finite.  Nothing else is cleaned; (0, 0),
    swapped and remote positions remain, as they are the outliers that k-center
    with outliers is meant to absorb.  ``keep`` names further columns of that version.
    """
    latest = latest_versions(trips, ["pickup_lat", "pickup_lon", "base_code", "pickup_ts", *keep])
    usable = is_finite(F.col("pickup_lat")) & is_finite(F.col("pickup_lon"))
    return latest.filter(usable).select(
        F.col("trip_id").alias("id"),
        F.array(F.col("pickup_lat"), F.col("pickup_lon")).alias("features"),
        "base_code",
        "pickup_ts",
        *keep,
    )


def trips_quarantine(trips: DataFrame) -> DataFrame:
    """Rides whose latest version has no usable pickup position, with the reason."""
    latest = latest_versions(trips, ["pickup_lat", "pickup_lon"])
    missing = F.col("pickup_lat").isNull() | F.col("pickup_lon").isNull()
    finite = is_finite(F.col("pickup_lat")) & is_finite(F.col("pickup_lon"))
    reason = F.when(missing, F.lit("missing_position")).when(~finite, F.lit("non_finite"))
    return latest.select("trip_id", "received_ts", reason.alias("reason")).filter(F.col("reason").isNotNull())


def demand_points(demand_cells: DataFrame) -> DataFrame:
    """Weighted points of measured demand: one per cell with a known demand and finite position."""
    keep = F.col("demand").isNotNull() & is_finite(F.col("lat")) & is_finite(F.col("lon"))
    return demand_cells.filter(keep).select(
        F.col("cell_id").alias("id"),
        F.array(F.col("lat"), F.col("lon")).alias("features"),
        F.col("demand").cast("double").alias("weight"),
        "district",
    )


def events_points(events: DataFrame) -> DataFrame:
    """Two-dimensional event points: [minute of day, value].

    ``ts`` is a wall-clock timestamp without time zone, so hour and minute are
    read as stored.  Rows sharing an event id stay separate points.
    """
    keep = F.col("ts").isNotNull() & F.col("value").isNotNull()
    minute_of_day = (F.hour("ts") * 60 + F.minute("ts")).cast("double")
    return events.filter(keep).select(
        F.col("event_id").alias("id"),
        F.array(minute_of_day, F.col("value").cast("double")).alias("features"),
        "event_type",
    )


def lineitem_weighted_points(lineitem: DataFrame) -> DataFrame:
    """Distinct [quantity, discount] points of lineitem, weighted by how many rows hold them."""
    q = F.col("l_quantity").cast("double")
    d = F.col("l_discount").cast("double")
    return (
        lineitem.select(q.alias("q"), d.alias("d"))
        .filter(is_finite(F.col("q")) & is_finite(F.col("d")))
        .groupBy("q", "d")
        .agg(F.count(F.lit(1)).alias("weight"))
        .select(F.array("q", "d").alias("features"), "weight")
    )


def embedding_points(embeddings: DataFrame, with_label: bool = False) -> DataFrame:
    """Embeddings as points widened to double; null or wrong-length vectors are left out.

    The expected length is the most common length of the table (ties to the
    smaller), found by a small aggregation that Spark joins back by broadcast.
    """
    sized = embeddings.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("features"),
        "label",
    ).withColumn("_len", F.size("features"))
    lengths = (
        sized.filter(F.col("features").isNotNull() & (F.col("_len") > 0))
        .groupBy("_len")
        .count()
        .agg(F.min(F.struct(-F.col("count"), F.col("_len")))["_len"].alias("_dim"))
    )
    good = F.forall("features", lambda x: is_finite(x))
    out = sized.join(F.broadcast(lengths), sized["_len"] == lengths["_dim"]).filter(good)
    if with_label:
        return out.filter(F.col("label").isNotNull()).select("id", "features", "label")
    return out.select("id", "features")


def _classified_vectors(feature_vectors: DataFrame) -> DataFrame:
    size = F.size("features")
    lengths = (
        feature_vectors.filter(F.col("features").isNotNull() & (size > 0))
        .groupBy("collection", size.alias("_len"))
        .count()
        .groupBy("collection")
        .agg(F.min(F.struct(-F.col("count"), F.col("_len")))["_len"].alias("dimension"))
    )
    # One row per collection; AQE broadcasts it at run time.
    df = feature_vectors.join(lengths, "collection", "left")
    good_elements = F.forall("features", lambda x: is_finite(x))
    reason = (
        F.when(F.col("features").isNull(), F.lit("null"))
        .when(size == 0, F.lit("empty"))
        .when(size != F.col("dimension"), F.lit("wrong_length"))
        .when(~good_elements, F.lit("bad_element"))
    )
    return df.withColumn("reason", reason)


def vector_points(feature_vectors: DataFrame) -> DataFrame:
    """Valid feature vectors: id, collection, features (of the collection's dimension, all finite).

    A collection's dimension is the most common length of its non-empty vectors,
    ties to the smaller length.
    """
    return (
        _classified_vectors(feature_vectors)
        .filter(F.col("reason").isNull())
        .select(F.col("vector_id").alias("id"), "collection", "features")
    )


def vector_quarantine(feature_vectors: DataFrame) -> DataFrame:
    """Invalid feature vectors with the first failing rule: null, empty, wrong_length, bad_element."""
    return (
        _classified_vectors(feature_vectors)
        .filter(F.col("reason").isNotNull())
        .select("vector_id", "collection", "reason")
    )
