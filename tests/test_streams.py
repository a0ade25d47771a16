"""Streaming jobs over made-up deliveries split into several files (one micro-batch each)."""

from __future__ import annotations

from farcover.queries import streams

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from farcover.streaming import trips

# Two made-up depots.
DEPOTS = [(0, 100, [0.0, 0.0]), (1, 200, [10.0, 10.0])]


def ts(hour, minute=0):
    return dt.datetime(2026, 3, 5, hour, minute)


def delivery(trip_id, pickup, received, lat, lon):
    return (trip_id, "B1", None, pickup, received, "completed", lat, lon, None, None, 1, 10.0, None)


# Made-up deliveries: a correction, a late older version, a redelivery, a position that becomes usable.
BATCHES = [
    [delivery(1, ts(8), ts(9), 1.0, 1.0), delivery(2, ts(8), ts(9), None, 2.0), delivery(3, ts(8, 30), ts(9), 50.0, 50.0)],
    [delivery(1, ts(8), ts(11), 9.0, 9.0), delivery(2, ts(8), ts(11), 1.0, 2.0), delivery(3, ts(8, 30), ts(9), 50.0, 50.0)],
    [delivery(1, ts(8), ts(10), 1.0, 1.0), delivery(4, ts(9, 15), ts(12), 9.5, 9.5)],
]


def write_batches(folder, batches, first=0):
    """One parquet file per batch, with increasing modification times so the stream reads them in order."""
    names = [f.name for f in trips.TRIP_SCHEMA.fields]
    schema = pa.schema([
        ("trip_id", pa.int64()), ("base_code", pa.string()), ("vehicle_id", pa.int64()),
        ("pickup_ts", pa.timestamp("us")), ("received_ts", pa.timestamp("us")), ("status", pa.string()),
        ("pickup_lat", pa.float64()), ("pickup_lon", pa.float64()), ("dropoff_lat", pa.float64()),
        ("dropoff_lon", pa.float64()), ("passengers", pa.int32()), ("fare", pa.float64()), ("driver_note", pa.string()),
    ])
    for i, rows in enumerate(batches, start=first):
        table = pa.table({n: [r[j] for r in rows] for j, n in enumerate(names)}, schema=schema)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + 60 * i
        os.utime(path, (stamp, stamp))


def stream_of(spark, folder):
    return trips.trip_stream(spark, folder, max_files_per_trigger=1)


def test_alerts_fire_once_from_the_first_usable_delivery(spark, scratch):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    write_batches(src, BATCHES[:2])
    trips.outlier_alerts(stream_of(spark, src), DEPOTS, 5.0, out)
    # A restart after a new delivery file: only the new file is read.
    write_batches(src, [[delivery(5, ts(10), ts(13), -40.0, 0.0), delivery(3, ts(8, 30), ts(14), 9.0, 9.0)]], first=2)
    path = trips.outlier_alerts(stream_of(spark, src), DEPOTS, 5.0, out)
    decided = spark.read.parquet(path)
    assert decided.count() == decided.select("trip_id").distinct().count() == 4
    alerts = sorted((r["trip_id"], r["received_ts"]) for r in decided.filter(F.col("alert")).collect())
    assert alerts == [(3, ts(9)), (5, ts(13))]


def test_a_delivery_without_a_trip_id_does_not_stop_the_alerts(spark, scratch):
    src, out = tempfile.mkdtemp(dir=scratch), tempfile.mkdtemp(dir=scratch)
    # Made-up deliveries, one of them without its trip id.
    write_batches(src, [[delivery(None, ts(8), ts(9), 50.0, 0.0), delivery(1, ts(8), ts(10), 50.0, 0.0)]])
    decided = spark.read.parquet(trips.outlier_alerts(stream_of(spark, src), DEPOTS, 5.0, out))
    assert {(r["trip_id"], r["received_ts"]) for r in decided.filter("alert").collect()} == {(None, ts(9)), (1, ts(10))}


def test_latest_version_stream_keeps_corrections_and_counts_once(spark, scratch):
    src = tempfile.mkdtemp(dir=scratch)
    out = tempfile.mkdtemp(dir=scratch)
    write_batches(src, BATCHES)
    versions = spark.read.parquet(trips.write_latest_versions(stream_of(spark, src), DEPOTS, out))
    current = {r["id"]: (r["received_ts"], r["depot_id"]) for r in trips.nearest_depot_from_versions(versions).collect()}
    assert current == {1: (ts(11), 200), 2: (ts(11), 100), 3: (ts(9), 200), 4: (ts(12), 200)}
    counts = {(r["window_start"], r["depot_id"]): r["n"] for r in trips.hourly_counts_from_versions(versions).collect()}
    assert counts == {(ts(8), 200): 2, (ts(8), 100): 1, (ts(9), 200): 1}
    # A restart on the same folder adds no batch folders and changes nothing.
    before = versions.count()
    trips.write_latest_versions(stream_of(spark, src), DEPOTS, out)
    assert spark.read.parquet(f"{out}/versions").count() == before


def test_streams_read_a_table_of_several_part_files(spark, small_tables, tmp_path):
    for name in ("trips", "depots"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    count = lambda folder: streams.stream_nearest_depot(spark, str(folder)).count()
    assert count(tmp_path) == count(small_tables) > 0


def test_ready_made_streams_go_on_where_an_earlier_call_stopped(spark, small_tables, tmp_path):
    (tmp_path / "trips.parquet").mkdir()
    spark.read.parquet(f"{small_tables}/depots.parquet").write.parquet(f"{tmp_path}/depots.parquet")
    far = [delivery(i, ts(8), ts(9 + i), -40.0, i) for i in range(3)]
    write_batches(tmp_path / "trips.parquet", [far[:2]])
    assert {r.trip_id for r in streams.stream_outlier_alerts(spark, str(tmp_path)).collect()} == {0, 1}
    assert [r.n for r in streams.stream_daily_kcenter(spark, str(tmp_path)).collect()] == [2]
    # A later delivery corrects one ride and brings another; the day is still open, so its row changes.
    write_batches(tmp_path / "trips.parquet", [[delivery(0, ts(8), ts(20), -50.0, 0.0), far[2]]], first=1)
    alerts = {r.trip_id: r.received_ts for r in streams.stream_outlier_alerts(spark, str(tmp_path)).collect()}
    assert alerts == {0: ts(9), 1: ts(10), 2: ts(11)}
    assert [r.n for r in streams.stream_daily_kcenter(spark, str(tmp_path)).collect()] == [3]
    # Once later pickups show that the day can receive no more, its row is stored for good.
    later = dt.datetime(2026, 4, 1, 8)
    write_batches(tmp_path / "trips.parquet", [[delivery(9, later, later, 1.0, 1.0)]], first=2)
    assert sorted(r.n for r in streams.stream_daily_kcenter(spark, str(tmp_path)).collect()) == [1, 3]
