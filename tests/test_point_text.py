"""Point-file lines: classification, quarantine reasons, and an exact write/read round trip."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from farcover.sources import point_text

# Made-up point-file lines covering each outcome.
LINES = [
    ("pts/a.txt", 1, "x0,x1"),
    ("pts/a.txt", 2, "1.5, 2"),
    ("pts/a.txt", 3, ""),
    ("pts/a.txt", 4, "   "),
    ("pts/a.txt", 5, "+1e2,-3.25\r"),
    ("pts/a.txt", 6, "nan,1"),
    ("pts/a.txt", 7, "1,"),
    ("pts/a.txt", 8, "1,2,3"),
    ("pts/a.txt", 9, "1,5−2"),
    ("pts/a.txt", 10, "-Infinity,4"),
    ("pts/a.txt", 11, "0.50,-0"),
    ("pts/a.txt", 12, ".5,0"),
]


def lines(spark):
    return spark.createDataFrame(LINES, point_text.LINE_SCHEMA)


def test_every_line_is_valid_or_quarantined_once(spark):
    good = point_text.parse_point_lines(lines(spark)).collect()
    bad = point_text.quarantine_point_lines(lines(spark)).collect()
    assert sorted([r["line_no"] for r in good] + [r["line_no"] for r in bad]) == list(range(1, 13))
    reasons = {r["line_no"]: r["reason"] for r in bad}
    assert reasons == {
        1: "non_numeric", 3: "blank", 4: "blank", 6: "non_finite", 7: "non_numeric",
        8: "wrong_dimension", 9: "non_numeric", 10: "non_finite",
    }
    feats = {r["line_no"]: r["features"] for r in good}
    assert feats[5] == [100.0, -3.25]
    assert feats[2] == [1.5, 2.0]
    assert {r["point_id"] for r in good} == {f"pts/a.txt:{n}" for n in (2, 5, 11, 12)}


def test_profile_counts_distinct_points_as_numbers(spark):
    extra = spark.createDataFrame([("pts/a.txt", 13, "0.5,0")], point_text.LINE_SCHEMA)
    row = point_text.point_file_profile(lines(spark).unionByName(extra)).collect()[0]
    assert row["n_lines"] == 13 and row["n_valid"] == 5
    assert row["n_distinct_points"] == 3
    assert row["dimension"] == 2


def test_text_round_trip_is_exact(spark, scratch):
    pts = spark.createDataFrame(
        [(1, [0.1, 1e-300]), (2, [123456789.123456789, -0.0]), (3, [2.0 / 3.0, 1e22])],
        "id bigint, features array<double>",
    )
    out = os.path.join(scratch, "text-round-trip")
    point_text.write_points_text(pts, out, num_files=2)
    back = point_text.parse_point_lines(point_text.read_point_lines(spark, out, dataset="d"))
    assert sorted(r["features"] for r in back.collect()) == sorted(r["features"] for r in pts.collect())
    assert back.select(F.countDistinct("file_path")).collect()[0][0] >= 1


def test_lines_of_one_dataset_stay_spread_over_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            point_text.classify_point_lines(lines(spark)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan.getvalue() and "BroadcastHashJoin" in plan.getvalue()


def test_written_files_have_a_largest_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(point_text, "LINES_PER_FILE", 3)
    out = os.path.join(scratch, "text-many-files")
    point_text.write_points_text(spark.range(10).select("id", F.array(F.col("id").cast("double")).alias("features")), out, num_files=1)
    assert len([name for name in os.listdir(out) if name.endswith(".txt")]) == 4
