"""Any table and any folder of text files can be clustered; what is no point is set aside with a reason."""

from __future__ import annotations

import pytest
from conftest import duck, same_rows
from pyspark.sql import functions as F

from farcover.queries import any_table, text_jobs
from farcover.sources import point_text
from farcover.sources.points import check_ids, classify_rows, to_points


def test_numeric_columns(spark):
    table = spark.createDataFrame([(1, 0, 1.5, 2.0), (2, None, 1.0, 1.0), (3, 4, float("nan"), 1.0), (4, 5, 1.0, -1.0)], "k long, x int, y double, w double")
    assert to_points(table, ["x", "y"], "k", "w").collect() == [(1, [0.0, 1.5], 2.0)]
    reasons = {r.id: r.reason for r in classify_rows(table, ["x", "y"], "k", "w").collect()}
    assert reasons == {1: None, 2: "bad_value", 3: "bad_value", 4: "bad_weight"}
    with pytest.raises(ValueError, match="not numeric"):
        to_points(table.withColumn("s", F.lit("a")), ["s"], "k")
    with pytest.raises(ValueError, match="row 2 is no point"):
        to_points(table.where("k < 3"), ["x", "y"], "k", strict=True)


def test_array_columns_learn_their_dimension(spark):
    arrays = [[1.0, 2.0], [3.0, 4.0], [1.0], [2.0], None, [], [1.0, None], [float("inf")], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame(list(enumerate(arrays)), "id long, v array<double>")
    reasons = [r.reason for r in classify_rows(table, ["v"], "id").orderBy("id").collect()]
    # Three arrays have one value and three have two, so the shorter length is the dimension.
    assert reasons == ["wrong_length", "wrong_length", None, None, "null", "empty", "wrong_length", "bad_value", "wrong_length"]
    assert classify_rows(table.where("id > 3 AND id < 6"), ["v"], "id").where("reason IS NULL").isEmpty()


def test_ids_are_neither_null_nor_repeated(spark):
    check_ids(spark.range(5))
    with pytest.raises(ValueError, match="null"):
        check_ids(spark.createDataFrame([("a",), (None,)], "id string"))
    with pytest.raises(ValueError, match="'a' is repeated"):
        check_ids(spark.createDataFrame([("a",), ("b",), ("a",)], "id string"))


def test_points_of_shop_tables(spark, small_tables):
    got = any_table.table_points(spark, small_tables).collect()
    assert same_rows(got, duck(small_tables).sql(any_table.TABLE_POINTS_SQL).fetchall())


def test_a_table_without_points_has_a_summary(spark, tmp_path):
    table = spark.createDataFrame([("a", None)], "id string, x double")
    row = any_table.cluster_table(table, ["x"], "id", str(tmp_path / "out"), 2, 1, 2).first()
    assert (row.n, row.n_invalid, row.r_init, row.n_guesses, row.objective) == (0, 1, None, 0, None)


def test_files_can_be_split_renamed_and_reordered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(point_text, "_STRETCH", 3)  # copies of a line span several stretches
    lines = ["0,0", "0,1", "9,9", "1,0", "", "bad", "50,50", "1,1", *["2,2"] * 8]
    whole, parts = tmp_path / "whole", tmp_path / "parts"
    whole.mkdir(), (parts / "deeper").mkdir(parents=True)
    (whole / "points.csv").write_text("\n".join(lines))
    (parts / "z.txt").write_bytes("\r\n".join(lines[7:][::-1]).encode() + b"\r\n")
    (parts / "deeper" / "a").write_bytes("\r".join(lines[:7]).encode() + b"\r")
    read = lambda path: sorted(r.id for r in point_text.read_lines_by_content(spark, str(path)).collect())
    assert read(whole) == read(parts) == read(whole / "points.csv")
    assert [i for i in read(whole) if i.endswith("2,2")] == [f"{n}:2,2" for n in range(8)]
    found = [text_jobs.cluster_text_folder(spark, str(path), str(tmp_path / f"out-{path.name}"), 2, 1, 2).first() for path in (whole, parts)]
    assert found[0] == found[1] and (found[0].n, found[0].n_invalid) == (14, 2) and found[0].objective is not None
    with pytest.raises(ValueError, match="blank"):
        text_jobs.cluster_text_folder(spark, str(whole), str(tmp_path / "strict"), 2, 1, 2, strict=True)
