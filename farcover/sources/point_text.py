"""Headerless comma-separated point files: parsing, validation, quarantine, writing.

A point file holds one point per line, its coordinates separated by commas.
Lines are classified with built-in expressions only, in this order of reasons:

* ``blank``: empty or only white space;
* ``non_finite``: some field is nan, inf or infinity (any case, optional sign);
* ``non_numeric``: some field is empty or not a decimal number (headers,
  comments, trailing commas, decimal commas, non-ASCII signs);
* ``wrong_dimension``: all fields are finite numbers, but their count differs
  from the dataset's dimension, which is the most common field count among the
  dataset's all-finite lines (ties to the smaller count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farcover.functions.distance import is_finite, normalized_zero

# A decimal number in plain or exponent form with an optional ASCII sign.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Textual non-finite values: nan, inf, infinity in any case, optionally signed.
NON_FINITE_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"
# Characters stripped around every field.
FIELD_PADDING = " \t\r"
# Copies of a line that are numbered together.
_STRETCH = 10_000
# Most lines of a written file, since files are read back whole.
LINES_PER_FILE = 1 << 19

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)


def dataset_of(file_path: Column) -> Column:
    """The dataset is the text of the path before the first '/'."""
    return F.substring_index(file_path, "/", 1)


def _classified(lines: DataFrame) -> DataFrame:
    fields = F.transform(F.split(F.col("line"), ",", -1), lambda f: F.btrim(f, F.lit(FIELD_PADDING)))
    df = lines.withColumn("_fields", fields)
    blank = F.col("line").rlike(r"^\s*$")
    any_non_finite = F.exists("_fields", lambda f: f.rlike(NON_FINITE_PATTERN))
    all_numeric = F.forall("_fields", lambda f: f.rlike(NUMBER_PATTERN))
    values = F.transform("_fields", lambda f: f.try_cast("double"))
    df = df.withColumn("_values", F.when(all_numeric & ~blank, values))
    # A numeric field that overflows a double is as unusable as a textual infinity.
    overflow = F.exists("_values", lambda v: ~is_finite(v))
    status = (
        F.when(blank, F.lit("blank"))
        .when(any_non_finite | F.coalesce(overflow, F.lit(False)), F.lit("non_finite"))
        .when(~all_numeric, F.lit("non_numeric"))
    )
    return df.withColumn("_status", status).withColumn("_nf", F.size("_fields")).withColumn(
        "dataset", dataset_of(F.col("file_path"))
    )


def _with_dimension(classified: DataFrame) -> DataFrame:
    counts = (
        classified.filter(F.col("_status").isNull())
        .groupBy("dataset", "_nf")
        .count()
        .groupBy("dataset")
        .agg(F.min(F.struct(-F.col("count"), F.col("_nf")))["_nf"].alias("dimension"))
    )
    # One row per dataset; a shuffle by dataset would bring all lines of a large one to a single task.
    out = classified.join(F.broadcast(counts), "dataset", "left")
    reason = F.coalesce(
        F.col("_status"),
        F.when(F.col("_nf") != F.col("dimension"), F.lit("wrong_dimension")),
    )
    return out.withColumn("reason", reason)


def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Every line with its dataset, dimension, parsed values and reason (NULL when valid)."""
    return _with_dimension(_classified(lines))


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Valid lines as points: file_path, line_no, point_id, dataset, features."""
    c = classify_point_lines(lines)
    return c.filter(F.col("reason").isNull()).select(
        "file_path",
        "line_no",
        F.concat(F.col("file_path"), F.lit(":"), F.col("line_no").cast("string")).alias("point_id"),
        "dataset",
        F.col("_values").alias("features"),
    )


def quarantine_point_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the first reason that applies."""
    c = classify_point_lines(lines)
    return c.filter(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def point_file_profile(lines: DataFrame) -> DataFrame:
    """Per file: outcome counts, dataset dimension and distinct valid points."""
    c = classify_point_lines(lines)

    def n_of(reason: str) -> Column:
        return F.count(F.when(F.col("reason") == reason, F.lit(1))).cast("bigint")

    distinct_key = F.when(F.col("reason").isNull(), normalized_zero(F.col("_values")))
    return c.groupBy("file_path").agg(
        F.first("dataset").alias("dataset"),
        F.first("dimension").cast("int").alias("dimension"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).cast("bigint").alias("n_valid"),
        n_of("blank").alias("n_blank"),
        n_of("non_finite").alias("n_non_finite"),
        n_of("non_numeric").alias("n_non_numeric"),
        n_of("wrong_dimension").alias("n_wrong_dimension"),
        F.count_distinct(distinct_key).cast("bigint").alias("n_distinct_points"),
    )


def approx_distinct_points(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file with valid lines: exact valid count and a HyperLogLog++ distinct-point estimate."""
    points = parse_point_lines(lines)
    return points.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_valid"),
        F.approx_count_distinct(normalized_zero(F.col("features")), rsd).cast("bigint").alias("n_distinct_approx"),
    )


def read_point_lines(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """Reads a folder of text point files as (file_path, line_no, line) rows.

    ``file_path`` is ``<dataset>/<file name>``; ``line_no`` is the 1-based line
    number inside its file.  Line numbers need the lines of a file in order, so
    each file is read whole by one task (``wholetext``); point files are written
    in many modest parts, never as one huge file.
    """
    name = dataset if dataset is not None else path.rstrip("/").rsplit("/", 1)[-1]
    files = (
        spark.read.option("wholetext", "true")
        .text(path)
        .select(F.col("value"), F.col("_metadata.file_name").alias("_file"))
        .filter(F.col("value") != "")
    )
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    exploded = files.select(
        F.concat(F.lit(name + "/"), F.col("_file")).alias("file_path"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    )
    return exploded.select("file_path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def read_lines_by_content(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text file, or of all files below a folder, with an ``id`` made from their content: ``<number>:<line>``.

    Identical lines are numbered from 0, whichever files they are in, so renaming, splitting, merging or reordering
    files changes nothing.  Lines end at LF, CR LF or CR, and large files are read in parts.  Copies are counted first
    and numbered in stretches, so a line repeated any number of times stays spread over tasks.
    """
    counted = spark.read.option("recursiveFileLookup", "true").text(path).groupBy(F.col("value").alias("line")).agg(F.count("*").alias("n"))
    stretches = counted.select("line", "n", F.explode(F.expr(f"sequence(0L, (n - 1) DIV {_STRETCH})")).alias("stretch"))
    numbers = F.expr(f"sequence(stretch * {_STRETCH}, least(n, (stretch + 1) * {_STRETCH}) - 1)")
    numbered = stretches.repartition("line", "stretch").select("line", F.explode(numbers).alias("number"))
    return numbered.select(F.concat(F.col("number").cast("string"), F.lit(":"), "line").alias("id"), "line")


def format_point(features: Column) -> Column:
    """Coordinates joined by commas, each written so it parses back to the same double."""
    return F.array_join(F.transform(features, lambda x: x.cast("string")), ",")


def write_points_text(points: DataFrame, path: str, num_files: int | None = None) -> None:
    """Writes one headerless line per point.

    Spark renders a double with the shortest text that reads back to the same
    value, so a write-then-read round trip is exact.
    """
    lines = points.select(format_point(F.col("features")).alias("value"))
    if num_files is not None:
        lines = lines.repartition(num_files)
    lines.write.mode("errorifexists").option("maxRecordsPerFile", LINES_PER_FILE).text(path)
