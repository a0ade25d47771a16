"""From raw documents to packed training sequences, in stages that each hand on a written table.

``run`` applies all stages to the table of documents.  A stage takes (spark, docs, tables_dir); all but
the last return documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.llm import jaccard_join, language_profiles, packing, personal_data, repeated_passages
from farcover.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose language can be told; those without a letter go.

    Where no document with a letter has a label in ``lang``, no language can be learned, and all documents with a letter stay.
    """
    config.ship_package(spark)
    profiles = language_profiles.train_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_profiles.identify_languages(docs.withColumnsRenamed({"lang_pred": "__lang_pred", "score": "__score"}), profiles)
    kept = judged.where(F.col("lang_pred") != language_profiles.UNDETERMINED).drop("lang_pred", "score")
    return kept.withColumnsRenamed({"__lang_pred": "lang_pred", "__score": "score"})


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near-duplicates.

    Ids may repeat or be null: a document is known by its id and text together, and rows that share both count as one.
    """
    config.ship_package(spark)
    columns = [f"`{c}`" for c in docs.columns]
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    classes = jaccard_join.near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("__key"), "class_id").agg(F.count("*").alias("rows")).checkpoint()
    ids = keyed.groupBy("__key").agg(F.min("doc_id").alias("id"))
    smallest = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "__key", "rows")).alias("kept")
    kept = classes.join(ids, "__key").groupBy("class_id").agg(smallest).select("kept.__key", "kept.rows").checkpoint()
    spare = classes.select("__key").join(kept, "__key", "left_anti")
    repeated = kept.where("rows > 1").select("__key")
    if repeated.isEmpty():
        return keyed.join(spare, "__key", "left_anti").select(*columns)
    single = keyed.join(spare.union(repeated), "__key", "left_anti")
    return single.unionByName(keyed.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])).select(*columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; a document of which nothing is left goes."""
    config.ship_package(spark)
    cut = repeated_passages.remove_repeated_passages(docs).where("n_removed = 0 OR kept != ''")
    return _with_text(docs, cut, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts a label in place of each piece of personal data."""
    redacted = personal_data.redact(docs)
    return _with_text(docs, redacted, F.col("text"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    config.ship_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def _with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """``changed`` with the columns of ``docs``, where ``n_chars`` follows the new text."""
    values = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return changed.select(*(values.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages in turn to ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = config.new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
