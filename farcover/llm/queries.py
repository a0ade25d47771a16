"""Ready-made jobs of ``(spark, tables_dir)``, each an operator of this package over a whole table.

Long results (texts, token ids, vectors) are reduced to their digests here; the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farcover import config
from farcover.llm import collocations, jaccard_join, language_profiles, lexical_search, packing, personal_data, piece_encoding, repeated_passages, repeated_strings, vector_search
from farcover.sources.tables import read_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    config.ship_package(spark)
    return read_table(spark, tables_dir, name)


def _fold(docs: DataFrame, folds: int) -> Column:
    """A document's fold, by a checksum of its id; null ids fall in fold 0."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string").cast("binary")) % folds, F.lit(0))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each text's SentencePiece ids and of the text they decode to, and the bytes that the pieces' spans cover."""
    encoded = piece_encoding.encode_pieces(_table(spark, tables_dir, "documents"))
    covered = F.when(F.size("ids") > 0, F.element_at("ends", -1) - F.get("starts", F.lit(0))).otherwise(0)
    return piece_encoding.decode_pieces(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        covered.cast("long").alias("covered_bytes"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", (_fold(docs, 4) == 2).alias("held_out"))
    profiles = language_profiles.train_profiles(docs.where("NOT held_out"))
    return language_profiles.identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words that an earlier one holds are cut."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = vector_search.quantised(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = vector_search.nearest_by_inner_product(vectors, F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"size(filter(stated, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("stated"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and how many other texts it is linked to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its terms."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, tables_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every string of 200 bytes that occurs more than once is cut, wherever it stands."""
    cut = repeated_strings.remove_repeated_strings(_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
