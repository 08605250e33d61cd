"""Ready-to-run jobs over a folder of tables, one per operator.

Each takes (spark, folder) and covers the whole table.  They return compact
digests; the operators themselves return texts, spans, records and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    chat, decontamination, importance, jaccard_join, packing, personal_data, quality_rules, repeated_text,
    token_counts, vector_range_join, warc_store,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 10-word passages of benchmark items."""
    found = decontamination.contamination(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(table(spark, folder, "documents"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's side, with training masks."""
    return chat.perspectives(table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return jaccard_join.near_duplicate_groups(table(spark, folder, "documents"), gram_words=3, percent=90)


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without text that an earlier one has."""
    return repeated_text.without_repeats(table(spark, folder, "documents")).drop("kept")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents")))


def edited_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts before and after repeated lines are dropped."""
    return token_counts.count_edited(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs))
    counts = [F.size(F.filter("base_spans", personal_data.of_kind(kind))).cast("bigint").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archive's records back."""
    archive = warc_store.write_archive(table(spark, folder, "pages"))
    return warc_store.read_index(spark, archive)


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the sample takes it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = importance.fit(docs, table(spark, folder, "labels"))
    return importance.classify(docs, model).drop("text")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return vector_range_join.similar_vectors(table(spark, folder, "embeddings"), cosine=0.98)
