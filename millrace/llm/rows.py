"""Rows of a documents table: keys that tell them apart, and columns along for the ride."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of id and text, which tell rows apart even where
    an id is missing or used twice; equal rows share them and their result."""
    return docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "row_check": F.hash("text", "doc_id")})


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    Spark does so when the driver collects garbage, which can take longer than a
    job with several large shuffles has disk for.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def map_texts(docs: DataFrame, function, other_columns: str) -> DataFrame:
    """Run ``function`` over frames of ``doc_id`` and ``text``; it returns ``doc_id``
    and ``other_columns``.

    Ids travel as text, because pandas would turn whole numbers next to a NULL into
    fractions and lose digits of large ones.
    """
    kind = docs.schema["doc_id"].dataType
    found = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        function, f"doc_id string, {other_columns}")
    return found.select(F.col("doc_id").cast(kind).alias("doc_id"), *found.columns[1:])


def carried(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``doc_id`` and ``text`` with all other columns packed into one, and a function
    that unpacks them again.

    Operators add columns of their own; this keeps those from clashing with the
    table's, whatever its columns are called.
    """
    rest = [f"`{name}`" for name in docs.columns if name != "text"]

    def unpacked(result: DataFrame) -> DataFrame:
        return result.select(*(F.col("text") if name == "text" else F.col("own_columns").getField(name).alias(name)
                               for name in docs.columns))
    packed = docs.select("doc_id", "text", F.struct(*rest).alias("own_columns"))
    return packed, unpacked
