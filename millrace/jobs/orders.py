"""Ready-to-run order upsert jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds
``order_files.parquet`` (landed CSV files as lines) and ``order_book.parquet``
(the order table before the load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.maintenance import compare_tables
from millrace.plans import orders as O
from millrace.plans.saved_queries import run_requests
from millrace.session import run_folder
from millrace.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_files")


def _book(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_book")


def read_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of the landed order files, typed by position."""
    return O.order_rows(_files(spark, root), keep_lineage=False)


def staged_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The order table after staging and merging every landed file."""
    run = O.run_staged_upsert(spark, _files(spark, root), _book(spark, root),
                              run_folder(spark, "staged-upsert"))
    return run.table


def compare_loaded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Orders added, removed or changed by the upsert."""
    book = _book(spark, root)
    after = O.merged_orders(book, _files(spark, root))
    return compare_tables(book, after, O.ORDER_KEY)


def order_upsert_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows read, NULL keys, inserts, updates, table size."""
    return O.upsert_audit(_book(spark, root), _files(spark, root))


def saved_query_runner(spark: SparkSession, root: str) -> DataFrame:
    """Run each stored-query request over the order tables and report its
    outcome: status, rows returned and message."""
    _files(spark, root).createOrReplaceTempView("order_files")
    _book(spark, root).createOrReplaceTempView("order_book")
    return run_requests(spark, read_table(spark, root, "saved_queries"), read_table(spark, root, "query_requests"),
                        run_folder(spark, "saved-queries"))
