"""Ready-to-run trade-report feed jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds
``feed_lines.parquet`` (delivered files as lines) and, for the path jobs,
``order_files.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.paths import split_uri
from millrace.plans import feed_load as L
from millrace.session import run_folder
from millrace.sources.feed import TYPED_COLUMNS, record_key
from millrace.sources.tables import read_table

TARGET_COLUMNS = TYPED_COLUMNS + ["asset_class", "record_key"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def _parsed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    catalog, parsed = L.parse_and_check(_lines(spark, root))
    return catalog, parsed


def _records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records for a job that reads them once: nothing is stored in between."""
    return L.parse_feed(_lines(spark, root)).parsed


def feed_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivery and return the final per-asset-class target."""
    run = L.run_feed_load(spark, _lines(spark, root), run_folder(spark, "feed-load"))
    return run.target.select(*TARGET_COLUMNS)


def feed_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Asset class, submitter and file date parsed from each delivery name."""
    c = L.catalog_deliveries(_lines(spark, root))
    return c.select("file_path", "base_name", "matched", "asset_class", "submitter_id",
                    "file_date", "file_group")


def feed_file_routes(spark: SparkSession, root: str) -> DataFrame:
    """Target table, staged name and path, and archive path per delivery."""
    c = L.catalog_deliveries(_lines(spark, root)).where("matched")
    return c.select("file_path", "target_table", "staged_name", "staged_path", "archive_path")


def feed_layout_detect(spark: SparkSession, root: str) -> DataFrame:
    """Layout of each delivery from its header width, and what it lacks."""
    c = L.catalog_deliveries(_lines(spark, root))
    return c.select("file_path", "header_fields", "layout", "missing_fields", "n_records")


def feed_typed_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that fits its header, typed and aligned to the newest layout."""
    return _records(spark, root).where("fits").select(*TYPED_COLUMNS)


def feed_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business hash key of every typed record."""
    return _records(spark, root).where("fits").select("file_path", "line_no", record_key().alias("record_key"))


def feed_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every fault found while loading, by file, line and column."""
    return L.load_errors(_records(spark, root))


def feed_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Faulty records as delivered, once per fault."""
    return L.rejected_rows(_records(spark, root))


def feed_slice_replace(spark: SparkSession, root: str) -> DataFrame:
    """Final target after every applicable delivery replaced its slice."""
    catalog, parsed = _parsed(spark, root)
    return L.slice_rows(parsed, catalog).select("file_path", "line_no", *L.SLICE)


def product_dimension_insert(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension grown from an empty start by the deliveries."""
    catalog, parsed = _parsed(spark, root)
    return L.product_dimension(parsed, catalog)


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Parent and child lineage rows per delivery."""
    return L.file_audit(L.catalog_deliveries(_lines(spark, root)))


def feed_count_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Staged against written record counts per applicable delivery."""
    return L.run_feed_load(spark, _lines(spark, root), run_folder(spark, "feed-counts")).counts


def feed_load_by_slice_partition(spark: SparkSession, root: str) -> DataFrame:
    """The target stored as one partition per slice, rewriting only delivered slices."""
    catalog, parsed = _parsed(spark, root)
    return L.replace_slice_partitions(parsed, catalog, run_folder(spark, "feed-slices"))


def trade_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trades, notional, cleared trades and counterparties per currency."""
    catalog, parsed = _parsed(spark, root)
    return L.trade_activity(L.final_target(parsed, catalog))


def feed_load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One success or failure message per delivery."""
    catalog, parsed = _parsed(spark, root)
    return L.load_outcomes(catalog, parsed)


def feed_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries and final rows per loaded slice."""
    catalog, parsed = _parsed(spark, root)
    return L.slice_counts(catalog, parsed)


def purge_feed_slice(spark: SparkSession, root: str, asset_class: str = "IR",
                     submitter: str = "SUBA", year: int = 2024) -> DataFrame:
    """The final target without the chosen slices (one asset class and
    submitter, every file date of one year)."""
    catalog, parsed = _parsed(spark, root)
    rows = L.slice_rows(parsed, catalog).select("file_path", "line_no", *L.SLICE)
    cond = ((F.col("asset_class") == asset_class) & (F.col("submitter_id") == submitter)
            & F.col("file_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    return L.purge_slices(rows, cond)


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that landed late or corrected an earlier one."""
    return L.late_deliveries(L.catalog_deliveries(_lines(spark, root)))


def _all_paths(spark: SparkSession, root: str) -> DataFrame:
    return (_lines(spark, root).select("file_path")
            .unionByName(read_table(spark, root, "order_files").select("file_path"))
            .distinct())


def split_object_paths(spark: SparkSession, root: str) -> DataFrame:
    """Top folder, folder, base name, stem and extension of every stored path."""
    parts = split_uri("file_path")
    return _all_paths(spark, root).select(F.col("file_path").alias("path"),
                                          *[c.alias(k) for k, c in parts.items()])


def plan_copy_names(spark: SparkSession, root: str) -> DataFrame:
    """Copy manifest flattening delivery paths into one folder."""
    from millrace.operators.files import plan_flat_names
    paths = _lines(spark, root).select(F.col("file_path").alias("path")).distinct()
    return plan_flat_names(paths, "path")


def feed_submitter_quality(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, corrections, records and rejects per submitter, asset
    class and month, to watch which submitters send faulty or corrected
    files."""
    catalog, _ = _parsed(spark, root)
    return L.submitter_quality(catalog)
