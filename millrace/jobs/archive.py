"""Ready-to-run de-duplication jobs over the futures position archive.

Each function takes ``(spark, root)`` where ``root`` holds
``futures_archive.parquet``.  Removal jobs write their deletion log, new
table version and run log below the session's checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import literal_calendar
from millrace.operators.dedup import business_key, duplicate_positions, group_sizes, key_hash
from millrace.operators.rankings import market_shares
from millrace.plans.archive_dedup import (
    DedupRun, dedup_stored_months, remove_duplicates, run_dedup, store_by_month,
)
from millrace.session import run_folder
from millrace.sources.tables import read_table

# The run's parameters: a month-grain range over the whole archive history,
# a mid-month day-grain range, and the run clock.
MONTH_RANGE = (dt.date(2023, 1, 1), dt.date(2025, 6, 30))
DAY_RANGE = (dt.date(2024, 2, 10), dt.date(2024, 3, 20))
RUN_CLOCK = dt.datetime(2025, 7, 1, 0, 0, 0)
# Load ids per ranking range when numbering key groups: bounds the rows of
# one hot key that a single task ranks.
ID_BUCKET_WIDTH = 1 << 16


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "futures_archive")


def _monthly_run(spark: SparkSession, root: str, collated: bool = False) -> DedupRun:
    label = "archive-dedup-collated" if collated else "archive-dedup"
    return run_dedup(spark, _archive(spark, root), run_folder(spark, label), "report_date",
                     MONTH_RANGE[0], MONTH_RANGE[1], "month", RUN_CLOCK,
                     ignore_case_and_trailing_blanks=collated)


def archive_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The archive after removing re-loaded copies over the whole range."""
    return _monthly_run(spark, root).table


def archive_deletion_log(spark: SparkSession, root: str) -> DataFrame:
    """Every row the monthly de-duplication removes, stamped with the run clock."""
    return _monthly_run(spark, root).deletion_log


def dedup_run_log(spark: SparkSession, root: str) -> DataFrame:
    """One run-log row per month of the de-duplication range."""
    return _monthly_run(spark, root).run_log


def archive_dedup_collated(spark: SparkSession, root: str) -> DataFrame:
    """De-duplication treating text equal up to case and trailing blanks."""
    return _monthly_run(spark, root, collated=True).table


def archive_dedup_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The archive stored by month and de-duplicated in place: only months that lose
    rows are written again."""
    archive = _archive(spark, root)
    folder = run_folder(spark, "archive-by-month")
    store_by_month(archive, f"{folder}/table", "report_date")
    return dedup_stored_months(spark, f"{folder}/table", archive.schema, folder, "report_date", *MONTH_RANGE,
                               RUN_CLOCK, "monthly-dedup").table


def archive_dedup_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Day-grain de-duplication of a mid-month range, summarised per day."""
    archive = _archive(spark, root)
    lo, hi = DAY_RANGE
    run = run_dedup(spark, archive, run_folder(spark, "archive-dedup-daily"), "report_date",
                    lo, hi, "day", RUN_CLOCK)
    days = literal_calendar(spark, lo, hi, "day", "day")
    rows = (archive.where(F.col("report_date").between(F.lit(lo), F.lit(hi)))
            .groupBy(F.col("report_date").alias("day")).agg(F.count(F.lit(1)).alias("rows_in_day")))
    removed = (run.deletion_log.groupBy(F.col("report_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("duplicates_found")))
    out = days.join(rows, "day", "left").join(removed, "day", "left")
    rows_in_day = F.coalesce("rows_in_day", F.lit(0)).cast("bigint")
    dups = F.coalesce("duplicates_found", F.lit(0)).cast("bigint")
    return out.select("day", rows_in_day.alias("rows_in_day"), dups.alias("duplicates_found"),
                      (rows_in_day - dups).alias("survivors"))


def archive_duplicate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every archive row's position within its key group, latest load first."""
    archive = _archive(spark, root)
    return duplicate_positions(archive, business_key(archive, ("id",)), "id",
                               bucket_width=ID_BUCKET_WIDTH)


def archive_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month and reporting firm: rows, re-loaded copies and duplicate groups.

    Two partial aggregates, no window: key groups first, then months.
    """
    archive = _archive(spark, root).where(F.col("report_date").isNotNull())
    groups = group_sizes(archive, business_key(archive, ("id",)))
    return (groups.groupBy(F.trunc("report_date", "month").alias("month"), "reporting_firm_id")
            .agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("dup_rows"),
                 F.count(F.when(F.col("n") > 1, F.lit(1))).alias("dup_groups"))
            .withColumn("dup_share", F.col("dup_rows") / F.col("n_rows")))


def market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Daily open positions per futures market, counting re-loaded copies once, with
    the share of the five largest traders on the long and on the short side."""
    kept = remove_duplicates(_archive(spark, root), "report_date", *MONTH_RANGE).survivors
    return market_shares(kept)


# HyperLogLog sketch size (log2 of its buckets): about 0.8% relative error.
HLL_LG_CONFIG_K = 14


def approx_duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month: exact rows and a HyperLogLog estimate of distinct keys.

    One pass with a fixed-size sketch per month (combined map-side, so no
    rows are shuffled); the sketches are compact binary values that could
    be stored and merged with later months' sketches.
    """
    archive = _archive(spark, root).where(F.col("report_date").isNotNull())
    keys = business_key(archive, ("id",))
    sketch = F.hll_sketch_agg(key_hash(archive, keys), HLL_LG_CONFIG_K)
    return (archive.groupBy(F.trunc("report_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(sketch).cast("double").alias("approx_keys"))
            .withColumn("approx_dup_share", F.lit(1.0) - F.col("approx_keys") / F.col("n_rows")))
