"""Ready-to-run month-end report jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds
``margin_positions.parquet`` and ``firm_snapshots.parquet``, and returns the
result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import dates as D
from millrace.operators import aggregates as A
from millrace.operators import positions as P
from millrace.operators.rankings import top_groups, top_rows
from millrace.plans import concentration as C
from millrace.session import run_folder
from millrace.sources.tables import read_table


def _positions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "margin_positions")


def _firms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "firm_snapshots")


def _eligible(spark: SparkSession, root: str) -> DataFrame:
    return P.filter_eligible(P.classify_positions(_positions(spark, root)))


def concentration_report(spark: SparkSession, root: str) -> DataFrame:
    """The month-end report for every month the positions cover."""
    positions = _positions(spark, root)
    dates = C.report_dates_covering(positions)
    return C.concentration_report(positions, _firms(spark, root), dates)


def concentration_report_formatted(spark: SparkSession, root: str,
                                   as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """The report as published for readers: a CSV file, read back as text."""
    return C.publish_report(concentration_report(spark, root), run_folder(spark, "published"), as_of)


def firm_name_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods during which each firm carried each reporting name."""
    return P.name_periods(_firms(spark, root))


def classify_positions(spark: SparkSession, root: str) -> DataFrame:
    """Every position row with origin, segment group and margin owed."""
    return (P.classify_positions(_positions(spark, root))
            .select(*P.POSITION_COLUMNS, "origin", "segment", "tm"))


def eligible_positions(spark: SparkSession, root: str) -> DataFrame:
    """The position rows the report counts, on every date."""
    return _eligible(spark, root).select(*P.POSITION_COLUMNS, "origin", "segment", "tm")


def report_venue_positions(spark: SparkSession, root: str) -> DataFrame:
    """Positions of the venues the report draws on, one of them only outside
    futures/options and FX."""
    return P.filter_venues(_positions(spark, root), ["NCLR", "ATCC", "PCHX", "EUCP", "SXCC", "MRDN"],
                           conditional="LNCH", excluded_segments=["FuturesOptions", "FX"])


def positions_with_parent(spark: SparkSession, root: str) -> DataFrame:
    """Eligible positions with the parent name of the same date's snapshot."""
    return (C.eligible_with_names(_positions(spark, root), _firms(spark, root))
            .select("report_date", "venue", "market_segment", "firm_id", "origin", "tm", "name"))


def _name_sums_all_dates(spark: SparkSession, root: str) -> DataFrame:
    return C.name_sums(C.eligible_with_names(_positions(spark, root), _firms(spark, root)))


def firm_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date and parent name: customer futures/options, swaps and total."""
    return C.firm_customer_totals(_name_sums_all_dates(spark, root))


def top5_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the share of customer margin held by the five largest names."""
    totals = C.firm_customer_totals(_name_sums_all_dates(spark, root))
    return (C.top5_shares(totals).withColumnRenamed("report_date", "date")
            .select("date", "fo_top5", "swaps_top5", "total_top5"))


def segment_origin_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per date: segment-by-origin sums, segment totals and grand total."""
    return (C.segment_origin_totals(_name_sums_all_dates(spark, root))
            .withColumnRenamed("report_date", "date"))


def firm_rank_mask(spark: SparkSession, root: str) -> DataFrame:
    """Per date and name: the three customer measures, their positions and
    the values kept for the top five."""
    totals = C.firm_customer_totals(_name_sums_all_dates(spark, root))
    return (C.firm_rank_mask(totals).withColumnRenamed("report_date", "date")
            .select("date", "name", "cfo", "cswaps", "ctot", "fo_pos", "swaps_pos", "tot_pos",
                    "fo_sel", "swaps_sel", "tot_sel"))


def segment_venue_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Frequency table of eligible rows by segment and venue per date."""
    return A.frequency_table(_eligible(spark, root), ["report_date"], ["market_segment", "venue"])


def origin_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per date and segment group: customer and house margin side by side."""
    return A.pivot_sum(_eligible(spark, root), ["report_date", "segment"], "origin", ["C", "H"],
                       "tm", {"C": "c", "H": "h"})


def daily_margin_totals(spark: SparkSession, root: str) -> DataFrame:
    """Several margin measures summed per report date over eligible rows."""
    ms = F.col("market_segment")
    return A.conditional_sums(_eligible(spark, root), ["report_date"], {
        "fo": (ms == "FuturesOptions", "tm"),
        "swaps": (ms.isin("IRS", "CDS"), "tm"),
        "customer": (F.col("origin") == "C", "tm"),
        "house": (F.col("origin") == "H", "tm"),
        "total": (F.lit(True), "tm"),
    }, zero_fill=True, count="n_rows")


def top_firms_per_segment(spark: SparkSession, root: str) -> DataFrame:
    """Per date and segment group, the five firms (by the rows' own firm
    name) with the most customer margin."""
    e = _eligible(spark, root).where((F.col("origin") == "C") & F.col("firm_name").isNotNull())
    top = top_groups(e, ["report_date", "segment"], "firm_name", "tm", 5)
    return top.select("report_date", "segment", "rank", "firm_name",
                      F.col("margin").cast("decimal(38,2)").alias("margin"))


def top_position_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the five single eligible rows with the largest margin."""
    top = top_rows(_eligible(spark, root), ["report_date"], "tm",
                   ["firm_id", "venue", "market_segment", "segregation_type"], 5)
    return top.select("report_date", "rank", "venue", "market_segment", "firm_id", "origin", "tm")


def month_end_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """The last Monday-to-Friday of every month the positions cover."""
    return D.month_end_weekdays(D.date_bounds(_positions(spark, root), "report_date"))


def business_day_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every weekday between the first and last position date, flagged for
    month end and for whether positions exist on it."""
    positions = _positions(spark, root)
    days = D.business_days(D.date_bounds(positions, "report_date"))
    present = positions.select(F.col("report_date").alias("date")).distinct() \
        .withColumn("has_rows", F.lit(True))
    return (days.join(present, "date", "left")
            .select("date", F.year("date").alias("year"), F.month("date").alias("month"),
                    D.iso_weekday("date").alias("weekday"),
                    (F.col("date") == D.last_weekday_of_month("date")).alias("is_month_end"),
                    F.coalesce("has_rows", F.lit(False)).alias("has_rows")))


def firm_snapshot_on_date(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Firm reference rows dated on the month-end weekdays of ``year``."""
    dates = C.month_end_dates(dt.date(year, 1, 1), dt.date(year, 12, 31))
    return P.snapshot_on_dates(_firms(spark, root), dates)


def unmatched_position_firms(spark: SparkSession, root: str) -> DataFrame:
    """Eligible month-end positions whose firm has no reference row that day."""
    positions = _positions(spark, root)
    dates = C.report_dates_covering(positions)
    eligible = P.filter_eligible(P.classify_positions(P.positions_on_dates(positions, dates)))
    snaps = P.snapshot_on_dates(_firms(spark, root), dates)
    keys = snaps.select(F.col("snapshot_date").alias("report_date"), "venue", "firm_id")
    unmatched = eligible.join(keys, ["report_date", "venue", "firm_id"], "left_anti")
    grouped = unmatched.groupBy("report_date", "venue", "firm_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("tm").cast("decimal(38,2)").alias("tm"))
    snap_dates = (snaps.select(F.col("snapshot_date").alias("report_date")).distinct()
                  .withColumn("date_has_snapshot", F.lit(True)))
    return (grouped.join(snap_dates, "report_date", "left")
            .select("report_date", "venue", "firm_id", "n_rows", "tm",
                    F.coalesce("date_has_snapshot", F.lit(False)).alias("date_has_snapshot")))


def concentration_share_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-end top-five shares next to their change since the previous
    reported month-end (NULL for the first).  The window runs over the
    report itself: one row per month."""
    from pyspark.sql import Window

    shares = concentration_report(spark, root).select("date", "fo_top5", "swaps_top5",
                                                      "total_top5")
    w = Window.orderBy("date")
    return shares.select("*", *[(F.col(c) - F.lag(c).over(w)).alias(f"{c}_change")
                                for c in ("fo_top5", "swaps_top5", "total_top5")])


def excluded_positions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month and reason, the position rows the report leaves out and
    their margin owed, to reconcile report totals with the raw positions.
    One partial aggregate over the classified rows."""
    classified = P.classify_positions(_positions(spark, root))
    reason = P.exclusion_reason()
    return (classified.select(F.trunc("report_date", "month").alias("month"),
                              reason.alias("reason"), "tm")
            .where(F.col("reason").isNotNull())
            .groupBy("month", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("tm").cast("decimal(38,2)").alias("tm")))
