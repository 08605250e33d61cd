"""Steps over daily margin positions: classify, filter, attach parent names.

Positions are the large input of the month-end report.  Every step here is
narrow (a projection or filter) except :func:`attach_parent_names`, whose
lookup side is one row per (snapshot date, venue, firm, name) of the firm
reference data restricted to the dates being reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import is_blank

# Clearing venues whose positions the report counts, per exact market segment.
REPORT_VENUES: dict[str, tuple[str, ...]] = {
    "FuturesOptions": ("NCLR", "PCHX", "EUCP"),
    "IRS": ("NCLR", "LNCH", "MRDN"),
    "CDS": ("NCLR", "ATCC", "PCHX", "SXCC"),
}

# Market segments grouped into the report's two segment groups.
SEGMENT_GROUPS: dict[str, str] = {"FuturesOptions": "FO", "IRS": "Swaps", "CDS": "Swaps"}

POSITION_COLUMNS = ["report_date", "venue", "market_segment", "firm_id", "firm_name"]


def origin_of(segregation_type: Column | str = "segregation_type") -> Column:
    """'C' (customer) when the segregation type starts with 'C', else 'H'.

    The test is case-sensitive and a NULL type is house margin.
    """
    c = F.col(segregation_type) if isinstance(segregation_type, str) else segregation_type
    return F.when(c.startswith("C"), F.lit("C")).otherwise(F.lit("H"))


def segment_of(market_segment: Column | str = "market_segment",
               groups: Mapping[str, str] = SEGMENT_GROUPS) -> Column:
    """Segment group of an exact market segment name, NULL when unknown."""
    c = F.col(market_segment) if isinstance(market_segment, str) else market_segment
    expr = None
    for seg, group in groups.items():
        expr = (F.when(c == seg, F.lit(group)) if expr is None
                else expr.when(c == seg, F.lit(group)))
    return expr


def classify_positions(positions: DataFrame) -> DataFrame:
    """Add origin, segment group and tm (margin owed, positive) to every row.

    No row is dropped; ``tm`` is ``-total_margin`` and stays NULL when the
    margin is NULL.
    """
    return positions.select(
        "*",
        origin_of("segregation_type").alias("origin"),
        segment_of("market_segment").alias("segment"),
        (-F.col("total_margin")).alias("tm"),
    )


def venue_rule(venues_by_segment: Mapping[str, Sequence[str]] = REPORT_VENUES) -> Column:
    """True when the row's venue is allowed for its exact market segment."""
    checks = [(F.col("market_segment") == seg) & F.col("venue").isin(list(venues))
              for seg, venues in venues_by_segment.items()]
    return reduce(lambda a, b: a | b, checks)


def filter_eligible(classified: DataFrame,
                    venues_by_segment: Mapping[str, Sequence[str]] = REPORT_VENUES) -> DataFrame:
    """Rows the report counts: an allowed venue for one of the known
    segments, and margin owed above zero."""
    return classified.where((F.col("tm") > 0) & venue_rule(venues_by_segment))


def filter_venues(df: DataFrame, allowed: Sequence[str], conditional: str | None = None,
                  excluded_segments: Sequence[str] = ()) -> DataFrame:
    """Keep listed venues, plus ``conditional`` outside ``excluded_segments``.

    A missing segment passes the exclusion.
    """
    keep = F.col("venue").isin(list(allowed))
    if conditional is not None:
        outside = ~F.coalesce(F.col("market_segment").isin(list(excluded_segments)), F.lit(False))
        keep = keep | ((F.col("venue") == conditional) & outside)
    return df.where(keep)


def parent_names(firms: DataFrame) -> DataFrame:
    """Distinct parent names per (date, venue, firm).

    The name is the parent name, or the legal name when the parent is NULL or
    blank, with trailing blanks removed.  A firm with two names on a date
    gives two rows.
    """
    name = F.rtrim(F.when(is_blank("parent_name"), F.col("legal_name"))
                   .otherwise(F.col("parent_name")))
    return (firms.select(F.col("snapshot_date").alias("report_date"), "venue", "firm_id",
                         name.alias("name"))
            .distinct())


def attach_parent_names(positions: DataFrame, names: DataFrame) -> DataFrame:
    """Left join positions to parent names on (date, venue, firm).

    A row repeats once per name, and a firm without a reference row on that
    date gets one NULL name.  The lookup is left to adaptive execution: it is
    broadcast when its runtime size is under the broadcast threshold and
    shuffled otherwise.
    """
    return positions.join(names, ["report_date", "venue", "firm_id"], "left")


def snapshot_on_dates(firms: DataFrame, dates: Sequence) -> DataFrame:
    """Firm reference rows dated exactly on one of ``dates``.

    The dates are a short literal list, so the filter reaches the Parquet
    scan and skips row groups (and partitions, when the table is partitioned
    by snapshot date).
    """
    return firms.where(F.col("snapshot_date").isin(list(dates)))


def positions_on_dates(positions: DataFrame, dates: Sequence) -> DataFrame:
    """Positions dated on one of ``dates``; the filter is pushed to the scan."""
    return positions.where(F.col("report_date").isin(list(dates)))


def exclusion_reason(venues_by_segment: Mapping[str, Sequence[str]] = REPORT_VENUES) -> Column:
    """Why a classified row is left out of the report, first reason first:
    'no_margin' (NULL), 'not_owed' (margin owed not above zero),
    'unknown_segment' (no rule for the exact segment), 'venue_not_allowed';
    NULL for rows the report counts."""
    known = F.col("market_segment").isin(list(venues_by_segment))
    return (F.when(F.col("tm").isNull(), F.lit("no_margin"))
            .when(F.col("tm") <= 0, F.lit("not_owed"))
            .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_segment"))
            .when(~venue_rule(venues_by_segment), F.lit("venue_not_allowed")))


def name_periods(firms: DataFrame) -> DataFrame:
    """Unbroken periods during which a firm carried a reporting name.

    A period spans successive snapshot dates of the whole table, so a month without any
    snapshot is no gap.  Numbering the dates needs one row per date only.
    """
    names = parent_names(firms).where("report_date is not null")
    dates = names.select("report_date").distinct()
    calendar = dates.select("report_date", F.row_number().over(Window.orderBy("report_date")).alias("_n"),
                            F.max("report_date").over(Window.partitionBy()).alias("_last"))
    named = ["venue", "firm_id", "name"]
    steady = F.col("_n") - F.row_number().over(Window.partitionBy(*named).orderBy("_n"))
    return (names.join(calendar, "report_date").withColumn("_run", steady)
            .groupBy(*named, "_run")
            .agg(F.min("report_date").alias("valid_from"), F.max("report_date").alias("valid_to"),
                 F.count(F.lit(1)).alias("snapshots"),
                 (F.max("report_date") == F.max("_last")).alias("is_current"))
            .drop("_run"))
