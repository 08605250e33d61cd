"""Month-end cleared-margin concentration report.

For every reported date: customer and house margin per segment (CDS, IRS,
futures/options), segment and grand totals, and the share of customer margin
held by the five largest parent firms in futures/options, swaps and overall.

Plan shape: positions are read only for the report dates (the date list is a
short literal, pushed to the Parquet scan), classified and filtered in one
narrow stage, joined to the firm-name lookup of the same dates, and reduced by
ONE shuffle to one row per (date, parent name) carrying every conditional
sum.  Rankings, shares and per-date totals all run on that much smaller
result, so a date or a firm holding a third of all rows costs only map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import sum_skip_nulls
from millrace.operators.positions import (
    attach_parent_names, classify_positions, filter_eligible, parent_names,
    positions_on_dates, snapshot_on_dates,
)
from millrace.operators.rankings import rank_and_mask, top_n_share

REPORT_COLUMNS = ["date", "total", "futures", "cds", "irs", "fo_c", "fo_h", "cds_c", "cds_h",
                  "irs_c", "irs_h", "fo_top5", "swaps_top5", "total_top5"]

REPORT_SCHEMA = ("date DATE, total DECIMAL(38,2), futures DECIMAL(38,2), cds DECIMAL(38,2), "
                 "irs DECIMAL(38,2), fo_c DECIMAL(38,2), fo_h DECIMAL(38,2), "
                 "cds_c DECIMAL(38,2), cds_h DECIMAL(38,2), irs_c DECIMAL(38,2), "
                 "irs_h DECIMAL(38,2), fo_top5 DOUBLE, swaps_top5 DOUBLE, total_top5 DOUBLE")



def _dec(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("tm")))


def eligible_with_names(positions: DataFrame, firms: DataFrame,
                        dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Eligible, classified positions with their parent names.

    With ``dates`` both inputs are restricted to those dates at the scan.
    """
    if dates is not None:
        positions = positions_on_dates(positions, dates)
        firms = snapshot_on_dates(firms, dates)
    eligible = filter_eligible(classify_positions(positions))
    return attach_parent_names(eligible, parent_names(firms))


def name_sums(enriched: DataFrame) -> DataFrame:
    """One row per (date, name) with every conditional margin sum the report
    needs.  This is the report's only shuffle of position rows."""
    ms = F.col("market_segment")
    _CUSTOMER, _HOUSE = F.col("origin") == "C", F.col("origin") == "H"
    _FO, _IRS, _CDS = ms == "FuturesOptions", ms == "IRS", ms == "CDS"
    return enriched.groupBy("report_date", "name").agg(
        _sum_if(_CUSTOMER & _FO).alias("cfo"),
        _sum_if(_CUSTOMER & (_IRS | _CDS)).alias("cswaps"),
        _sum_if(_CUSTOMER & _FO).alias("fo_c"),
        _sum_if(_HOUSE & _FO).alias("fo_h"),
        _sum_if(_CUSTOMER & _CDS).alias("cds_c"),
        _sum_if(_HOUSE & _CDS).alias("cds_h"),
        _sum_if(_CUSTOMER & _IRS).alias("irs_c"),
        _sum_if(_HOUSE & _IRS).alias("irs_h"),
        F.count(F.when(_CUSTOMER, F.lit(1))).alias("n_customer"),
    )


def firm_customer_totals(sums: DataFrame) -> DataFrame:
    """Per (date, name) with customer rows: futures/options, swaps and total."""
    return (sums.where(F.col("n_customer") > 0)
            .select("report_date", "name",
                    _dec(F.col("cfo")).alias("cfo"),
                    _dec(F.col("cswaps")).alias("cswaps"),
                    _dec(sum_skip_nulls("cfo", "cswaps")).alias("ctot")))


def firm_rank_mask(totals: DataFrame, n: int = 5) -> DataFrame:
    """Rank names per date on each customer measure, masking beyond ``n``.

    Ties go to the name in ascending order with a NULL name first.
    """
    tie = [F.col("name").asc_nulls_first()]
    ranked = totals
    for measure, short in (("cfo", "fo"), ("cswaps", "swaps"), ("ctot", "tot")):
        ranked = rank_and_mask(ranked, ["report_date"], measure, n, tie,
                               position=f"{short}_pos", selected=f"{short}_sel")
    return ranked


def top5_shares(totals: DataFrame, n: int = 5) -> DataFrame:
    """Per date, share of each customer measure held by its top ``n`` names."""
    ranked = firm_rank_mask(totals, n)
    return top_n_share(ranked, ["report_date"], {
        "fo_top5": ("cfo", "fo_sel"),
        "swaps_top5": ("cswaps", "swaps_sel"),
        "total_top5": ("ctot", "tot_sel"),
    })


def segment_origin_totals(sums: DataFrame) -> DataFrame:
    """Per date with a customer row: six segment-by-origin sums, three
    segment totals and the grand total, NULL-skipping throughout.

    The grand total keeps the report's bracket: ``cds + (irs + futures)``
    where the bracket is NULL when either part is.
    """
    per_date = sums.groupBy("report_date").agg(
        *[F.sum(c).alias(c) for c in ("fo_c", "fo_h", "cds_c", "cds_h", "irs_c", "irs_h")],
        F.sum("n_customer").alias("n_customer"))
    cds = sum_skip_nulls("cds_c", "cds_h")
    irs = sum_skip_nulls("irs_c", "irs_h")
    futures = sum_skip_nulls("fo_c", "fo_h")
    return (per_date.where(F.col("n_customer") > 0)
            .select("report_date",
                    _dec(cds).alias("cds"), _dec(irs).alias("irs"), _dec(futures).alias("futures"),
                    _dec(sum_skip_nulls(cds, irs + futures)).alias("total"),
                    *[_dec(F.col(c)).alias(c) for c in
                      ("cds_c", "cds_h", "irs_c", "irs_h", "fo_c", "fo_h")]))


def concentration_report(positions: DataFrame, firms: DataFrame,
                         dates: Sequence[dt.date]) -> DataFrame:
    """The 14-column report, one row per date of ``dates`` with customer rows.

    One pass: the (date, name) sums are ranked within each date and then
    reduced per date to both the segment totals and the top-five shares, so
    positions are scanned and shuffled once.  Names with house margin only
    rank after every customer value (their customer measures are NULL), so
    they never change a share.
    """
    sums = name_sums(eligible_with_names(positions, firms, dates))
    totals = sums.select("*", _dec(F.col("cfo")).alias("cfo_d"),
                         _dec(F.col("cswaps")).alias("cswaps_d"),
                         _dec(sum_skip_nulls("cfo", "cswaps")).alias("ctot")) \
        .drop("cfo", "cswaps").withColumnRenamed("cfo_d", "cfo") \
        .withColumnRenamed("cswaps_d", "cswaps")
    ranked = firm_rank_mask(totals)
    per_date = ranked.groupBy("report_date").agg(
        *[F.sum(c).alias(c) for c in ("fo_c", "fo_h", "cds_c", "cds_h", "irs_c", "irs_h")],
        F.sum("n_customer").alias("n_customer"),
        *[F.try_divide(F.sum(sel).cast("double"), F.sum(m).cast("double")).alias(out)
          for out, m, sel in (("fo_top5", "cfo", "fo_sel"), ("swaps_top5", "cswaps", "swaps_sel"),
                              ("total_top5", "ctot", "tot_sel"))])
    cds = sum_skip_nulls("cds_c", "cds_h")
    irs = sum_skip_nulls("irs_c", "irs_h")
    futures = sum_skip_nulls("fo_c", "fo_h")
    return (per_date.where(F.col("n_customer") > 0)
            .select(F.col("report_date").alias("date"),
                    _dec(sum_skip_nulls(cds, irs + futures)).alias("total"),
                    _dec(futures).alias("futures"), _dec(cds).alias("cds"), _dec(irs).alias("irs"),
                    *[_dec(F.col(c)).alias(c) for c in
                      ("fo_c", "fo_h", "cds_c", "cds_h", "irs_c", "irs_h")],
                    "fo_top5", "swaps_top5", "total_top5"))


def month_end_dates(start: dt.date, end: dt.date) -> list[dt.date]:
    """Last Monday-to-Friday of every month from ``start``'s month to
    ``end``'s month.  A short driver-side list: one date per month."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        while d.weekday() >= 5:
            d -= dt.timedelta(days=1)
        out.append(d)
        y, m = nxt.year, nxt.month
    return out


def report_dates_covering(positions: DataFrame) -> list[dt.date]:
    """Month-end weekdays of every month between the first and last position
    date.  Spark computes the two bounds; the list has one date per month."""
    row = positions.agg(F.min("report_date").alias("lo"), F.max("report_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    return month_end_dates(row["lo"], row["hi"])


def pending_dates(last_history_date: dt.date | None, as_of: dt.date,
                  first_month: dt.date | None = None) -> list[dt.date]:
    """Month-end weekdays from the month after the stored history (or from
    ``first_month`` when there is no history) while they fall before ``as_of``."""
    if last_history_date is not None:
        m = last_history_date.replace(day=1)
        start = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    elif first_month is not None:
        start = first_month.replace(day=1)
    else:
        return []
    if start >= as_of:
        return []
    return [d for d in month_end_dates(start, as_of) if d < as_of]


REPORT_LABELS = ["Business Date", "Total", "Futures", "CDS", "IRS", "Customer Futures",
                 "House Futures", "Customer CDS", "House CDS", "Customer IRS", "House IRS",
                 "Top5 % Futures", "Top5 % Swaps", "Top5 % Total"]


def publish_report(report: DataFrame, folder: str, as_of: dt.date) -> DataFrame:
    """Write ``report`` for readers as a CSV in date order, under a dated name and under
    a current name, and return the current one read back as text."""
    from millrace.functions.formatting import format_report
    from millrace.session import materialize

    # One row per month: small enough for the single file that readers expect.
    rows = materialize(report, "report").repartition(1).sortWithinPartitions("date")
    formatted = format_report(rows, "date", REPORT_COLUMNS[1:11], REPORT_COLUMNS[11:]) \
        .select(*REPORT_COLUMNS).toDF(*REPORT_LABELS).coalesce(1)
    for name in (f"concentration_{as_of.strftime('%Y%m%d')}", "concentration_current"):
        formatted.write.mode("overwrite").option("header", True).csv(f"{folder}/{name}")
    text = ", ".join(f"{c} STRING" for c in REPORT_COLUMNS)
    return report.sparkSession.read.schema(text).option("header", True) \
        .csv(f"{folder}/concentration_current")


RESTATED = ["irs", "total", "swaps_top5", "total_top5"]


def restate_history(spark, positions: DataFrame, firms: DataFrame, history: str) -> DataFrame:
    """Recompute the stored report history under the present rules.

    ``history`` holds one folder ``version=N`` per statement; the highest is in force and
    the earlier ones stay.  Returns, per restated date, the figures before and after.
    """
    latest = spark.read.parquet(history).agg(F.max("version")).first()[0]
    concentration_report(positions, firms, report_dates_covering(positions)) \
        .write.parquet(f"{history}/version={latest + 1}")
    before, after = [spark.read.parquet(f"{history}/version={v}")
                     .select("date", *[F.col(c).alias(f"{c}_{when}") for c in RESTATED])
                     for v, when in ((latest, "before"), (latest + 1, "after"))]
    return after.join(before, "date", "left").select(
        "date", *[f"{c}_{when}" for c in RESTATED for when in ("before", "after")])


def empty_report(spark) -> DataFrame:
    return spark.createDataFrame([], REPORT_SCHEMA)


def update_report_history(spark, positions: DataFrame, firms: DataFrame, history_path: str,
                          publish_root: str, as_of: dt.date,
                          first_month: dt.date | None = None) -> DataFrame:
    """Compute only the months after the stored history and append them.

    Pending dates are the month-end weekdays from the month after the last
    stored date while they fall before ``as_of``.  With none pending the
    job returns no rows and writes nothing; run twice, the second run finds
    nothing pending.  The whole history with the new months is published as a
    formatted CSV under a dated name and under a "current" name.
    """
    from pyspark.sql.utils import AnalysisException

    from millrace.session import materialize

    try:
        last = spark.read.parquet(history_path).agg(F.max("date").alias("d")).first()["d"]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    dates = pending_dates(last, as_of, first_month)
    if not dates:
        return empty_report(spark)
    new = materialize(concentration_report(positions, firms, dates))
    if new.isEmpty():
        return new
    # Published first: if that fails, the months are still pending next time.
    history = new if last is None else spark.read.parquet(history_path).unionByName(new)
    publish_report(history, publish_root, as_of)
    new.write.mode("append").parquet(history_path)
    return new
