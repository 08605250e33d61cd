"""Report formatting: relabelled columns, thousands separators, percents, dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def amount_text(c: Column, decimals: int = 0) -> Column:
    """Thousands separators; rounded half up first (format_number alone
    rounds half to even)."""
    return F.format_number(F.round(c, decimals), decimals)


def percent_text(c: Column, decimals: int = 1) -> Column:
    """A share in [0, 1] as a percent with ``decimals`` places."""
    return F.concat(F.format_number(F.round(c * 100, decimals), decimals), F.lit("%"))


def format_report(df: DataFrame, date_col: str, amounts: Sequence[str], shares: Sequence[str],
                  labels: Mapping[str, str] | None = None) -> DataFrame:
    """Order and relabel columns: a month/day/year date, a month-year label,
    amounts with separators and shares as one-decimal percents."""
    labels = dict(labels or {})
    cols = [F.date_format(date_col, "MM/dd/yyyy").alias(labels.get(date_col, date_col)),
            F.date_format(date_col, "MMM-yyyy").alias("month")]
    cols += [amount_text(F.col(c)).alias(labels.get(c, c)) for c in amounts]
    cols += [percent_text(F.col(c)).alias(labels.get(c, c)) for c in shares]
    return df.orderBy(date_col).select(*cols)
