"""Grouped summaries: frequency tables, pivots, per-date totals, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def frequency_table(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, percent and running totals per combination of ``cols`` within ``by``.

    Rows with a missing value in ``cols`` are left out.  Counting is a
    partial aggregate; the running totals run over the (small) count table,
    one window partition per ``by`` group.
    """
    present = df.dropna(subset=list(cols))
    counts = present.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("frequency"))
    per_group = Window.partitionBy(*by)
    running = (Window.partitionBy(*by).orderBy(*[F.col(c).asc() for c in cols])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    group_total = F.sum("frequency").over(per_group)
    cum = F.sum("frequency").over(running)
    return counts.select(
        *by, *cols, "frequency",
        (F.lit(100.0) * F.col("frequency") / group_total).alias("percent"),
        cum.alias("cum_frequency"),
        (F.lit(100.0) * cum / group_total).alias("cum_percent"),
    )


def pivot_sum(df: DataFrame, by: Sequence[str], pivot: str, values: Sequence[str],
              measure: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Sum ``measure`` per ``by`` with one column per pivot value, zero-filled.

    The pivot values are given, so Spark needs no extra pass to discover
    them and the output schema is stable.
    """
    names = dict(names or {})
    out = (df.groupBy(*by).pivot(pivot, list(values)).agg(F.sum(measure)))
    return out.select(*by, *[F.coalesce(F.col(v), F.lit(0)).cast(
        "decimal(38,2)").alias(names.get(v, v)) for v in values])


def conditional_sums(df: DataFrame, by: Sequence[str], sums: Mapping[str, tuple[Column, str]],
                     zero_fill: bool = False, count: str | None = None) -> DataFrame:
    """One aggregate pass computing ``sum(measure)`` under several conditions.

    ``sums`` maps an output name to (condition, measure column).  A sum over
    no rows is NULL, or 0 when ``zero_fill`` is set.  ``count`` names a column
    for the number of rows.
    """
    aggs = []
    for out, (cond, measure) in sums.items():
        s = F.sum(F.when(cond, F.col(measure)))
        if zero_fill:
            s = F.coalesce(s, F.lit(0))
        aggs.append(s.cast("decimal(38,2)").alias(out))
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*by).agg(*aggs)


def slice_counts(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Row counts per key, the answer to "is this slice already loaded?"."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()
