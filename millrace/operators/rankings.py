"""Top-k, ranking and share operators.

All rankings use ``row_number`` with a complete tie-break, so results are
deterministic.  Filters of the form ``position <= k`` let Spark plan a
partial ``WindowGroupLimit`` before the shuffle, so a date holding a third of
all rows still sends only ``k`` rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_break: Sequence[Column]) -> list[Column]:
    return [F.col(measure).desc_nulls_last(), *tie_break]


def rank_and_mask(df: DataFrame, by: Sequence[str], measure: str, n: int = 5,
                  tie_break: Sequence[Column] | None = None,
                  position: str | None = None, selected: str | None = None) -> DataFrame:
    """Number rows within ``by`` by descending ``measure`` (NULLs last) and
    copy the measure only for positions up to ``n``."""
    tie_break = list(tie_break) if tie_break is not None else []
    position = position or f"{measure}_pos"
    selected = selected or f"{measure}_sel"
    w = Window.partitionBy(*by).orderBy(*_order(measure, tie_break))
    return (df.withColumn(position, F.row_number().over(w))
              .withColumn(selected, F.when(F.col(position) <= n, F.col(measure))))


def top_n_share(ranked: DataFrame, by: Sequence[str], measures: dict[str, tuple[str, str]],
                ) -> DataFrame:
    """Share of each measure held by its selected (top-n) rows, per group.

    ``measures`` maps an output name to (measure column, selected column) as
    produced by :func:`rank_and_mask`.  The share is a double; a group whose
    measure is NULL throughout gives NULL.
    """
    aggs = [F.try_divide(F.sum(sel).cast("double"), F.sum(m).cast("double")).alias(out)
            for out, (m, sel) in measures.items()]
    return ranked.groupBy(*by).agg(*aggs)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= k))


def top_groups(df: DataFrame, by: Sequence[str], entity: str, measure: str, k: int = 5,
               rank: str = "rank", total: str = "margin") -> DataFrame:
    """Sum ``measure`` per (``by``, ``entity``) and keep the top ``k`` per ``by``.

    Ties go to the first entity in ascending order.  The sum is a partial
    aggregate, so a hot entity never concentrates raw rows in one task.
    """
    sums = df.groupBy(*by, entity).agg(F.sum(measure).alias(total))
    return top_k(sums, by, [F.col(total).desc_nulls_last(), F.col(entity).asc_nulls_first()],
                 k, rank)


def top_rows(df: DataFrame, by: Sequence[str], measure: str, tie_break: Sequence[str],
             k: int = 5, rank: str = "rank") -> DataFrame:
    """Top ``k`` raw rows per group by ``measure``, without summing first."""
    order = [F.col(measure).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break]]
    return top_k(df, by, order, k, rank)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Order by several keys with mixed directions, e.g.
    ``[("date", "asc"), ("margin", "desc")]``; NULLs go last.  Meant for the
    final output only: everything before it is unordered by design."""
    order = [F.col(c).desc_nulls_last() if d.lower().startswith("desc") else
             F.col(c).asc_nulls_last() for c, d in keys]
    return df.orderBy(*order)


def market_shares(positions: DataFrame, n: int = 5) -> DataFrame:
    """Per date and market: long and short totals, number of traders and the share of
    each total held by its ``n`` largest traders.

    Rows are summed per trader before anything is ranked.  NULL dates, markets and
    traders count as values of their own.
    """
    market = ["report_date", "contract_market_code"]
    ranked = positions.groupBy(*market, "trader_name").agg(F.sum("long").alias("long"),
                                                           F.sum("short").alias("short"))
    for side in ("long", "short"):
        ranked = rank_and_mask(ranked, market, side, n, [F.col("trader_name").asc_nulls_first()])
    return ranked.groupBy(*market).agg(
        F.sum("long").alias("long_total"), F.sum("short").alias("short_total"),
        F.count(F.lit(1)).alias("traders"),
        *[F.try_divide(F.sum(f"{side}_sel"), F.sum(side)).alias(f"{side}_top{n}")
          for side in ("long", "short")])
