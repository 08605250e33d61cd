"""Duplicate detection over wide business keys.

Two strategies, chosen by what the caller needs:

* :func:`keep_latest` finds the surviving id of every key group with a
  partial (map-side combined) ``max(id)`` aggregate, then marks rows with a
  join on the unique ``id``.  Neither shuffle can be skewed by a hot key: the
  aggregate combines a hot group before the exchange and the join key is
  unique.  This is what removal uses.
* :func:`flag_duplicates` / :func:`duplicate_positions` number rows inside
  each group, used only where the per-row position itself is the output.
  With a ``bucket_width`` the numbering runs inside (key, id range) windows
  plus counts of higher ranges, so a hot key is spread over many tasks.

Rows are grouped by :func:`compact_key`, a digest of the key columns, so the
shuffles carry 16 bytes instead of some twenty columns.  NULL equals NULL in
both strategies.  With ``ignore_case_and_trailing_blanks`` text keys compare the way a
case-insensitive warehouse collation does, while rows keep their own values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, DoubleType, FloatType, IntegralType, StringType, TimestampNTZType,
)

# Types whose text form tells any two different values apart.
TEXT_IS_EXACT = (BinaryType, BooleanType, DateType, DecimalType, IntegralType, TimestampNTZType)


def business_key(df: DataFrame, exclude: Sequence[str] = ("id",)) -> list[str]:
    """Every column except ``exclude``."""
    return [c for c in df.columns if c not in set(exclude)]


def key_columns(df: DataFrame, keys: Sequence[str],
                ignore_case_and_trailing_blanks: bool = False) -> list[Column]:
    """Key expressions, folded for case and trailing blanks when asked."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = []
    for k in keys:
        c = F.col(k)
        if ignore_case_and_trailing_blanks and isinstance(types[k], StringType):
            c = F.rtrim(F.lower(c))
        out.append(c.alias(f"_k_{k}"))
    return out


def compact_key(df: DataFrame, keys: Sequence[str],
                ignore_case_and_trailing_blanks: bool = False) -> list[Column]:
    """Columns that are equal exactly where the key columns are, but narrow.

    The first 16 bytes of a SHA-256 stand for all simple columns; every value goes
    in with its length and NULL with a mark of its own, so neighbouring columns
    cannot be confused.  Columns of other types stay as they are.
    """
    parts, rest = [], []
    for k, c in zip(keys, key_columns(df, keys, ignore_case_and_trailing_blanks)):
        kind = df.schema[k].dataType
        if isinstance(kind, (DoubleType, FloatType)):
            c = c + F.lit(0.0)  # makes -0.0 equal to 0.0, as grouping does
        elif not isinstance(kind, TEXT_IS_EXACT) and kind != StringType():
            rest.append(c)
            continue
        value = c.cast("string").cast("binary")
        sized = F.concat(F.octet_length(value).cast("string").cast("binary"), F.lit(b":"), value)
        parts.append(F.coalesce(sized, F.lit(b"-")))
    digest = F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16).alias("_key_digest")
    return [digest, *rest] if parts else rest


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """A 64-bit hash of the key that tells NULL apart from any value and
    keeps column positions, e.g. for approximate distinct counts."""
    parts = []
    for k in keys:
        parts += [F.col(k), F.col(k).isNull()]
    return F.xxhash64(*parts)


def keep_latest(df: DataFrame, keys: Sequence[str], order: str = "id",
                ignore_case_and_trailing_blanks: bool = False) -> DataFrame:
    """Add ``is_survivor``: the row holds the greatest ``order`` of its group.

    ``order`` must be unique (a load id).
    """
    survivors = (df.groupBy(*compact_key(df, keys, ignore_case_and_trailing_blanks))
                 .agg(F.max(order).alias(order))
                 .select(order, F.lit(True).alias("is_survivor")))
    return (df.join(survivors, order, "left")
              .withColumn("is_survivor", F.coalesce("is_survivor", F.lit(False))))


def superseded_ids(df: DataFrame, keys: Sequence[str], order: str = "id",
                   ignore_case_and_trailing_blanks: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """The ``order`` values that are not the greatest of their key group, each once,
    with the columns to ``carry`` and nothing else: what a removal has to look up."""
    latest = df.groupBy(*compact_key(df, keys, ignore_case_and_trailing_blanks)).agg(F.max(order).alias(order))
    return df.select(order, *carry).join(latest.select(order), order, "left_anti").distinct()


def flag_duplicates(df: DataFrame, keys: Sequence[str], order: str = "id",
                    ignore_case_and_trailing_blanks: bool = False,
                    bucket_width: int | None = None) -> DataFrame:
    """Add ``dup_rank`` (1 = greatest ``order`` in the group), ``group_size``
    and ``is_duplicate``.

    Without ``bucket_width`` each key group is ranked by one window.  With
    it, a group is cut into ranges of ``order`` values: rows are ranked
    inside (key, range) windows, and a partial aggregate counts each range,
    so ``dup_rank`` = rows in higher ranges + rank inside the range.  A key
    holding a third of all rows is then spread over many tasks instead of
    one (see :func:`duplicate_positions`).
    """
    kcols = key_columns(df, keys, ignore_case_and_trailing_blanks)
    if bucket_width is None:
        w = Window.partitionBy(*kcols).orderBy(F.col(order).desc())
        size = Window.partitionBy(*kcols)
        return (df.withColumn("dup_rank", F.row_number().over(w))
                  .withColumn("group_size", F.count(F.lit(1)).over(size).cast("int"))
                  .withColumn("is_duplicate", F.col("dup_rank") > 1))
    positions = duplicate_positions(df, keys, order, ignore_case_and_trailing_blanks,
                                    bucket_width)
    return df.join(positions, order)


def duplicate_positions(df: DataFrame, keys: Sequence[str], order: str = "id",
                        ignore_case_and_trailing_blanks: bool = False,
                        bucket_width: int = 1 << 16) -> DataFrame:
    """(``order``, dup_rank, group_size, is_duplicate) for every row, ranked
    by (key, range of ``order``) windows over narrow rows: only the order
    value, the compact key and its range are shuffled.  Rows in higher ranges
    are looked up only for keys that have rows in several ranges."""
    # A struct key: struct equality and hashing treat NULL fields as equal.
    base = df.select(F.col(order), F.struct(*compact_key(df, keys, ignore_case_and_trailing_blanks)).alias("_key"),
                     F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket"))
    inside = Window.partitionBy("_key", "_bucket")
    ranked = base.select("*", F.row_number().over(inside.orderBy(F.col(order).desc())).alias("_r"),
                         F.count(F.lit(1)).over(inside).alias("_n"))
    of_key = Window.partitionBy("_key")
    higher = of_key.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    several = (ranked.where("_r = 1")
               .select("_key", "_bucket", "_n", F.sum("_n").over(higher).alias("_above"),
                       F.sum("_n").over(of_key).alias("_size"))
               .where("_size > _n").drop("_n"))
    rank = (F.coalesce("_above", F.lit(0)) + F.col("_r")).cast("int")
    return (ranked.join(several, ["_key", "_bucket"], "left")
            .select(order, rank.alias("dup_rank"), F.coalesce("_size", "_n").cast("int").alias("group_size"),
                    (rank > 1).alias("is_duplicate")))


def group_sizes(df: DataFrame, keys: Sequence[str], order: str = "id") -> DataFrame:
    """One row per key group: its size and greatest ``order``, by a partial
    aggregate (safe for hot keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(order).alias("max_" + order))
