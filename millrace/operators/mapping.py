"""Column mappings held as data: rename, transform and cast from a control table.

Each active mapping row says: take ``source_column``, optionally apply
``transformation_rule`` (a Spark SQL expression in which the placeholder
``source_column`` stands for the value), and convert to
``target_data_type``.  The control table is small and is collected to the
driver, where it compiles into ONE ``select`` over the data, so editing a
mapping row changes the output with no code change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLACEHOLDER = "source_column"

#: Quoted text of a rule, which stays as it is, or a word that is replaced.
RULE_PARTS = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|\bcast\s*(?=\()|\bsource_column\b""", re.IGNORECASE | re.DOTALL)


class ColumnMapping(NamedTuple):
    mapping_id: int
    source_column: str
    target_column: str
    target_data_type: str
    transformation_rule: str | None


def active_mappings(mappings: DataFrame, table: str, columns: Sequence[str] | None = None
                    ) -> list[ColumnMapping]:
    """Active mappings of ``table`` in mapping_id order; with ``columns``,
    those whose source column is absent are skipped."""
    rows = mappings.where((F.col("table_name") == table) & F.col("is_active"))
    out = [ColumnMapping(r["mapping_id"], r["source_column"], r["target_column"],
                         r["target_data_type"], r["transformation_rule"])
           for r in rows.orderBy("mapping_id").collect()]
    if columns is not None:
        present = set(columns)
        out = [m for m in out if m.source_column in present]
    return out


def rule_expression(m: ColumnMapping) -> Column:
    """The mapping's rule with the placeholder bound to its source column."""
    source = f"`{m.source_column.replace('`', '``')}`"
    if m.transformation_rule is None:
        return F.col(m.source_column)

    def bound(part: re.Match) -> str:
        word = part[0].strip().lower()
        return "try_cast" if word == "cast" else source if word == PLACEHOLDER else part[0]
    return F.expr(RULE_PARTS.sub(bound, m.transformation_rule))


def mapped_column(m: ColumnMapping) -> Column:
    """Rule result converted to the target type; NULL when it does not convert."""
    return rule_expression(m).try_cast(m.target_data_type).alias(m.target_column)


@contextmanager
def errors_give_null(spark: SparkSession) -> Iterator[None]:
    """Plan expressions so that a value they cannot handle gives NULL instead of an error.

    Spark fixes this when it analyses a plan, so the setting holds for what is
    built inside the block, whenever that runs.
    """
    name = "spark.sql.ansi.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def select_mapped(df: DataFrame, *columns: Column) -> DataFrame:
    """``df.select`` for columns with mapping rules.

    Whatever a rule does with a value that does not convert (``cast``, ``::``,
    ``int()``, ``to_date``, arithmetic), the result is NULL.  One exception: a number
    too large for the type it is converted to gives NULL with ``cast`` only.
    """
    with errors_give_null(df.sparkSession):
        return df.select(*columns)


def apply_mappings(df: DataFrame, mappings: Sequence[ColumnMapping]) -> DataFrame:
    """Exactly the mapped target columns, in mapping order."""
    return select_mapped(df, *[mapped_column(m) for m in mappings])


def conversion_failures(mappings: Sequence[ColumnMapping]) -> Column:
    """Array of (column, reason) for mapped values that are NULL although
    their source value is not."""
    checks = [F.when(F.col(m.source_column).isNotNull()
                     & mapped_column(m).isNull(),
                     F.struct(F.lit(m.target_column).alias("column_name"),
                              F.lit(f"value does not convert to {m.target_data_type}")
                              .alias("reason")))
              for m in mappings]
    return F.array_compact(F.array(*checks))


def mapping_gaps(spark: SparkSession, mappings: DataFrame, required: Mapping[str, Sequence[str]],
                 tables: Mapping[str, DataFrame]) -> DataFrame:
    """Required targets no active mapping fills, and active mappings whose
    source column is missing from the data.  Both are anti-joins."""
    req = spark.createDataFrame([(t, c) for t, cols in required.items() for c in cols],
                                "table_name STRING, target_column STRING")
    cols = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns],
                                 "table_name STRING, source_column STRING")
    active = mappings.where("is_active").select("table_name", "source_column", "target_column")
    unmapped = (req.join(active, ["table_name", "target_column"], "left_anti")
                .select("table_name", F.lit("unmapped_target").alias("kind"),
                        F.col("target_column").alias("column_name")))
    in_scope = active.join(req.select("table_name").distinct(), "table_name", "left_semi")
    missing = (in_scope.join(cols, ["table_name", "source_column"], "left_anti")
               .select("table_name", F.lit("missing_source").alias("kind"),
                       F.col("source_column").alias("column_name")))
    return unmapped.unionByName(missing).distinct()
