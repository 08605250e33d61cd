"""Control-table load: read with a schema, map, reject, write, reconcile.

Order of work: report mapping gaps, then split the mapped rows into loaded
and rejected (a mapped value is NULL although its source is not), write the
rejects with column and reason, write the target, and finally compare
source and target row counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import mapping as M
from millrace.session import materialize


class MappedLoad(NamedTuple):
    target: DataFrame
    rejects: DataFrame
    gaps: DataFrame
    reconcile: DataFrame


def run_mapped_load(spark: SparkSession, source: DataFrame, mappings: DataFrame, table: str,
                    required: Mapping[str, Sequence[str]], out: str) -> MappedLoad:
    gaps = M.mapping_gaps(spark, mappings, {table: required.get(table, [])}, {table: source})
    gaps.write.mode("overwrite").parquet(f"{out}/gaps")
    active = M.active_mappings(mappings, table, source.columns)
    marked = materialize(M.select_mapped(
        source, *[M.mapped_column(m) for m in active],
        M.conversion_failures(active).alias("_failures"),
        F.to_json(F.struct(*[F.col(c) for c in source.columns])).alias("_source_row")))
    (marked.where(F.size("_failures") > 0)
     .select("_source_row", F.inline("_failures"))
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    target_cols = [m.target_column for m in active]
    marked.where(F.size("_failures") == 0).select(*target_cols) \
        .write.mode("overwrite").parquet(f"{out}/target")
    target = spark.read.parquet(f"{out}/target")
    totals = marked.agg(F.count(F.lit(1)).alias("n"),
                        F.count(F.when(F.size("_failures") > 0, F.lit(1))).alias("bad")).first()
    source_rows, rejected = totals["n"], totals["bad"]
    target_rows = target.count()
    reconcile = spark.createDataFrame(
        [(table, source_rows, target_rows, rejected, source_rows == target_rows + rejected)],
        "table_name STRING, source_rows BIGINT, target_rows BIGINT, rejected_rows BIGINT, "
        "balanced BOOLEAN")
    reconcile.write.mode("overwrite").parquet(f"{out}/reconcile")
    return MappedLoad(target, spark.read.parquet(f"{out}/rejects"),
                      spark.read.parquet(f"{out}/gaps"), spark.read.parquet(f"{out}/reconcile"))
