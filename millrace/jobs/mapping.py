"""Ready-to-run mapping jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds
``column_mappings.parquet`` and the staged tables it maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import mapping as M
from millrace.plans.mapped_load import run_mapped_load
from millrace.session import run_folder
from millrace.sources.tables import read_table

# Target columns each mapped table must fill.
REQUIRED_TARGETS = {
    "product_staging": ["product_cd", "currency_cd", "contract_dt", "status_cd", "tier",
                        "settlement_cd"],
    "order_book": ["order_key", "amount", "order_dt"],
}


def apply_column_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Staged products renamed, transformed and cast by their active mappings."""
    source = read_table(spark, root, "product_staging")
    active = M.active_mappings(read_table(spark, root, "column_mappings"), "product_staging",
                               source.columns)
    return M.apply_mappings(source, active)


def mapping_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Unfilled required targets and mappings whose source column is missing."""
    tables = {name: read_table(spark, root, name) for name in REQUIRED_TARGETS}
    return M.mapping_gaps(spark, read_table(spark, root, "column_mappings"), REQUIRED_TARGETS,
                          tables)


def mapped_load(spark: SparkSession, root: str) -> DataFrame:
    """Loaded product rows of the control-table load (rejects go aside)."""
    run = run_mapped_load(spark, read_table(spark, root, "product_staging"),
                          read_table(spark, root, "column_mappings"), "product_staging",
                          REQUIRED_TARGETS, run_folder(spark, "mapped-load"))
    return run.target
