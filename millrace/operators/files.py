"""Operators over file listings: copy manifests and safe output names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.paths import base_name


def suffix_before_first_dot(name: Column, k: Column) -> Column:
    """``name`` with '_k' inserted before its first '.', or appended."""
    dot = F.instr(name, ".")
    head = F.substring_index(name, ".", 1)
    rest = F.substr(name, dot + 1)
    tag = F.concat(F.lit("_"), k.cast("string"))
    return F.when(dot > 0, F.concat(head, tag, F.lit("."), rest)).otherwise(F.concat(name, tag))


def plan_flat_names(listing: DataFrame, path: str = "path") -> DataFrame:
    """Destination names that flatten ``path`` into one folder.

    Within each base name, paths in ascending order get k = 0, 1, 2...; the
    first keeps the base name and the others get '_k' before the first '.'.
    ``new_clash`` flags a destination that still equals another's.
    """
    b = base_name(path)
    w = Window.partitionBy("_base").orderBy(F.col(path))
    named = (listing.select(path, b.alias("_base"))
             .withColumn("_k", F.row_number().over(w) - 1))
    dest = F.when(F.col("_k") == 0, F.col("_base")).otherwise(
        suffix_before_first_dot(F.col("_base"), F.col("_k")))
    out = named.select(path, dest.alias("dest_name"))
    clash = F.count(F.lit(1)).over(Window.partitionBy("dest_name")) > 1
    return out.select(path, "dest_name", clash.alias("new_clash"))


def safe_file_name(value: Column, suffix: str = ".csv", null_name: str = "none") -> Column:
    """Every character other than letters, digits, '-' and '_' becomes '_'."""
    return F.concat(F.coalesce(F.regexp_replace(value, r"[^A-Za-z0-9_-]", "_"), F.lit(null_name)),
                    F.lit(suffix))
