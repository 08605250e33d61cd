"""Ready-to-run jobs over exported inventory listings.

Each function takes ``(spark, root)`` where ``root`` holds
``job_inventory.parquet``, ``job_runs.parquet`` and
``security_groups.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import inventory as I
from millrace.operators.files import safe_file_name
from millrace.session import run_folder
from millrace.sources.tables import read_table, write_csv_by_key

# Tag keys spread into columns, the firewall block searched for, fixed
# lookup terms, and the job filter's parameters.
TAG_KEYS = ["CostCenter", "DataClass", "Env", "Name", "Owner", "Team"]
SEARCH_CIDR = "10.0.0.0/8"
LOOKUP_TERMS = ["default", "DEFAULT", "sg-00000000000000000", "no-such-group"]
FILTER_ROLE, FILTER_NAME_PART, FILTER_VERSION_BELOW = "etl-loader-role", "load", 3.0
EXPORT_COLUMNS = ["name", "role", "version", "worker_type", "workers"]


def _jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_inventory")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_runs")


def _groups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "security_groups")


def job_tag_columns(spark: SparkSession, root: str) -> DataFrame:
    """One column per chosen tag key, '' where a job lacks the tag."""
    return I.pivot_tags(_jobs(spark, root), "name", "tags", TAG_KEYS)


def jobs_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Each job with its most recent run, or has_run false."""
    return I.with_latest_run(_jobs(spark, root), _runs(spark, root))


def flatten_job_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Flat job listing with defaults, flags and a display name."""
    return I.flatten_jobs(_jobs(spark, root))


def filter_job_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Loader jobs below a runtime version."""
    return I.filter_jobs(_jobs(spark, root), FILTER_ROLE, FILTER_NAME_PART, FILTER_VERSION_BELOW)


def edit_job_tags(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tag maps."""
    return I.edit_tags(_jobs(spark, root))


def job_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly run health per job."""
    return I.run_summary(_runs(spark, root))


def search_firewall_cidr(spark: SparkSession, root: str) -> DataFrame:
    """Firewall rule ranges exactly equal to one network block."""
    return I.search_cidr(_groups(spark, root), SEARCH_CIDR)


def lookup_groups_by_id_or_name(spark: SparkSession, root: str) -> DataFrame:
    """Fixed terms plus the smallest group id, resolved to groups."""
    groups = _groups(spark, root)
    fixed = spark.createDataFrame([(t,) for t in LOOKUP_TERMS], "term STRING")
    smallest = groups.agg(F.min("group_id").alias("term")).where(F.col("term").isNotNull())
    terms = fixed.unionByName(smallest).distinct()
    return I.lookup_id_or_name(groups, terms)


def export_csv_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Write the job listing as CSV, one file per role with a safe name,
    and report how many jobs each file lists."""
    out = run_folder(spark, "export-by-role")
    jobs = _jobs(spark, root).select(*EXPORT_COLUMNS,
                                     safe_file_name(F.col("role")).alias("file_name"))
    write_csv_by_key(jobs, out, "file_name")
    return jobs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"))
