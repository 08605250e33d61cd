"""Nested inventory tables: tag maps, run histories and firewall rules.

These operate on exported listings (structs, arrays and maps) with Spark's
collection functions; nothing loops per record on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import is_blank


def tag_value(tags: str, key: str) -> Column:
    """The value under ``key`` (exact), or NULL when absent or the map is NULL."""
    return F.try_element_at(F.col(tags), F.lit(key))


def pivot_tags(df: DataFrame, id_col: str, tags: str, keys: Sequence[str],
               prefix: str = "tag_") -> DataFrame:
    """One ``tag_<key>`` column per tag key, '' where a row lacks it."""
    return df.select(id_col, *[F.coalesce(tag_value(tags, k), F.lit("")).alias(f"{prefix}{k}")
                               for k in keys])


def latest_runs(runs: DataFrame, by: str = "job_name", order: Sequence[str] = ("started_on", "run_id"),
                fields: Sequence[str] = ("run_id", "state", "started_on", "completed_on", "error"),
                ) -> DataFrame:
    """Each job's run with the greatest (start time, run id).

    ``max_by`` is a partial aggregate, so a job with most of the runs is
    combined map-side rather than ranked in one task.
    """
    latest = F.max_by(F.struct(*fields), F.struct(*order))
    return runs.groupBy(by).agg(latest.alias("_last")).select(
        by, *[F.col(f"_last.{f}").alias(f) for f in fields])


def with_latest_run(jobs: DataFrame, runs: DataFrame, name: str = "name") -> DataFrame:
    last = latest_runs(runs).withColumnRenamed("job_name", name)
    return (jobs.select(name).join(last, name, "left")
            .select(name, F.col("run_id").isNotNull().alias("has_run"),
                    F.col("run_id").alias("last_run_id"), F.col("state").alias("last_state"),
                    F.col("started_on").alias("last_started_on"),
                    F.col("completed_on").alias("last_completed_on"),
                    F.col("error").alias("last_error")))


def flatten_jobs(jobs: DataFrame) -> DataFrame:
    """Flat job columns with 'N/A' and 0 defaults, a yes/no command flag,
    the tag count and a display name from the 'Name' tag."""
    na = F.lit("N/A")
    name_tag = tag_value("tags", "Name")
    return jobs.select(
        "name",
        F.coalesce("role", na).alias("role"), F.coalesce("version", na).alias("version"),
        F.coalesce("worker_type", na).alias("worker_type"),
        F.coalesce("workers", F.lit(0)).alias("workers"),
        F.coalesce(F.col("command.name"), na).alias("command_name"),
        F.coalesce(F.col("command.script_location"), na).alias("script_location"),
        F.coalesce(F.col("command.python_version"), na).alias("python_version"),
        F.when(F.col("command").isNotNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("has_command"),
        F.when(F.col("tags").isNull(), F.lit(0)).otherwise(F.size("tags"))
        .cast("int").alias("tag_count"),
        F.when(is_blank(name_tag), F.col("name")).otherwise(name_tag).alias("display_name"))


def version_number(version: str = "version", missing: float = 0.9) -> Column:
    """The version as a number, blanks ignored; ``missing`` when NULL; NULL
    when it is not a number."""
    v = F.col(version)
    return F.when(v.isNull(), F.lit(missing)).otherwise(F.trim(v).try_cast("double"))


def filter_jobs(jobs: DataFrame, role: str, name_contains: str, version_below: float) -> DataFrame:
    num = version_number()
    return (jobs.select("name", "role", "version", num.alias("version_num"))
            .where((F.col("role") == role) & F.col("name").contains(name_contains)
                   & (F.col("version_num") < version_below)))


def edit_tags(jobs: DataFrame, drop_blank_key: str = "owner", blank_key: str = "Env",
              blank_if: str = "DEV", put: tuple[str, str] = ("DataClass", "internal")) -> DataFrame:
    """Drop ``drop_blank_key`` (any case) when its value is blank, blank
    ``blank_key`` when its value equals ``blank_if`` (any case), and set
    ``put``; a NULL map becomes just ``put``."""
    tags = F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(tags, lambda k, v: ~F.coalesce(
        (F.lower(k) == drop_blank_key.lower()) & (F.rtrim(v) == ""), F.lit(False)))
    blanked = F.transform_values(kept, lambda k, v: F.when(
        (k == blank_key) & (F.upper(v) == blank_if.upper()), F.lit("")).otherwise(v))
    without = F.map_filter(blanked, lambda k, v: k != put[0])
    return jobs.select("name", F.map_concat(without, F.create_map(F.lit(put[0]), F.lit(put[1])))
                       .alias("tags"))


def run_summary(runs: DataFrame, failed_states: Sequence[str] = ("FAILED", "TIMEOUT"),
                success_state: str = "SUCCEEDED") -> DataFrame:
    """Monthly run health per job, in one partial aggregate."""
    failed = F.col("state").isin(list(failed_states))
    micros = F.timestamp_diff("MICROSECOND", F.col("started_on"), F.col("completed_on"))
    return runs.groupBy("job_name", F.trunc("started_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(failed, F.lit(1))).alias("failed"),
        F.count(F.when(F.col("state") == success_state, F.lit(1))).alias("succeeded"),
        # Average whole microseconds, then convert: exact sums, one rounding.
        (F.avg(micros) / F.lit(1e6)).alias("avg_seconds"),
        F.max_by(F.col("error"), F.when(failed, F.struct("started_on", "run_id"))).alias("last_error"))


def port_range(protocol: Column, from_port: Column, to_port: Column) -> Column:
    return (F.when((protocol == "-1") | from_port.isNull(), F.lit("All"))
            .when(from_port == to_port, from_port.cast("string"))
            .otherwise(F.concat(from_port.cast("string"), F.lit("-"), to_port.cast("string"))))


def rule_ranges(groups: DataFrame) -> DataFrame:
    """One row per (group, permission, range)."""
    perms = groups.select("group_id", "group_name", F.inline("permissions"))
    return perms.select("group_id", "group_name", "protocol", "from_port", "to_port",
                        F.inline("ranges"))


def search_cidr(groups: DataFrame, cidr: str) -> DataFrame:
    """Rule ranges whose CIDR equals ``cidr`` as exact text."""
    r = rule_ranges(groups).where(F.col("cidr") == cidr)
    return r.select("group_id", "group_name", "protocol",
                    port_range(F.col("protocol"), F.col("from_port"), F.col("to_port"))
                    .alias("port_range"), "description")


def lookup_id_or_name(groups: DataFrame, terms: DataFrame, tag_key: str = "Name") -> DataFrame:
    """Resolve terms by group id first, then by the ``tag_key`` tag, and
    report terms that match nothing (one row with a NULL group)."""
    by_id = (terms.join(groups.select(F.col("group_id").alias("term"),
                                      F.col("group_id")), "term")
             .select("term", "group_id", F.lit("id").alias("matched_by")))
    rest = terms.join(by_id.select("term"), "term", "left_anti")
    named = (groups.select("group_id", F.inline("tags"))
             .where(F.col("key") == tag_key)
             .select(F.col("value").alias("term"), "group_id"))
    by_name = (rest.join(named, "term")
               .select("term", "group_id", F.lit("name").alias("matched_by")).distinct())
    missing = (rest.join(by_name.select("term"), "term", "left_anti")
               .select("term", F.lit(None).cast("string").alias("group_id"),
                       F.lit("missing").alias("matched_by")))
    return by_id.distinct().unionByName(by_name).unionByName(missing)
