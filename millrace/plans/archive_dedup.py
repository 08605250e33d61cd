"""Audited de-duplication of a position archive over a date range.

Within the range (widened to whole months at month grain), every business
key group keeps its latest load (greatest id) and loses the others.  Rows
outside the range, or with a NULL date, are never touched.  Because the
report date is part of the key, duplicates never span periods, so one
set-based pass over the whole range gives the same rows as a loop over
periods.

:func:`run_dedup` persists the outcome in the order that makes a retry
converge: the deletion log first, the new table version next, and the
per-period run log last.  A failure writes a failed run-log row per period
with the error message and re-raises.  Readers can observe a run between the
first and last write; there is no cross-table transaction.

:func:`dedup_stored_months` does the same to an archive stored by month, in place:
it reads the months of the range only and rewrites those that lose rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from millrace.functions.dates import literal_calendar, month_end, ntz_literal, widen_range
from millrace.operators.dedup import business_key, keep_latest, superseded_ids
from millrace.operators.maintenance import stamp_audit
from millrace.session import discard, materialize, run_folder
from millrace.sources.tables import write_table

RUN_LOG_SCHEMA = ("log_id BIGINT, period_start DATE, period_end DATE, "
                  "execution_start TIMESTAMP_NTZ, execution_end TIMESTAMP_NTZ, status STRING, "
                  "duplicates_found INT, error_message STRING")


STORED_MONTH = "stored_month"
# Removed ids that are looked up at once, by handing them to every task.
IDS_AT_ONCE = 2_000_000
# Rows, of 64 bits each, in the table that tells which ids were certainly not removed; a power of two.
SCREEN_ROWS = 1 << 21


class DedupResult(NamedTuple):
    survivors: DataFrame
    removed: DataFrame


class DedupRun(NamedTuple):
    table: DataFrame
    deletion_log: DataFrame
    run_log: DataFrame


def in_range(date_col: str, start: dt.date | None, end: dt.date | None):
    if start is None or end is None:
        return F.lit(False)
    return F.col(date_col).between(F.lit(start), F.lit(end))


def mark_in_range(df: DataFrame, date_col: str, start: dt.date | None,
                  end: dt.date | None, grain: str = "month", keys: Sequence[str] | None = None,
                  order: str = "id", ignore_case_and_trailing_blanks: bool = False,
                  ) -> tuple[DataFrame, DataFrame]:
    """(rows outside the widened range, in-range rows with ``is_survivor``)."""
    keys = list(keys) if keys is not None else business_key(df, (order,))
    lo, hi = widen_range(start, end, grain)
    inside = in_range(date_col, lo, hi)
    outside_rows = df.where(~F.coalesce(inside, F.lit(False)))
    marked = keep_latest(df.where(inside), keys, order, ignore_case_and_trailing_blanks)
    return outside_rows, marked


def _split(outside_rows: DataFrame, marked: DataFrame, clock: dt.datetime | None) -> DedupResult:
    survivors = outside_rows.unionByName(marked.where("is_survivor").drop("is_survivor"))
    stamp = ntz_literal(clock) if clock else F.localtimestamp()
    removed = (marked.where(~F.col("is_survivor")).drop("is_survivor")
               .withColumn("deleted_at", stamp))
    return DedupResult(survivors, removed)


def remove_duplicates(df: DataFrame, date_col: str, start: dt.date | None,
                      end: dt.date | None, grain: str = "month",
                      clock: dt.datetime | None = None, keys: Sequence[str] | None = None,
                      order: str = "id", ignore_case_and_trailing_blanks: bool = False,
                      ) -> DedupResult:
    """Survivors (the whole table after removal) and the removed rows with a
    ``deleted_at`` stamp.  NULL bounds remove nothing."""
    outside_rows, marked = mark_in_range(df, date_col, start, end, grain, keys, order,
                                         ignore_case_and_trailing_blanks)
    return _split(outside_rows, marked, clock)


def period_run_log(spark: SparkSession, removed: DataFrame, date_col: str,
                   start: dt.date, end: dt.date, grain: str, started: dt.datetime,
                   finished: dt.datetime, status: str = "Success",
                   error: str | None = None) -> DataFrame:
    """One row per day or month of the range, empty periods included, with
    the number of removed rows dated in it."""
    lo, hi = widen_range(start, end, grain)
    periods = literal_calendar(spark, lo, hi, grain, "period_start")
    bucket = F.col(date_col) if grain == "day" else F.trunc(date_col, "month")
    found = removed.groupBy(bucket.alias("period_start")).agg(F.count(F.lit(1)).alias("n"))
    period_end = F.col("period_start") if grain == "day" else month_end("period_start")
    return (periods.join(found, "period_start", "left")
            .select(F.abs(F.xxhash64(F.lit(started.isoformat()), "period_start")).alias("log_id"),
                    "period_start", period_end.alias("period_end"),
                    ntz_literal(started).alias("execution_start"),
                    ntz_literal(finished).alias("execution_end"),
                    F.lit(status).alias("status"),
                    F.coalesce("n", F.lit(0)).cast("int").alias("duplicates_found"),
                    F.lit(error).cast("string").alias("error_message")))


@contextmanager
def failures_logged(spark: SparkSession, schema: StructType, folder: str, date_col: str, start: dt.date,
                    end: dt.date, grain: str, clock: dt.datetime) -> Iterator[None]:
    """Write a failed run-log row per period when the enclosed run raises, and raise again."""
    try:
        yield
    except Exception as exc:
        failed = period_run_log(spark, spark.createDataFrame([], schema), date_col, start, end, grain, clock,
                                max(clock, dt.datetime.now()), "Failed", str(exc))
        failed.write.mode("append").parquet(f"{folder}/run_log")
        raise


def screened(archive: DataFrame, gone: DataFrame) -> DataFrame:
    """``archive`` with ``may_be_removed``, which is false only on rows whose id is not in ``gone``.

    Every removed id sets one bit of a table that fits into every task, however many
    ids there are.  So most rows stay where they are stored: only the others have to
    be looked up by id, which shuffles them whole.
    """
    slot = F.expr(f"xxhash64(id) & {SCREEN_ROWS - 1}L")
    bit = F.expr("shiftleft(1L, cast(shiftright(xxhash64(id), 32) & 63 as int))")
    screen = gone.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    return (archive.withColumn("_slot", slot).join(F.broadcast(screen), "_slot", "left")
            .select(*archive.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias("may_be_removed")))


def run_dedup(spark: SparkSession, archive: DataFrame, folder: str, date_col: str,
              start: dt.date, end: dt.date, grain: str, clock: dt.datetime,
              ignore_case_and_trailing_blanks: bool = False) -> DedupRun:
    """Remove duplicates and persist deletion log, new table and run log.

    ``folder`` receives ``deletion_log``, ``table`` (the new table version,
    never the path ``archive`` was read from) and ``run_log``.
    """
    with failures_logged(spark, archive.schema, folder, date_col, start, end, grain, clock):
        inside = archive.where(in_range(date_col, *widen_range(start, end, grain)))
        gone = materialize(superseded_ids(inside, business_key(archive), "id", ignore_case_and_trailing_blanks),
                           "dedup-removed-ids")
        # Rows that may be removed are looked up once; the log and the table read them from the marked copy.
        rows = screened(archive, gone)
        marked = materialize(rows.where("may_be_removed").select(archive.columns)
                             .join(gone.withColumn("is_removed", F.lit(True)), "id", "left"), "dedup-marked")
        (marked.where("is_removed").select(archive.columns).withColumn("deleted_at", ntz_literal(clock))
         .write.mode("overwrite").parquet(f"{folder}/deletion_log"))
        (rows.where("not may_be_removed").select(archive.columns)
         .unionByName(marked.where("is_removed is null").select(archive.columns))
         .write.mode("overwrite").parquet(f"{folder}/table"))
        discard(gone, marked)
        log = spark.read.parquet(f"{folder}/deletion_log")
        run_log = period_run_log(spark, log, date_col, start, end, grain, clock,
                                 max(clock, dt.datetime.now()))
        run_log.write.mode("overwrite").parquet(f"{folder}/run_log")
    return DedupRun(spark.read.parquet(f"{folder}/table"),
                    spark.read.parquet(f"{folder}/deletion_log"),
                    spark.read.parquet(f"{folder}/run_log"))


def month_number(date: Column) -> Column:
    """2024-03-15 as 202403; 0 without a date."""
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0))


def store_by_month(archive: DataFrame, path: str, date_col: str) -> None:
    """Store ``archive`` at ``path`` with a folder per month; large months get several files."""
    write_table(archive.withColumn(STORED_MONTH, month_number(F.col(date_col))).hint("rebalance", STORED_MONTH),
                path, "overwrite", [STORED_MONTH])


def read_stored_months(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The archive at ``path`` with its month column; the declared ``schema`` lets an
    empty archive be read as well."""
    return spark.read.schema(StructType([*schema.fields, StructField(STORED_MONTH, IntegerType())])).parquet(path)


def mark_stored_months(stored: DataFrame, gone: DataFrame) -> DataFrame:
    """The months of ``stored`` that lose rows, with ``is_removed`` set on those in ``gone``.

    A few months are marked at a time, so that their removed ids fit into every task
    and the rows stay where they are stored.  A month with more than ``IDS_AT_ONCE``
    removed ids is joined by id instead.
    """
    path = run_folder(stored.sparkSession, "dedup-marked")
    batches: list[tuple[int, list[int]]] = []
    # One value per month of the range at most.
    for month, n in gone.groupBy(STORED_MONTH).count().orderBy(STORED_MONTH).collect():
        if batches and batches[-1][0] + n <= IDS_AT_ONCE:
            batches[-1] = (batches[-1][0] + n, [*batches[-1][1], month])
        else:
            batches.append((n, [month]))
    for n, months in batches:
        ids = gone.where(F.col(STORED_MONTH).isin(months)).select("id", F.lit(True).alias("is_removed"))
        (stored.where(F.col(STORED_MONTH).isin(months)).join(F.broadcast(ids) if n <= IDS_AT_ONCE else ids, "id", "left")
         .write.mode("append").option("compression", "zstd").parquet(path))
    if not batches:
        return stored.where("false").withColumn("is_removed", F.lit(True))
    return stored.sparkSession.read.parquet(path)


def dedup_stored_months(spark: SparkSession, path: str, schema: StructType, folder: str, date_col: str,
                        start: dt.date, end: dt.date, clock: dt.datetime, run_id: str,
                        ignore_case_and_trailing_blanks: bool = False) -> DedupRun:
    """Remove duplicates from the archive that ``store_by_month`` wrote to ``path``.

    Only months of the range are read, and only those that lose rows are written:
    each is replaced as a whole when the write commits.  ``folder`` receives
    ``deletion_log``, whose rows carry ``run_id``, the clock and an id that is the same
    in every repetition of the run, and ``run_log``.
    """
    with failures_logged(spark, schema, folder, date_col, start, end, "month", clock):
        stored = read_stored_months(spark, path, schema)
        lo, hi = widen_range(start, end, "month")
        months = F.col(STORED_MONTH).between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)
        inside = stored.where(months)
        gone = materialize(superseded_ids(inside, [name for name in schema.names if name != "id"], "id", ignore_case_and_trailing_blanks,
                                          [STORED_MONTH]), "dedup-removed-ids")
        marked = mark_stored_months(stored, gone)
        write_table(stamp_audit(marked.where("is_removed").select(schema.names), run_id, clock, ["id"]),
                    f"{folder}/deletion_log", "overwrite")
        log = spark.read.parquet(f"{folder}/deletion_log")
        write_table(marked.where("is_removed is null").select(*schema.names, STORED_MONTH), path,
                    "overwrite", [STORED_MONTH])
        period_run_log(spark, log, date_col, start, end, "month", clock, max(clock, dt.datetime.now())) \
            .write.mode("overwrite").parquet(f"{folder}/run_log")
    return DedupRun(read_stored_months(spark, path, schema).select(schema.names), log,
                    spark.read.parquet(f"{folder}/run_log"))
