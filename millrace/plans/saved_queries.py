"""Running stored SQL by name, for requests held in a table.

A request names a stored query and gives values for its parameters (``:name`` in the
text).  Spark binds them, so a value never becomes part of the statement.  Requests run
side by side, each under a job tag of its own: one that takes too long is cancelled
alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Event, Timer
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

OUTCOME_COLUMNS = "request_id BIGINT, query_name STRING, status STRING, row_count BIGINT, message STRING"


class Outcome(NamedTuple):
    """``status`` is SUCCEEDED, MISSING_NAME, UNKNOWN_NAME, FAILED or TIMED_OUT."""

    request_id: int
    query_name: str | None
    status: str
    row_count: int | None = None
    message: str | None = None


def _reason(error: Exception) -> str:
    """The error's condition and the first line of its text."""
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return ": ".join(filter(None, [condition or type(error).__name__, str(error).strip().split("\n")[0]]))


def run_request(spark: SparkSession, catalog: Mapping[str, str | None], request_id: int, name: str | None,
                args: Mapping[str, str | None] | None, out: str, seconds: float) -> Outcome:
    """Run one stored query, write its rows to ``out`` and report what became of it.

    Names match exactly, as two may differ by case only.
    """
    if name is None or not name.strip():
        return Outcome(request_id, name, "MISSING_NAME", message="no query name was given")
    if name not in catalog:
        return Outcome(request_id, name, "UNKNOWN_NAME", message=f"no stored query is named {name!r}")
    if catalog[name] is None:
        return Outcome(request_id, name, "FAILED", message="the stored query has no text")
    tag, late = f"saved-query-{request_id}", Event()

    def cancel() -> None:
        late.set()
        spark.sparkContext.cancelJobsWithTag(tag)
    timer = Timer(seconds, cancel)
    spark.sparkContext.addJobTag(tag)
    timer.start()
    try:
        spark.sql(catalog[name], args=dict(args or {})).write.mode("errorifexists").parquet(out)
        return Outcome(request_id, name, "SUCCEEDED", spark.read.parquet(out).count())
    except Exception as error:
        if late.is_set():
            return Outcome(request_id, name, "TIMED_OUT", message=f"cancelled after {seconds:g} seconds")
        return Outcome(request_id, name, "FAILED", message=_reason(error))
    finally:
        timer.cancel()
        spark.sparkContext.removeJobTag(tag)


def run_requests(spark: SparkSession, saved_queries: DataFrame, requests: DataFrame, out: str,
                 at_once: int = 4, seconds: float = 3600) -> DataFrame:
    """One outcome per row of ``requests`` (``request_id``, ``query_name``, ``args``).

    ``saved_queries`` has ``query_name`` and ``sql``; the tables those read are views of
    the session.  The rows of request 7 are written to ``<out>/7``; a request that
    fails or exceeds ``seconds`` does not touch the others.  Up to ``at_once`` requests
    run together and share the cluster.  Both tables are lists of commands for the
    driver, which holds them.
    """
    catalog = {row["query_name"]: row["sql"] for row in saved_queries.select("query_name", "sql").collect()}
    asked = requests.select("request_id", "query_name", "args").orderBy("request_id").collect()

    def run(row) -> Outcome:
        return run_request(spark, catalog, row["request_id"], row["query_name"], row["args"], f"{out}/{row['request_id']}", seconds)
    with ThreadPoolExecutor(at_once) as pool:
        outcomes = list(pool.map(inheritable_thread_target(spark)(run), asked))
    return spark.createDataFrame(outcomes, OUTCOME_COLUMNS)
