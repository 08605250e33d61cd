"""Stored queries: one outcome per request, told apart by cause."""

from __future__ import annotations

import os
import re

import duckdb
import oracle
import pandas as pd
import pytest

from millrace.jobs.orders import saved_query_runner
from millrace.plans.saved_queries import run_requests


def expected(con: duckdb.DuckDBPyConnection, catalog: dict, name: str | None, args) -> tuple[str, int | None]:
    if not name or not name.strip():
        return "MISSING_NAME", None
    if name not in catalog:
        return "UNKNOWN_NAME", None
    values, sql = dict(args if args is not None else []), catalog[name]
    if not sql:
        return "FAILED", None
    used = set(re.findall(r":(\w+)", sql))
    try:
        rows = con.execute(re.sub(r":(\w+)", r"$\1", sql), {key: value for key, value in values.items() if key in used})
        return "SUCCEEDED", len(rows.fetchall())
    except Exception:
        return "FAILED", None


def test_every_request_has_its_outcome(spark, sf001):
    con = oracle.duck_connection(sf001)
    catalog = dict(con.execute("select query_name, sql from saved_queries").fetchall())
    requests = pd.read_parquet(os.path.join(sf001, "query_requests.parquet"))
    want = {row.request_id: expected(con, catalog, row.query_name, row.args) for row in requests.itertuples()}
    found = saved_query_runner(spark, sf001).collect()
    assert len(found) == len(want)
    assert {row.request_id: (row.status, row.row_count) for row in found} == want
    assert {row.status for row in found} == {"SUCCEEDED", "MISSING_NAME", "UNKNOWN_NAME", "FAILED"}
    assert all((row.message is None) == (row.status == "SUCCEEDED") for row in found)


@pytest.fixture
def catalog(spark):
    # Made-up queries, one of them slow.
    return spark.createDataFrame([
        ("slow", "select reflect('java.lang.Thread', 'sleep', 100L) from range(0, 600, 1, 2)"), ("quick", "select :word as word"),
        ("late_error", "select cast(:word as int) + id as n from range(3)")], "query_name string, sql string")


def test_a_slow_request_is_cancelled_alone(spark, catalog, tmp_path):
    requests = spark.createDataFrame(
        [(1, "slow", {}), (2, "quick", {"word": "it's; drop table x"}), (3, "late_error", {"word": "three"}),
         (4, "late_error", {"word": "4"}), (5, "quick", {"word": None}), (6, "quick", {})],
        "request_id long, query_name string, args map<string,string>")
    found = {row.request_id: row for row in run_requests(spark, catalog, requests, f"{tmp_path}/out", seconds=12).collect()}
    assert [found[i].status for i in range(1, 7)] == ["TIMED_OUT", "SUCCEEDED", "FAILED", "SUCCEEDED", "SUCCEEDED", "FAILED"]
    assert found[3].message.startswith("CAST_INVALID_INPUT") and found[6].message.startswith("UNBOUND_SQL_PARAMETER")
    assert spark.read.parquet(f"{tmp_path}/out/2").first().word == "it's; drop table x"
    assert found[4].row_count == 3
    assert spark.range(5).count() == 5


def test_no_requests(spark, catalog, tmp_path):
    none = spark.createDataFrame([], "request_id long, query_name string, args map<string,string>")
    assert run_requests(spark, catalog, none, str(tmp_path)).count() == 0
