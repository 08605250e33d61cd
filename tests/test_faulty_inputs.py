"""Inputs that once stopped a job or gave a wrong result; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from millrace.operators.mapping import ColumnMapping, apply_mappings
from millrace.plans import feed_load
from millrace.session import run_folder
from millrace.sources.tables import write_csv_by_key

HEADER = ("recordId|auditId|fileGroupId|fileDt|submitterId|usi|execTs|expiry|cp1|cp2|uti|notional|currency|"
          "accrualDays|valuationDate|reportDate")


def delivery(spark, path: str, records: list[str], minute: int):
    landed = dt.datetime(2025, 1, 2, 3, minute)
    return spark.createDataFrame([(path, landed, i, line) for i, line in enumerate([HEADER, *records], 1)],
                                 feed_load.LINE_SCHEMA)


def test_feed_state_survives_a_batch_without_records(spark):
    state = run_folder(spark, "feed-state")
    empty = delivery(spark, "in/TRDRPT_01_SUBA_20250102.txt.gz", [], 1)
    assert feed_load.run_feed_load(spark, empty, state, batch_id=0).target.count() == 0
    record = "7|AUD|G|2025-01-02|SUBA|U|2025-01-02 10:00:00||A|B|T|5|EUR|1|2025-01-02|2025-01-02"
    full = delivery(spark, "in2/TRDRPT_01_SUBA_20250102.txt.gz", [record], 2)
    assert [row.asset_class for row in feed_load.run_feed_load(spark, full, state, batch_id=1).target.collect()] == ["01"]
    assert feed_load.run_feed_load(spark, full, state).target.count() == 1


def test_backfill_changes_one_load_only(spark):
    lines = delivery(spark, "in/TRDRPT_CO_SUBA_20250102.txt.gz", [
        f"{i}|{load}|G|2025-01-02|SUBA|U|2025-01-02 10:00:00||A|B|T|5|EUR|1|2025-01-02|2025-01-02"
        for i, load in enumerate(["AUD1", "AUD2", ""])], 1)
    records = feed_load.parse_feed(lines).parsed.where("fits").withColumn("record_key", F.lit("old"))
    found = dict(feed_load.backfill_record_keys(records, "AUD1").select("audit_id", "record_key").collect())
    assert len(found.pop("AUD1")) == 32 and found == {"AUD2": "old", None: "old"}


def test_casting_rule_gives_null_for_bad_text(spark):
    rule = ColumnMapping(1, "x", "y", "int", "cast(source_column as int) + 1")
    rows = spark.createDataFrame([("4",), ("bad",)], "x string")
    assert [row.y for row in apply_mappings(rows, [rule]).collect()] == [5, None]


@pytest.mark.parametrize("rule, kind, found", [
    ("to_date(source_column, 'yyyyMMdd')", "date", [dt.date(2024, 1, 31), None, None]),
    ("source_column::int", "int", [20240131, None, None]),
    ("int(source_column)", "int", [20240131, None, None]),
    ("CAST (source_column as int) + 1", "int", [20240132, None, None]),
    ("concat('cast(', source_column)", "string", ["cast(20240131", "cast(bad", None]),
    ("concat('its source_column ', \"source_column\")", "string", ["its source_column source_column"] * 3)])
def test_rules_give_null_for_bad_values(spark, rule, kind, found):
    rows = spark.createDataFrame([("20240131",), ("bad",), (None,)], "x string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    assert [row.y for row in apply_mappings(rows, [ColumnMapping(1, "x", "y", kind, rule)]).collect()] == found
    assert spark.conf.get("spark.sql.ansi.enabled") == before


def test_one_named_csv_file_per_key(spark, tmp_path):
    rows = spark.createDataFrame([("a", "x.csv"), ("two\nlines", "x.csv"), ("b", "_y.csv")], "name string, file string")
    out = tmp_path / "export"
    write_csv_by_key(rows.repartition(3), str(out), "file")
    assert {path.name for path in out.iterdir() if path.suffix == ".csv"} == {"x.csv", "_y.csv"}
    assert (out / "_y.csv").read_text() == "name\nb\n"
    assert sorted(pd.read_csv(out / "x.csv")["name"]) == ["a", "two\nlines"]


def test_declared_state_schemas_fit_what_is_written(spark):
    catalog, parsed = feed_load.parse_feed(spark.createDataFrame([], feed_load.LINE_SCHEMA))
    catalog = feed_load.with_applicability(catalog, parsed)
    pointers = feed_load.last_delivery_per_slice(catalog).select(*feed_load.SLICE, "file_path", "landed_at")
    for name, rows in {"records": feed_load.final_target(parsed, catalog), "pointers": pointers}.items():
        declared = spark.createDataFrame([], feed_load.STATE_SCHEMAS[name]).schema
        assert declared.simpleString() == rows.schema.simpleString()
