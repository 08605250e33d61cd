"""Operator edge cases on small frames the tests build, plus invariants on
the test tables.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from millrace.functions.dates import widen_range
from millrace.jobs import archive, report
from millrace.operators.dedup import flag_duplicates
from millrace.operators.files import plan_flat_names
from millrace.operators.inventory import edit_tags
from millrace.plans.archive_dedup import period_run_log, remove_duplicates
from millrace.plans.concentration import month_end_dates, pending_dates
from millrace.sources.feed import record_key

D = dt.date


def test_dedup_null_keys_equal_and_text_exact(spark):
    rows = [(1, D(2024, 1, 5), None, "Ab"), (2, D(2024, 1, 5), None, "Ab"),
            (3, D(2024, 1, 5), None, "ab"), (4, D(2024, 1, 5), None, "Ab "),
            (5, D(2023, 1, 5), "x", "z"), (6, D(2023, 1, 5), "x", "z"), (7, None, "x", "z"),
            (8, None, "x", "z")]
    df = spark.createDataFrame(rows, "id BIGINT, report_date DATE, a STRING, b STRING")
    res = remove_duplicates(df, "report_date", D(2024, 1, 10), D(2024, 1, 20), "month",
                            dt.datetime(2025, 7, 1))
    assert sorted(r.id for r in res.removed.collect()) == [1]
    assert sorted(r.id for r in res.survivors.collect()) == [2, 3, 4, 5, 6, 7, 8]
    folded = remove_duplicates(df, "report_date", D(2024, 1, 10), D(2024, 1, 20), "month",
                               dt.datetime(2025, 7, 1), ignore_case_and_trailing_blanks=True)
    assert sorted(r.id for r in folded.removed.collect()) == [1, 2, 3]
    kept = {r.id: r.b for r in folded.survivors.collect()}
    assert kept[4] == "Ab "


def test_dedup_null_bounds_remove_nothing(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 5), "a"), (2, D(2024, 1, 5), "a")],
                               "id BIGINT, report_date DATE, a STRING")
    res = remove_duplicates(df, "report_date", None, None, "month", dt.datetime(2025, 7, 1))
    assert res.removed.count() == 0 and res.survivors.count() == 2


def test_run_log_has_empty_months(spark):
    removed = spark.createDataFrame([(D(2024, 3, 3),)], "report_date DATE")
    log = period_run_log(spark, removed, "report_date", D(2024, 1, 15), D(2024, 4, 2), "month",
                         dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 1, 0, 1))
    got = sorted((r.period_start, r.period_end, r.duplicates_found, r.status) for r in log.collect())
    assert got == [(D(2024, 1, 1), D(2024, 1, 31), 0, "Success"),
                   (D(2024, 2, 1), D(2024, 2, 29), 0, "Success"),
                   (D(2024, 3, 1), D(2024, 3, 31), 1, "Success"),
                   (D(2024, 4, 1), D(2024, 4, 30), 0, "Success")]


def test_widen_range():
    assert widen_range(D(2024, 2, 10), D(2024, 3, 20), "month") == (D(2024, 2, 1), D(2024, 3, 31))
    assert widen_range(D(2024, 2, 10), D(2024, 3, 20), "day") == (D(2024, 2, 10), D(2024, 3, 20))


def test_flag_duplicates_ranks_latest_first(spark):
    df = spark.createDataFrame([(1, "k"), (5, "k"), (3, "k"), (2, None), (4, None)],
                               "id BIGINT, k STRING")
    got = {r.id: (r.dup_rank, r.group_size) for r in flag_duplicates(df, ["k"]).collect()}
    assert got == {5: (1, 3), 3: (2, 3), 1: (3, 3), 4: (1, 2), 2: (2, 2)}


def test_archive_dedup_conserves_rows_and_is_idempotent(spark, sf001):
    src = spark.read.parquet(f"{sf001}/futures_archive.parquet")
    kept = archive.archive_dedup(spark, sf001)
    removed = archive.archive_deletion_log(spark, sf001)
    assert kept.count() + removed.count() == src.count()
    assert kept.select("id").intersect(removed.select("id")).count() == 0
    again = remove_duplicates(kept, "report_date", D(2023, 1, 1), D(2025, 6, 30), "month",
                              dt.datetime(2025, 7, 1))
    assert again.removed.count() == 0
    assert archive.archive_dedup_collated(spark, sf001).count() <= kept.count()


def test_approx_duplicate_rate_within_bounds(spark, sf001):
    approx = {r.month: r for r in archive.approx_duplicate_rate(spark, sf001).collect()}
    exact = {r.month: r for r in archive.archive_duplicate_summary(spark, sf001)
             .groupBy("month").agg(F.sum("n_rows").alias("n"), F.sum("dup_rows").alias("d"))
             .collect()}
    assert approx.keys() == exact.keys()
    for m, e in exact.items():
        keys = e.n - e.d
        assert abs(approx[m].approx_keys - keys) <= 0.05 * keys
        assert abs(approx[m].approx_dup_share - e.d / e.n) <= 0.05


def test_report_shares_between_zero_and_one(spark, sf001):
    for r in report.top5_shares(spark, sf001).collect():
        for v in (r.fo_top5, r.swaps_top5, r.total_top5):
            assert v is None or 0.0 <= v <= 1.0 + 1e-12


def test_month_end_dates_and_pending():
    assert month_end_dates(D(2024, 8, 1), D(2024, 11, 30)) == [
        D(2024, 8, 30), D(2024, 9, 30), D(2024, 10, 31), D(2024, 11, 29)]
    assert pending_dates(D(2025, 6, 30), D(2025, 7, 1)) == []
    assert pending_dates(D(2025, 4, 30), D(2025, 7, 1)) == [D(2025, 5, 30), D(2025, 6, 30)]


def test_record_key_joins_without_separator(spark):
    df = spark.createDataFrame([(" AB", "c", None), ("a", "BC ", None)],
                               "usi STRING, exec_raw STRING, expiry STRING")
    keys = [r[0] for r in df.select(record_key(parts=("usi", "exec_ts", "expiry"))).collect()]
    assert keys[0] == keys[1]


def test_plan_flat_names_suffixes_clashes(spark):
    df = spark.createDataFrame([("a/x.txt.gz",), ("b/x.txt.gz",), ("c/x",), ("d/x",), ("e/x_1",)],
                               "path STRING")
    got = {r.path: (r.dest_name, r.new_clash) for r in plan_flat_names(df).collect()}
    assert got["a/x.txt.gz"] == ("x.txt.gz", False)
    assert got["b/x.txt.gz"] == ("x_1.txt.gz", False)
    assert got["d/x"] == ("x_1", True) and got["e/x_1"] == ("x_1", True)


def test_edit_tags_null_map_and_case(spark):
    df = spark.createDataFrame(
        [("j1", None), ("j2", {"OWNER": " ", "Env": "dev", "DataClass": "secret", "env": "DEV"})],
        "name STRING, tags MAP<STRING,STRING>")
    got = {r.name: r.tags for r in edit_tags(df).collect()}
    assert got["j1"] == {"DataClass": "internal"}
    assert got["j2"] == {"Env": "", "env": "DEV", "DataClass": "internal"}


def test_parse_temporal(spark):
    from millrace.functions.dates import parse_date, parse_timestamp
    df = spark.createDataFrame([("2024-02-29", "2024-01-02 03:04:05.5"), ("2023-02-29", "2024-01-02T03:04:05Z"),
                                ("20240101", "2024-01-02T03:04:05"), (None, "")], "d STRING, t STRING")
    got = [(r[0], r[1]) for r in df.select(parse_date("d"), parse_timestamp("t")).collect()]
    assert got == [(D(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 500000)),
                   (None, dt.datetime(2024, 1, 2, 3, 4, 5)), (None, None), (None, None)]


def test_bucketed_flags_equal_single_window(spark):
    rows = [(i, "hot" if i % 3 else None, i % 2) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "id BIGINT, k STRING, j INT")
    plain = {r.id: (r.dup_rank, r.group_size) for r in flag_duplicates(df, ["k", "j"]).collect()}
    bucketed = {r.id: (r.dup_rank, r.group_size)
                for r in flag_duplicates(df, ["k", "j"], bucket_width=7).collect()}
    assert plain == bucketed


def test_failed_dedup_run_logs_each_period(spark, tmp_path):
    import pytest
    from millrace.plans.archive_dedup import run_dedup
    # A made-up archive whose text column fails when computed, to force a run failure.
    df = spark.createDataFrame([(1, D(2024, 1, 5), "a"), (2, D(2024, 2, 5), "a")],
                               "id BIGINT, report_date DATE, a STRING")
    broken = df.withColumn("a", F.when(F.col("id") > 0, F.raise_error(F.lit("disk went away"))))
    out = str(tmp_path / "dedup")
    with pytest.raises(Exception):
        run_dedup(spark, broken, out, "report_date", D(2024, 1, 1), D(2024, 2, 29), "month",
                  dt.datetime(2025, 7, 1))
    log = spark.read.parquet(f"{out}/run_log").collect()
    assert sorted(r.period_start for r in log) == [D(2024, 1, 1), D(2024, 2, 1)]
    assert all(r.status == "Failed" and "disk went away" in r.error_message for r in log)


def test_archive_layouts_and_warehouse_formats(spark):
    from millrace.functions.dates import parse_with_format, spark_pattern
    from millrace.functions.paths import archive_location
    assert spark_pattern("YYYY-MM-DD HH24:MI:SS") == "yyyy-MM-dd HH:mm:ss"
    df = spark.createDataFrame([("in/x/TRDRPT_IR_SUBA_20240102.txt.zip", "SUBA", "IR",
                                 "2024-01-02 13:14:15", "2024-13-01")],
                               "p STRING, s STRING, a STRING, t STRING, bad STRING")
    row = df.select(
        archive_location("flat", "p", "s", "a").alias("flat"),
        archive_location("per_submitter", "p", "s", "a").alias("sub"),
        archive_location("subfolder_submitter", "p", "s", "a", subfolder="done").alias("fixed"),
        archive_location("arch/{asset_class}/{submitter}/{base_name}", "p", "s", "a").alias("tpl"),
        parse_with_format("t", "YYYY-MM-DD HH24:MI:SS", "timestamp").alias("ts"),
        parse_with_format("bad", "YYYY-MM-DD").alias("d")).first()
    assert row.flat == "archive/trdrpt/TRDRPT_IR_SUBA_20240102.txt.zip"
    assert row.sub == "archive/trdrpt/SUBA/TRDRPT_IR_SUBA_20240102.txt.zip"
    assert row.fixed == "archive/trdrpt/done/SUBA/TRDRPT_IR_SUBA_20240102.txt.zip"
    assert row.tpl == "arch/IR/SUBA/TRDRPT_IR_SUBA_20240102.txt.zip"
    assert row.ts == dt.datetime(2024, 1, 2, 13, 14, 15) and row.d is None


def test_excluded_plus_eligible_is_every_position(spark, sf001):
    total = spark.read.parquet(f"{sf001}/margin_positions.parquet").count()
    excluded = report.excluded_positions_summary(spark, sf001).agg(F.sum("n_rows")).first()[0]
    assert excluded + report.eligible_positions(spark, sf001).count() == total


def test_report_history_publishes_dated_and_current_copies(spark, sf001, tmp_path):
    from millrace.plans.concentration import update_report_history
    positions = spark.read.parquet(f"{sf001}/margin_positions.parquet")
    firms = spark.read.parquet(f"{sf001}/firm_snapshots.parquet")
    pub = str(tmp_path / "pub")
    new = update_report_history(spark, positions, firms, str(tmp_path / "history"), pub,
                                D(2025, 7, 1), first_month=D(2025, 1, 1))
    n = new.count()
    assert n > 0
    for name in ("concentration_20250701", "concentration_current"):
        rows = spark.read.option("header", True).csv(f"{pub}/{name}").collect()
        assert len(rows) == n
        assert all(r["Top5 % Futures"] is None or r["Top5 % Futures"].endswith("%") for r in rows)
        assert all("/" in r["Business Date"] for r in rows)


def test_stored_archive_rewrites_only_months_that_lose_rows(spark, tmp_path):
    from millrace.plans.archive_dedup import dedup_stored_months, read_stored_months, store_by_month
    rows = [(1, D(2024, 1, 5), "a"), (2, D(2024, 1, 5), "a"), (3, D(2024, 2, 5), "a"), (4, D(2024, 3, 5), None),
            (5, D(2024, 3, 5), None), (6, None, "a"), (7, None, "a"), (8, D(2024, 4, 1), "b"), (9, D(2024, 4, 1), "b")]
    df = spark.createDataFrame(rows, "id BIGINT, report_date DATE, a STRING")
    path, logs = tmp_path / "archive", str(tmp_path / "logs")
    store_by_month(df, str(path), "report_date")

    def files():
        return {folder.name: {file.name for file in folder.glob("part-*")} for folder in path.glob("stored_month=*")}
    before = files()

    def run():
        return dedup_stored_months(spark, str(path), df.schema, logs, "report_date", D(2024, 1, 10), D(2024, 3, 20),
                                   dt.datetime(2025, 7, 1), "run-1")
    first = run()
    assert {row.id for row in first.table.collect()} == {2, 3, 5, 6, 7, 8, 9}
    assert {(row.id, row.run_id) for row in first.deletion_log.collect()} == {(1, "run-1"), (4, "run-1")}
    assert {row.period_start.month: row.duplicates_found for row in first.run_log.collect()} == {1: 1, 2: 0, 3: 1}
    after = files()
    assert {name for name in before if before[name] != after[name]} == {"stored_month=202401", "stored_month=202403"}
    assert run().deletion_log.count() == 0 and files() == after

    empty = str(tmp_path / "empty")
    store_by_month(df.limit(0), empty, "report_date")
    assert read_stored_months(spark, empty, df.schema).count() == 0


def test_archive_ranks_count_no_key_beside_the_ranking(spark):
    from millrace.operators.dedup import duplicate_positions
    rows = [(1, "ab", "c", 0.0), (2, "a", "bc", 0.0), (9, "ab", "c", -0.0), (30, "ab", "c", 0.0), (4, None, "c", 0.0),
            (5, "", "c", 0.0), (6, None, "c", 0.0), (7, "c", None, None), (8, "-", "c", None)]
    df = spark.createDataFrame(rows, "id BIGINT, a STRING, b STRING, x DOUBLE")
    found = duplicate_positions(df, ["a", "b", "x"], bucket_width=8)
    assert {row.id: (row.dup_rank, row.group_size) for row in found.collect()} == {
        30: (1, 3), 9: (2, 3), 1: (3, 3), 6: (1, 2), 4: (2, 2), 2: (1, 1), 5: (1, 1), 7: (1, 1), 8: (1, 1)}
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_stored_months_are_marked_a_few_at_a_time(spark, tmp_path, monkeypatch):
    from millrace.plans import archive_dedup as A
    rows = [(10 * month + copy, D(2024, month, 5), "a") for month in range(1, 5) for copy in range(month)]
    df = spark.createDataFrame(rows, "id BIGINT, report_date DATE, a STRING")
    monkeypatch.setattr(A, "IDS_AT_ONCE", 2)  # month 4 loses three rows, more than fit at once
    path = str(tmp_path / "archive")
    A.store_by_month(df, path, "report_date")
    run = A.dedup_stored_months(spark, path, df.schema, str(tmp_path / "logs"), "report_date", D(2024, 1, 1),
                                D(2024, 4, 30), dt.datetime(2025, 7, 1), "run-1")
    assert sorted(row.id for row in run.table.collect()) == [10, 21, 32, 43]
    assert sorted(row.id for row in run.deletion_log.collect()) == [20, 30, 31, 40, 41, 42]


def test_removal_groups_by_a_digest_of_the_key(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 5), "a"), (2, D(2024, 1, 5), "a")], "id BIGINT, report_date DATE, a STRING")
    kept = remove_duplicates(df, "report_date", D(2024, 1, 1), D(2024, 1, 31)).survivors
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "sha2(" in plan and "hashpartitioning(_k_" not in plan
    assert [row.id for row in kept.collect()] == [2]


def looked_up_rows(spark, monkeypatch, folder, **options):
    """A small run, and the columns of every table it stored on the way."""
    from millrace.plans import archive_dedup as A
    stored = []
    keep = A.materialize
    monkeypatch.setattr(A, "materialize", lambda df, label: stored.append(df.columns) or keep(df, label))
    rows = [(1, D(2024, 1, 5), "a"), (1, D(2024, 1, 5), "a"), (2, D(2024, 1, 5), "A "), (3, D(2024, 1, 5), "a"), (4, None, "a")]
    df = spark.createDataFrame(rows, "id BIGINT, report_date DATE, a STRING")
    run = A.run_dedup(spark, df, str(folder), "report_date", D(2024, 1, 1), D(2024, 2, 29), "month",
                      dt.datetime(2025, 7, 1), **options)
    return run, stored


def test_removal_looks_whole_rows_up_once(spark, tmp_path, monkeypatch):
    run, stored = looked_up_rows(spark, monkeypatch, tmp_path / "run")
    assert stored == [["id"], ["id", "report_date", "a", "is_removed"]]
    assert sorted(row.id for row in run.table.collect()) == [2, 3, 4]


def test_removal_by_folded_text_looks_whole_rows_up_once(spark, tmp_path, monkeypatch):
    run, stored = looked_up_rows(spark, monkeypatch, tmp_path / "run", ignore_case_and_trailing_blanks=True)
    assert len(stored) == 2 and sorted(row.id for row in run.table.collect()) == [3, 4]


def test_deletion_log_is_read_from_the_marked_rows(spark, tmp_path, monkeypatch):
    run, stored = looked_up_rows(spark, monkeypatch, tmp_path / "run")
    assert "is_removed" in stored[-1] and run.deletion_log.columns == ["id", "report_date", "a", "deleted_at"]
    assert [row.id for row in run.deletion_log.collect()] == [1, 1]


def test_run_log_counts_the_marked_rows(spark, tmp_path, monkeypatch):
    run, stored = looked_up_rows(spark, monkeypatch, tmp_path / "run")
    assert "is_removed" in stored[-1]
    assert {row.period_start.month: row.duplicates_found for row in run.run_log.collect()} == {1: 2, 2: 0}


def run_with_few_copies(spark, monkeypatch, folder, **options):
    """400 rows of which every hundredth has an older copy, and the rows that were looked up by id."""
    from millrace.plans import archive_dedup as A
    counts = {}
    keep = A.materialize

    def counted(df, label):
        table = keep(df, label)
        counts[label] = table.count()
        return table
    monkeypatch.setattr(A, "materialize", counted)
    rows = [(i, D(2024, 1 + i % 3, 5), f"t{i}") for i in range(400)] + [(-i, D(2024, 1 + i % 3, 5), f"t{i}") for i in (100, 200, 300)]
    df = spark.createDataFrame([*rows, (None, D(2024, 1, 5), "no id")], "id BIGINT, report_date DATE, a STRING")
    run = A.run_dedup(spark, df, str(folder), "report_date", D(2024, 1, 1), D(2024, 2, 29), "month",
                      dt.datetime(2025, 7, 1), **options)
    return run, counts["dedup-marked"]


def test_removal_by_folded_text_leaves_certain_rows_in_place(spark, tmp_path, monkeypatch):
    run, looked_up = run_with_few_copies(spark, monkeypatch, tmp_path / "run", ignore_case_and_trailing_blanks=True)
    assert looked_up < 10
    assert {row.id for row in run.table.collect()} == {None, -200, *range(400)} and run.table.count() == 402


def test_deletion_log_needs_no_lookup_of_certain_rows(spark, tmp_path, monkeypatch):
    run, looked_up = run_with_few_copies(spark, monkeypatch, tmp_path / "run")
    assert looked_up < 10 and sorted(row.id for row in run.deletion_log.collect()) == [-300, -100]


def test_run_log_needs_no_lookup_of_certain_rows(spark, tmp_path, monkeypatch):
    run, looked_up = run_with_few_copies(spark, monkeypatch, tmp_path / "run")
    assert looked_up < 10
    assert {row.period_start.month: row.duplicates_found for row in run.run_log.collect()} == {1: 1, 2: 1}
