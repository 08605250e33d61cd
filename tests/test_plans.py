"""Physical-plan properties the jobs rely on at scale, read from explain()."""

from __future__ import annotations

import contextlib
import io

import pytest

from millrace.jobs import archive, feed, inventory, mapping, orders, report


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.startswith("Location:") and f"/{table}.parquet" in line)


def test_report_reads_positions_once_with_pushed_dates(spark, sf001):
    text = plan(report.concentration_report(spark, sf001))
    assert scans(text, "margin_positions") == 1
    assert "In(report_date, [" in text


def test_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(report.top_position_rows(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [
    report.concentration_report, report.positions_with_parent, archive.archive_duplicate_summary,
    archive.approx_duplicate_rate, archive.archive_duplicate_flags, feed.feed_file_names,
    orders.compare_loaded_tables, orders.order_upsert_audit,
    mapping.apply_column_mappings, inventory.jobs_latest_run, inventory.edit_job_tags,
])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonUDF"):
        assert node not in text


def test_daily_totals_read_positions_once(spark, sf001):
    assert scans(plan(report.daily_margin_totals(spark, sf001)), "margin_positions") == 1


def test_single_output_feed_jobs_read_the_lines_themselves(spark, sf001):
    for job in (feed.feed_typed_records, feed.feed_record_keys, feed.feed_load_errors, feed.feed_rejected_rows):
        assert scans(plan(job(spark, sf001)), "feed_lines") > 0
