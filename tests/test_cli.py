"""The command-line runner lists and runs jobs by name."""

from __future__ import annotations

from millrace.__main__ import main


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "summary")
    main(["job_run_summary", sf0001, out])
    assert spark.read.parquet(out).count() > 0
