"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files millrace.zip millrace/__main__.py \\
        concentration_report /data/tables /data/out/report
    python -m millrace --list

The session takes its settings (master, checkpoint folder, shuffle
partitions) from spark-submit or spark-defaults; nothing is hard-coded.
"""

from __future__ import annotations

import argparse
import inspect

from millrace.jobs import archive, feed, inventory, mapping, orders, quality, report

FAMILIES = (report, archive, feed, orders, quality, mapping, inventory)


def available_jobs() -> dict:
    jobs = {}
    for module in FAMILIES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder with one <table>.parquet per input")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a known job, the tables folder and an output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"millrace-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
