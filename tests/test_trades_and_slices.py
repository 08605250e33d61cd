"""Trade activity, slice partitions and the quote-aware field split."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from millrace.jobs import feed
from millrace.plans import feed_load as L
from millrace.sources.feed import split_fields


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_split_reads_quotes_from_the_left_and_stays_flat(spark):
    many = "|".join(['"a|b"'] * 20_000)
    lines = {"a|b||": ["a", "b", "", ""], '"x|y"|z|': ['"x|y"', "z", ""], '|"': ["", '"'],
             'p"q|r': ['p"q|r'], "": [""], '""|"': ['""', '"'], many: ['"a|b"'] * 20_000}
    rows = spark.createDataFrame([(t,) for t in lines], "line string")
    assert {r.line: r.f for r in rows.select("line", split_fields(F.col("line")).alias("f")).collect()} == lines


def test_trade_activity_equals_a_loop_over_the_target(spark, sf0001):
    want = defaultdict(lambda: [0, None, 0, set()])
    for r in feed.feed_load(spark, sf0001).collect():
        month = r.report_date and r.report_date.replace(day=1)
        row = want[r.asset_class, month, r.currency]
        row[0] += 1
        if r.notional is not None:
            row[1] = (row[1] or 0) + r.notional
        row[2] += r.cleared_ind == "Y"
        row[3] |= {r.cp1, r.cp2} - {None}
    got = {tuple(r[:3]): tuple(r[3:]) for r in feed.trade_activity_report(spark, sf0001).collect()}
    assert got == {k: (n, s, c, len(p)) for k, (n, s, c, p) in want.items()}


def test_slice_partitions_hold_the_target_and_only_delivered_slices_change(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/feed_lines.parquet")
    path = str(tmp_path / "slices")
    catalog, parsed = L.parse_and_check(lines)
    whole = L.replace_slice_partitions(parsed, catalog, path)
    assert same_rows(whole.select(*feed.TARGET_COLUMNS), feed.feed_load(spark, sf0001))
    # A made-up later delivery of one slice that holds nothing but its header.
    last = L.last_delivery_per_slice(catalog).where("clean_records > 0").orderBy("file_path").first()
    emptied = (lines.where((F.col("file_path") == last.file_path) & (F.col("line_no") == 1)))
    rest = whole.where(F.col("file_path") != last.file_path).collect()
    catalog, parsed = L.parse_and_check(emptied)
    after = L.replace_slice_partitions(parsed, catalog, path)
    assert sorted(map(str, after.collect())) == sorted(map(str, rest))
