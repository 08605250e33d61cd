"""Feed jobs against a plain-Python reference that reads the delivered lines
and applies deliveries one at a time in landing order."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import os
import re

import pandas as pd
from pyspark.sql import functions as F
import pytest

from millrace.jobs import feed

NAME = re.compile(r"TRDRPT_([^_]+)_([^_]+)_([0-9]{8})")
COLUMNS = [  # output column, header names, kind, width
    ("record_id", ("recordId",), "bigint", None), ("audit_id", ("auditId",), "text", 50),
    ("file_group", ("fileGroupId",), "text", 10), ("file_date", ("fileDt",), "date", None),
    ("submitter_id", ("submitterId",), "text", 10), ("usi", ("usi",), "text", 42),
    ("exec_ts", ("execTs", "executionTs"), "timestamp", None),
    ("expiry", ("expiry",), "text", 500), ("cp1", ("cp1",), "text", 72),
    ("cp2", ("cp2", "counterparty2"), "text", 72), ("uti", ("uti",), "text", 52),
    ("notional", ("notional",), "decimal", None), ("currency", ("currency",), "text", 3),
    ("accrual_days", ("accrualDays",), "int", None),
    ("valuation_date", ("valuationDate",), "date", None),
    ("report_date", ("reportDate",), "date", None), ("upi", ("upi",), "text", 12),
    ("asset_class_dsb", ("assetClassDsb",), "text", None),
    ("instrument_type", ("instrumentType",), "text", None),
    ("base_product", ("baseProduct",), "text", None), ("sub_product", ("subProduct",), "text", None),
    ("notional_ccy", ("notionalCcy",), "text", 3), ("platform_id", ("platformId",), "text", None),
    ("cleared_ind", ("clearedInd",), "text", None), ("block_ind", ("blockInd",), "text", None),
]


def split(line: str) -> list[str]:
    out, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "|" and not inside:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def typed(kind: str, raw: str | None):
    if raw is None:
        return None, False
    try:
        if kind in ("bigint", "int"):
            if not re.fullmatch(r"[+-]?[0-9]+", raw):
                raise ValueError
            v = int(raw)
            limit = 2**63 if kind == "bigint" else 2**31
            if not -limit <= v < limit:
                raise ValueError
            return v, False
        if kind == "decimal":
            if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", raw):
                raise ValueError
            return decimal.Decimal(raw).quantize(decimal.Decimal("0.01"),
                                                 rounding=decimal.ROUND_HALF_UP), False
        if kind == "date":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                raise ValueError
            return dt.date.fromisoformat(raw), False
        if kind == "timestamp":
            m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?",
                             raw)
            z = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z", raw)
            if m:
                frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
                return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}.{frac}"), False
            if z:
                return dt.datetime.fromisoformat(f"{z.group(1)} {z.group(2)}"), False
            raise ValueError
    except ValueError:
        return None, True
    return raw, False


class Reference:
    """Parse every delivery the slow, obvious way."""

    def __init__(self, lines: pd.DataFrame):
        self.files = {}
        for path, grp in lines.groupby("file_path"):
            grp = grp.sort_values("line_no")
            header = grp[grp.line_no == 1].line.tolist()
            base = path.rsplit("/", 1)[-1]
            m = NAME.search(base)
            try:
                fdate = dt.datetime.strptime(m.group(3), "%Y%m%d").date() if m else None
            except ValueError:
                fdate = None
            names = header[0].split("|") if header else []
            self.files[path] = dict(
                landed_at=grp.landed_at.min(), names=names,
                layout={16: 1, 22: 2, 25: 3}.get(len(names)),
                slice=(m.group(1).upper(), fdate, m.group(2).upper()) if m else None,
                records=[(int(r.line_no), r.line) for r in grp.itertuples() if r.line_no > 1])
        self.records, self.faults = {}, []
        for path, f in self.files.items():
            if f["layout"] is None:
                continue
            for line_no, line in f["records"]:
                fields = split(line)
                if len(fields) != len(f["names"]):
                    self.faults.append((path, line_no - 1, None))
                    continue
                row, raw_exec = {}, None
                for col, headers, kind, width in COLUMNS:
                    pos = next((f["names"].index(h) for h in headers if h in f["names"]), None)
                    raw = None if pos is None else fields[pos].replace('"', "") or None
                    if col == "exec_ts":
                        raw_exec = raw
                    if kind == "text":
                        row[col] = raw[:width] if (raw is not None and width) else raw
                    else:
                        row[col], bad = typed(kind, raw)
                        if bad:
                            self.faults.append((path, line_no - 1, f["names"][pos]))
                key_parts = [raw_exec if c == "exec_ts" else row[c]
                             for c in ("usi", "exec_ts", "expiry", "cp1", "cp2", "uti")]
                text = "".join((p or "").strip(" ") for p in key_parts).upper()
                row["record_key"] = hashlib.md5(text.encode("utf-8")).hexdigest()
                self.records[(path, line_no)] = row
        faulty = {(p, n + 1) for p, n, _ in self.faults}
        self.clean = {k for k in self.records if k not in faulty}

    def applicable(self):
        order = sorted(self.files, key=lambda p: (self.files[p]["landed_at"], p))
        return [p for p in order if self.files[p]["slice"] and self.files[p]["layout"]]

    def final_target(self):
        target = {}
        for path in self.applicable():
            target[self.files[path]["slice"]] = path
        return {(p, n) for s, p in target.items() for (q, n) in self.clean if q == p}

    def dimension(self):
        dim, seen = [], set()
        for path in self.applicable():
            f = self.files[path]
            if f["layout"] not in (2, 3) or f["slice"][0] not in ("CR", "FX", "IR"):
                continue
            cols = ("upi", "asset_class_dsb", "instrument_type", "base_product", "sub_product",
                    "notional_ccy")
            tuples = {tuple(self.records[k][c] for c in cols) for k in self.clean if k[0] == path}
            new = [t for t in tuples if t[0] is None or t[0] not in seen]
            dim += new
            seen |= {t[0] for t in new if t[0] is not None}
        return sorted(dim, key=str)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(root):
        pytest.skip("missing tables")
    return root, Reference(pd.read_parquet(os.path.join(root, "feed_lines.parquet")))


def test_typed_records(spark, case):
    root, ref = case
    got = {(r["file_path"], r["line_no"]): r.asDict() for r in
           feed.feed_typed_records(spark, root).collect()}
    assert set(got) == set(ref.records)
    for key, want in ref.records.items():
        for col, *_ in COLUMNS:
            assert got[key][col] == want[col], (key, col, got[key][col], want[col])


def test_record_keys(spark, case):
    root, ref = case
    got = {(r[0], r[1]): r[2] for r in feed.feed_record_keys(spark, root).collect()}
    assert got == {k: v["record_key"] for k, v in ref.records.items()}


def test_load_errors(spark, case):
    root, ref = case
    got = sorted(((r[0], r[1], r[2]) for r in feed.feed_load_errors(spark, root)
                  .select("file_path", "line_number", "column_name").collect()), key=str)
    assert got == sorted(ref.faults, key=str)


def test_slice_replace_and_load(spark, case):
    root, ref = case
    got = {(r[0], r[1]) for r in feed.feed_slice_replace(spark, root)
           .select("file_path", "line_no").collect()}
    assert got == ref.final_target()
    loaded = {(r[0], r[1]) for r in feed.feed_load(spark, root)
              .select("file_path", "line_no").collect()}
    assert loaded == ref.final_target()


def test_product_dimension(spark, case):
    root, ref = case
    got = sorted((tuple(r) for r in feed.product_dimension_insert(spark, root).collect()), key=str)
    assert got == ref.dimension()


def test_count_reconcile(spark, case):
    root, ref = case
    got = {r["file_path"]: (r["expected_record_count"], r["actual_record_count"], r["balanced"])
           for r in feed.feed_count_reconcile(spark, root).collect()}
    want = {p: (len(ref.files[p]["records"]), sum(1 for k in ref.clean if k[0] == p), True)
            for p in ref.applicable()}
    assert got == want


def test_error_limit_fails_the_whole_delivery(spark, case):
    from millrace.plans import feed_load as L
    root, ref = case
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    catalog, parsed = L.parse_and_check(lines, max_errors=3)
    failed = {r.file_path for r in catalog.where("failed_on_errors").collect()}
    per_file = {}
    for path, _, _ in ref.faults:
        per_file[path] = per_file.get(path, 0) + 1
    assert failed == {p for p, n in per_file.items() if n >= 3}
    loaded = {r.file_path for r in L.final_target(parsed, catalog).select("file_path")
              .distinct().collect()}
    assert not loaded & failed


def test_submitter_quality(spark, case):
    root, ref = case
    got = {(r.submitter_id, r.asset_class, r.month): (r.deliveries, r.records, r.rejected_records)
           for r in feed.feed_submitter_quality(spark, root).collect()}
    want = {}
    faulty = {(p, n + 1) for p, n, _ in ref.faults}
    for path, f in ref.files.items():
        if not f["slice"]:
            continue
        ac, fdate, sub = f["slice"]
        month = fdate.replace(day=1) if fdate else None
        d, n, bad = want.get((sub, ac, month), (0, 0, 0))
        rejected = len({k for k in faulty if k[0] == path}) if f["layout"] else 0
        want[(sub, ac, month)] = (d + 1, n + len(f["records"]), bad + rejected)
    assert got == want


def test_incremental_batches_and_reload_match_one_load(spark, case, tmp_path):
    from millrace.plans import feed_load as L
    root, ref = case
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    order = sorted(ref.files, key=lambda p: (ref.files[p]["landed_at"], p))
    first, rest = order[: len(order) // 2], order[len(order) // 2:]
    state = str(tmp_path / "state")
    L.run_feed_load(spark, lines.where(F.col("file_path").isin(first)), state, batch_id=1)
    L.run_feed_load(spark, lines.where(F.col("file_path").isin(rest)), state, batch_id=2)
    got = {(r[0], r[1]) for r in L.current_target(spark, state)
           .select("file_path", "line_no").collect()}
    assert got == ref.final_target()
    L.run_feed_load(spark, lines, state, batch_id=3)
    again = {(r[0], r[1]) for r in L.current_target(spark, state)
             .select("file_path", "line_no").collect()}
    assert again == ref.final_target()
    compacted = str(tmp_path / "compacted")
    L.compact_state(spark, state, compacted)
    kept = {(r[0], r[1]) for r in L.current_target(spark, compacted)
            .select("file_path", "line_no").collect()}
    assert kept == ref.final_target()


def test_wide_layout_parses(spark):
    """A 278-field layout (made up for the test) parses by header name, so
    plan size grows with the layout but the job still runs and types fields."""
    from millrace.sources.feed import FieldSpec, deliveries, parse_records

    n = 278
    specs = [FieldSpec(f"c{i}", (f"h{i}",), "int" if i % 10 == 0 else "text", 8)
             for i in range(n)]
    header = "|".join(f"h{i}" for i in range(n))
    good = "|".join(str(i) if i % 10 == 0 else f"v{i}" for i in range(n))
    bad = "|".join("x" if i == 10 else (str(i) if i % 10 == 0 else f"v{i}") for i in range(n))
    rows = [("land/WIDE_A.txt", dt.datetime(2025, 1, 1), 1, header),
            ("land/WIDE_A.txt", dt.datetime(2025, 1, 1), 2, good),
            ("land/WIDE_A.txt", dt.datetime(2025, 1, 1), 3, bad)]
    lines = spark.createDataFrame(rows, "file_path STRING, landed_at TIMESTAMP_NTZ, "
                                        "line_no BIGINT, line STRING")
    parsed = parse_records(lines, deliveries(lines, {n: 1}), specs).collect()
    by_line = {r.line_no: r for r in parsed}
    assert by_line[2].c0 == 0 and by_line[2].c270 == 270 and by_line[2].c277 == "v277"
    assert by_line[2].faults == []
    assert [f.column_name for f in by_line[3].faults] == ["h10"]
