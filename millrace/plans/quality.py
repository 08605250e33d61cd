"""Rule-driven checks and the validated product load.

Column contracts come from a small control table of JSON specifications.
The specifications are collected to the driver (they are a handful of rows),
compiled to one aggregate per checked table, and the per-rule outcomes are
returned as a DataFrame.  Row rules run as one projection over the staged
rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import quality as Q

CONTRACT_MESSAGES = {
    "missing": "Column does not exist in the table.",
    "type": "Data type does not match.",
    "values": "Not all values match valid values.",
    "no_values": "Rule cannot be evaluated: the list of valid values is empty.",
    "not_castable": "Rule cannot be evaluated: a valid value does not convert to the column type.",
    "bad_spec": "Rule cannot be evaluated: the specification is not valid JSON.",
    "no_table": "Rule cannot be evaluated: the table does not exist.",
}


def _rules(specs: DataFrame) -> list:
    return Q.parse_rule_specs(specs).orderBy("spec_id", "position").collect()


def domain_probe(spark: SparkSession, specs: DataFrame,
                 tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per rule whose column exists and whose list has an item: does any
    row of the named table hold one of the items?"""
    rules = _rules(specs)
    planned: dict[str, list] = {}
    meta = []
    for r in rules:
        if not r["parse_ok"] or r["table_name"] not in tables:
            continue
        table = tables[r["table_name"]]
        types = {f.name: f.dataType for f in table.schema.fields}
        items = Q.value_items(r["valid_values"])
        if r["column_name"] not in types or not items:
            continue
        pid = f"p{r['spec_id']}_{r['position']}"
        meta.append((r["spec_id"], r["position"], r["column_name"], r["table_name"], pid))
        planned.setdefault(r["table_name"], []).append((pid, r["column_name"], items))
    found = {}
    for name, probes in planned.items():
        found.update(Q.probe_values(tables[name], probes))
    rows = [(s, p, c, found[pid][1]) for s, p, c, _, pid in meta]
    return spark.createDataFrame(
        rows, "spec_id BIGINT, position INT, column_name STRING, any_match BOOLEAN")


def contract_check(spark: SparkSession, specs: DataFrame,
                   tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failing rules only, in rule order: column exists, base type matches
    (when given), and some row holds an allowed value (when a list is
    given).  A rule that cannot be evaluated is reported as a failure with
    its own message."""
    rules = _rules(specs)
    pending = []
    out = []
    planned: dict[str, list] = {}
    for r in rules:
        base = (r["spec_id"], r["column_name"], r["expected_type"], r["valid_values"])
        if not r["parse_ok"]:
            out.append((*base, CONTRACT_MESSAGES["bad_spec"]))
            continue
        table = tables.get(r["table_name"])
        if table is None:
            out.append((*base, CONTRACT_MESSAGES["no_table"]))
            continue
        types = {f.name: f.dataType for f in table.schema.fields}
        col = r["column_name"]
        if col not in types:
            out.append((*base, CONTRACT_MESSAGES["missing"]))
            continue
        expected = r["expected_type"]
        if expected is not None and expected.strip().lower() != Q.warehouse_type_name(types[col]):
            out.append((*base, CONTRACT_MESSAGES["type"]))
            continue
        if r["valid_values"] is None:
            continue
        items = Q.value_items(r["valid_values"])
        if not items:
            out.append((*base, CONTRACT_MESSAGES["no_values"]))
            continue
        pid = f"p{r['spec_id']}_{r['position']}"
        planned.setdefault(r["table_name"], []).append((pid, col, items))
        pending.append((base, pid))
    found = {}
    for name, probes in planned.items():
        found.update(Q.probe_values(tables[name], probes))
    for base, pid in pending:
        all_convert, any_match = found[pid]
        if not all_convert:
            out.append((*base, CONTRACT_MESSAGES["not_castable"]))
        elif not any_match:
            out.append((*base, CONTRACT_MESSAGES["values"]))
    return spark.createDataFrame(
        [(s, c, e, v, False, m) for s, c, e, v, m in out],
        "spec_id BIGINT, column_name STRING, expected_type STRING, provided_values STRING, "
        "is_valid BOOLEAN, error_message STRING")


class ValidatedLoad(NamedTuple):
    target: DataFrame
    rule_hits: DataFrame
    verdicts: DataFrame
    error_report: DataFrame


def promoted_rows(staging: DataFrame, verdicts: DataFrame, key: str = "audit_id",
                  slice_cols: tuple[str, ...] = ("submitter_id", "business_date")) -> DataFrame:
    """Final reference rows when accepted loads apply in ``key`` order, each
    replacing the slices (submitter, business date) it holds.

    A row survives when no later accepted load holds its slice: per slice,
    only the greatest accepted load id is kept (a partial aggregate, then a
    join on the slice).
    """
    accepted = verdicts.where(F.col("verdict") != "reject").select(key)
    rows = staging.join(accepted, key, "left_semi")
    last = rows.groupBy(*slice_cols).agg(F.max(key).alias("_last"))
    cond = [rows[c].eqNullSafe(last[c]) for c in slice_cols] + [rows[key] == last["_last"]]
    return rows.join(last, cond, "left_semi")


def run_validated_load(spark: SparkSession, staging: DataFrame, clock: dt.datetime,
                       out: str) -> ValidatedLoad:
    """Run both rule sets on every staged load, write the rule hits, the
    verdicts and an error report (accepted loads with warnings), then
    promote only the accepted loads into ``out/target``."""
    hits = Q.check_mandatory(staging, clock).unionByName(Q.check_domains(staging, clock))
    hits.write.mode("overwrite").parquet(f"{out}/rule_hits")
    verdicts = Q.load_verdicts(staging)
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    report = (spark.read.parquet(f"{out}/rule_hits").where(F.col("rule_id") == 2)
              .join(verdicts.where(F.col("verdict") == "accept_with_report"), "audit_id",
                    "left_semi"))
    report.write.mode("overwrite").parquet(f"{out}/error_report")
    promoted_rows(staging, verdicts).write.mode("overwrite").parquet(f"{out}/target")
    read = spark.read
    return ValidatedLoad(read.parquet(f"{out}/target"), read.parquet(f"{out}/rule_hits"),
                         verdicts, read.parquet(f"{out}/error_report"))
