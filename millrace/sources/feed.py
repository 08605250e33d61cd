"""Versioned, pipe-delimited trade-report feeds, parsed and typed by Spark.

A delivery arrives as one file whose first line is a header.  Three layouts
exist, told apart by header width; later layouts rename two fields and
append others.  Input here is a table of delivered lines
``(file_path, landed_at, line_no, line)`` (see
:mod:`millrace.sources.files` for turning zip/gzip files into such lines).

Every record is split on '|' outside double quotes with a JVM regular
expression, mapped to output columns by its header's field names (so a
column that a layout lacks is NULL), cut to width and typed.  Values that
fail their type become NULL and produce a fault; a record whose field count
differs from its header produces one fault.  Faults are an array column on
the record, so errors, rejects and loads all derive from one parse.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import ISO_DATE, ISO_TIMESTAMP, ISO_TIMESTAMP_ZULU


class FieldSpec(NamedTuple):
    column: str
    header_names: tuple[str, ...]
    kind: str  # text, bigint, int, decimal, date, timestamp
    width: int | None = None


# Output columns of the trade-report feed, the header names that feed each,
# their type and their maximum text width.
TRADE_REPORT_FIELDS: list[FieldSpec] = [
    FieldSpec("record_id", ("recordId",), "bigint"),
    FieldSpec("audit_id", ("auditId",), "text", 50),
    FieldSpec("file_group", ("fileGroupId",), "text", 10),
    FieldSpec("file_date", ("fileDt",), "date"),
    FieldSpec("submitter_id", ("submitterId",), "text", 10),
    FieldSpec("usi", ("usi",), "text", 42),
    FieldSpec("exec_ts", ("execTs", "executionTs"), "timestamp"),
    FieldSpec("expiry", ("expiry",), "text", 500),
    FieldSpec("cp1", ("cp1",), "text", 72),
    FieldSpec("cp2", ("cp2", "counterparty2"), "text", 72),
    FieldSpec("uti", ("uti",), "text", 52),
    FieldSpec("notional", ("notional",), "decimal"),
    FieldSpec("currency", ("currency",), "text", 3),
    FieldSpec("accrual_days", ("accrualDays",), "int"),
    FieldSpec("valuation_date", ("valuationDate",), "date"),
    FieldSpec("report_date", ("reportDate",), "date"),
    FieldSpec("upi", ("upi",), "text", 12),
    FieldSpec("asset_class_dsb", ("assetClassDsb",), "text"),
    FieldSpec("instrument_type", ("instrumentType",), "text"),
    FieldSpec("base_product", ("baseProduct",), "text"),
    FieldSpec("sub_product", ("subProduct",), "text"),
    FieldSpec("notional_ccy", ("notionalCcy",), "text", 3),
    FieldSpec("platform_id", ("platformId",), "text"),
    FieldSpec("cleared_ind", ("clearedInd",), "text"),
    FieldSpec("block_ind", ("blockInd",), "text"),
]

# Layout number by header width; the newest layout has every field.
TRADE_REPORT_LAYOUTS = {16: 1, 22: 2, 25: 3}

# Fields that make up a record's business hash key, in order.
RECORD_KEY_FIELDS = ("usi", "exec_ts", "expiry", "cp1", "cp2", "uti")

DECIMAL_TYPE = "decimal(38,2)"
RAW_VALUE_WIDTH = 1024

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def split_fields(line: Column, sep: str = "|", quote: str = '"') -> Column:
    """Split on ``sep`` outside ``quote``, keeping empty trailing fields; a quote
    that is never closed reaches to the end of the line.

    Lines without a quote take a plain split.  Quoted lines are read once from left
    to right: with a separator put before the line, every field is one match, and the
    possessive repeats neither go back nor recurse, however many fields there are.
    """
    s, q = "\\" + sep, quote
    field = rf"{s}((?:[^{s}{q}]++|{q}[^{q}]*+(?:{q}|\z))*+)"
    quoted = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), F.lit(1))
    return F.when(F.instr(line, quote) == 0, F.split(line, s, -1)).otherwise(quoted)


def unquote(field: Column, quote: str = '"') -> Column:
    """Remove quote characters; empty text becomes NULL."""
    return F.nullif(F.replace(field, F.lit(quote), F.lit("")), F.lit(""))


def fence(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s columns once per row before anything above reads them.

    Catalyst substitutes projected expressions into filters it pushes down,
    so a later ``where(size(faults) > 0)`` would otherwise re-run the field
    split for every field it mentions.  A one-row generator is a boundary
    that filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def header_width(header: Column, sep: str = "|") -> Column:
    return F.size(F.split(header, "\\" + sep, -1))


def deliveries(lines: DataFrame, layouts: dict[int, int] = TRADE_REPORT_LAYOUTS) -> DataFrame:
    """One row per delivered file: landing time, header, width, layout and
    record count.  Counts are a partial (hash) aggregate and the header is
    line 1 of each file, joined on the file path."""
    stats = lines.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.when(F.col("line_no") > 1, F.lit(1))).alias("n_records"))
    headers = lines.where(F.col("line_no") == 1).select("file_path", F.col("line").alias("header"))
    d = stats.join(headers, "file_path", "left")
    width = header_width(F.col("header"))
    layout = None
    for w, n in layouts.items():
        layout = F.when(width == w, F.lit(n)) if layout is None else layout.when(width == w, F.lit(n))
    return d.select("file_path", "landed_at", "header", width.cast("int").alias("header_fields"),
                    layout.alias("layout"), F.split("header", r"\|", -1).alias("header_names"),
                    "n_records")


def missing_field_count(layout: Column,
                        layouts: dict[int, int] = TRADE_REPORT_LAYOUTS) -> Column:
    """Fields of the newest (widest) layout that a layout lacks; NULL for
    an unknown layout."""
    newest = max(layouts)
    expr = None
    for width, n in layouts.items():
        expr = (F.when(layout == n, F.lit(newest - width)) if expr is None
                else expr.when(layout == n, F.lit(newest - width)))
    return expr.cast("int")


def _sql_str(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _typed_sql(spec: FieldSpec, raw: str) -> str:
    """SQL for one field's typed value from its raw text column ``raw``."""
    if spec.kind == "text":
        return f"substring({raw}, 1, {spec.width})" if spec.width else raw
    if spec.kind in ("bigint", "int"):
        return f"CASE WHEN {raw} RLIKE {_sql_str(_INTEGER)} THEN try_cast({raw} AS {spec.kind}) END"
    if spec.kind == "decimal":
        return (f"CASE WHEN {raw} RLIKE {_sql_str(_DECIMAL)} "
                f"THEN try_cast({raw} AS {DECIMAL_TYPE}) END")
    if spec.kind == "date":
        return f"CASE WHEN {raw} RLIKE {_sql_str(ISO_DATE)} THEN try_cast({raw} AS DATE) END"
    if spec.kind == "timestamp":
        return (f"CASE WHEN {raw} RLIKE {_sql_str(ISO_TIMESTAMP)} "
                f"THEN try_cast({raw} AS TIMESTAMP_NTZ) "
                f"WHEN {raw} RLIKE {_sql_str(ISO_TIMESTAMP_ZULU)} "
                f"THEN try_cast(regexp_replace(regexp_replace({raw}, 'T', ' '), 'Z', '') "
                f"AS TIMESTAMP_NTZ) END")
    raise ValueError(f"unknown field kind {spec.kind!r}")


def _fault_sql(name: str, kind: str | None, raw: str, reason: str) -> str:
    kind_sql = _sql_str(kind) if kind else "CAST(NULL AS STRING)"
    return (f"named_struct('column_name', {name}, 'column_type', {kind_sql}, "
            f"'raw_value', substring({raw}, 1, {RAW_VALUE_WIDTH}), 'reason', {_sql_str(reason)})")


def _position_sql(spec: FieldSpec) -> str:
    found = ", ".join(f"array_position(header_names, {_sql_str(n)})" for n in spec.header_names)
    return f"CAST(greatest({found}, 0) AS INT)"


def field_positions(delivered: DataFrame,
                    fields: Sequence[FieldSpec] = TRADE_REPORT_FIELDS) -> DataFrame:
    """Per delivery of a known layout: the 1-based position of each output
    column in its header (0 when absent) and the header name found there.
    Computed once per file, not once per record."""
    cols = ["file_path", "header_fields", "layout"]
    for spec in fields:
        pos = _position_sql(spec)
        cols += [f"{pos} AS `_p_{spec.column}`",
                 f"CASE WHEN {pos} > 0 THEN get(header_names, {pos} - 1) END "
                 f"AS `_h_{spec.column}`"]
    return delivered.where(F.col("layout").isNotNull()).selectExpr(*cols)


def parse_records(lines: DataFrame, delivered: DataFrame,
                  fields: Sequence[FieldSpec] = TRADE_REPORT_FIELDS,
                  keep_raw: dict[str, str] | None = None) -> DataFrame:
    """Every record (line_no > 1) of a delivery with a known layout, typed,
    with its raw key text, field-count check and array of faults.

    The per-delivery field positions (one row per file) join the records on
    file_path; adaptive execution broadcasts them when they are small and
    shuffles otherwise.  The per-field expressions are written as SQL text,
    so a wide layout costs one call to plan rather than thousands.
    """
    meta = field_positions(delivered, fields)
    recs = (lines.where(F.col("line_no") > 1)
            .select("file_path", "line_no", "line")
            .join(meta, "file_path")
            .withColumn("_fields", split_fields(F.col("line"))))
    fits = "size(_fields) = header_fields"
    # Stage 1: pick and unquote each field once, by its delivery's position.
    located = ["file_path", "line_no", "line", "layout", f"{fits} AS fits"]
    for spec in fields:
        p = f"`_p_{spec.column}`"
        located += [f"`_h_{spec.column}`",
                    f"CASE WHEN {fits} AND {p} > 0 THEN "
                    f"nullif(replace(get(_fields, {p} - 1), '\"', ''), '') END "
                    f"AS `_r_{spec.column}`"]
    staged = fence(recs.selectExpr(*located))
    # Stage 2: type each raw value and collect the faults.
    out = ["file_path", "line_no", "line", "layout", "fits"]
    faults = []
    for spec in fields:
        raw = f"`_r_{spec.column}`"
        value = _typed_sql(spec, raw)
        out.append(f"{value} AS `{spec.column}`")
        if spec.kind != "text":
            faults.append(f"CASE WHEN {raw} IS NOT NULL AND ({value}) IS NULL THEN "
                          + _fault_sql(f"`_h_{spec.column}`", spec.kind, raw,
                                       f"invalid {spec.kind} value") + " END")
    count_fault = ("array(" + _fault_sql("CAST(NULL AS STRING)", None, "line",
                                         "field count differs from header") + ")")
    field_faults = (f"array_compact(array({', '.join(faults)}))" if faults
                    else f"filter({count_fault}, x -> false)")
    out.append(f"CASE WHEN fits THEN {field_faults} ELSE {count_fault} END AS faults")
    # Delivered text kept beside a typed value (the hash key uses it as sent).
    keep_raw = {"exec_ts": "exec_raw"} if keep_raw is None else keep_raw
    present = {spec.column for spec in fields}
    out += [f"`_r_{col}` AS `{name}`" for col, name in keep_raw.items() if col in present]
    return staged.selectExpr(*out)


def record_key(parsed: DataFrame | None = None, parts: Sequence[str] = RECORD_KEY_FIELDS,
               raw_overrides: dict[str, str] | None = None, separator: str = "") -> Column:
    """Lower-case hex MD5 of the upper-cased, trimmed key fields joined by
    ``separator`` (none by default, so ('AB','C') and ('A','BC') collide).

    ``raw_overrides`` names columns holding the delivered text of a field
    whose typed value would render differently (the execution timestamp).
    """
    raw_overrides = raw_overrides if raw_overrides is not None else {"exec_ts": "exec_raw"}
    texts = [F.trim(F.coalesce(F.col(raw_overrides.get(p, p)).cast("string"), F.lit("")))
             for p in parts]
    return F.md5(F.upper(F.concat_ws(separator, *texts)))


TYPED_COLUMNS = ["file_path", "line_no"] + [f.column for f in TRADE_REPORT_FIELDS]


def fault_rows(parsed: DataFrame) -> DataFrame:
    """One row per fault: the load error log."""
    return parsed.select("file_path", (F.col("line_no") - 1).alias("line_number"),
                         F.inline("faults"))
