"""Loading trade-report deliveries into per-asset-class target tables.

The load is set-based: all pending deliveries are parsed in one pass, and
the slice replacement that a warehouse would run delivery by delivery
(delete the slice, insert the new load) is expressed as "per slice, the
records of its last applicable delivery".  Applying deliveries one at a time
in landing order gives exactly that result, so a re-run or a replay of the
same deliveries yields the same tables.

A delivery is *applicable* when its name matches the delivery pattern, its
header has a known width, and it stays under the error limit.  Outputs:

* target: loaded (fault-free) records of each slice's last applicable delivery
* errors / rejects: every fault, and each faulty record once per fault
* product dimension: products first seen, never updated
* file audit: a parent row for the landed file and a child for the staged file
* counts: expected (staged) and actual (written) records per delivery
* outcomes: one success or failure message per delivery
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.paths import (
    base_name, folder, parse_delivery_name, route_delivery, staged_name,
)
from millrace.operators.maintenance import backfill_column
from millrace.session import materialize, run_together
from millrace.sources.feed import (
    TRADE_REPORT_FIELDS, TYPED_COLUMNS, deliveries, fault_rows, missing_field_count, parse_records, record_key,
)
from millrace.sources.files import binary_files, read_compressed_lines, relative_path
from millrace.sources.tables import write_table

SLICE = ["asset_class", "file_date", "submitter_id"]
LINE_SCHEMA = "file_path string, landed_at timestamp_ntz, line_no bigint, line string"
DEFAULT_MAX_ERRORS = 100_000
PRODUCT_COLUMNS = ["upi", "asset_class_dsb", "instrument_type", "base_product", "sub_product",
                   "notional_ccy"]
# Asset classes whose deliveries feed the product dimension, and the layouts
# that carry product fields.
PRODUCT_ASSET_CLASSES = ("CR", "FX", "IR")
PRODUCT_LAYOUTS = (2, 3)


class FeedParse(NamedTuple):
    catalog: DataFrame  # one row per delivery
    parsed: DataFrame   # one row per record of a known layout


def catalog_deliveries(lines: DataFrame, prefix: str = "TRDRPT") -> DataFrame:
    """Deliveries with header facts, name parts and routes."""
    d = deliveries(lines)
    name = parse_delivery_name("file_path", prefix)
    route = route_delivery("file_path", name["asset_class"], name["submitter_id"],
                           prefix.lower())
    return d.select("*", *[c.alias(k) for k, c in name.items()],
                    base_name("file_path").alias("base_name"),
                    *[c.alias(k) for k, c in route.items()],
                    missing_field_count(F.col("layout")).alias("missing_fields"))


def parse_feed(lines: DataFrame, prefix: str = "TRDRPT") -> FeedParse:
    """Catalog and parsed records, lazily (the parse is re-run by every
    action that reads it)."""
    catalog = catalog_deliveries(lines, prefix)
    return FeedParse(catalog, parse_records(lines, catalog))


def parse_and_check(lines: DataFrame, max_errors: int = DEFAULT_MAX_ERRORS,
                    prefix: str = "TRDRPT") -> FeedParse:
    """Parse once, write the records to the shared checkpoint folder, and
    return them with the catalog carrying error counts and applicability.
    Every output of a load reads this one parse.  The catalog is written as
    well: a cached one keeps a partition per shuffle partition, however few
    deliveries it holds, and every output would run a task for each."""
    fp = parse_feed(lines, prefix)
    parsed = materialize(fp.parsed, "feed-parsed")
    catalog = materialize(with_applicability(fp.catalog, parsed, max_errors), "feed-catalog")
    return FeedParse(catalog, parsed)


def error_counts(parsed: DataFrame) -> DataFrame:
    return (parsed.select("file_path", F.size("faults").alias("n"))
            .groupBy("file_path")
            .agg(F.sum("n").alias("error_count"),
                 F.count(F.when(F.col("n") > 0, F.lit(1))).alias("faulty_records"),
                 F.count(F.when(F.col("n") == 0, F.lit(1))).alias("clean_records")))


def with_applicability(catalog: DataFrame, parsed: DataFrame,
                       max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Catalog plus error counts, ``failed_on_errors`` and ``applicable``,
    and the delivery's order of application (landing time, then path)."""
    counts = error_counts(parsed)
    c = (catalog.join(counts, "file_path", "left")
         .fillna(0, ["error_count", "faulty_records", "clean_records"]))
    failed = c["error_count"] >= max_errors
    return c.select("*", failed.alias("failed_on_errors"),
                    (F.col("matched") & F.col("layout").isNotNull() & ~failed).alias("applicable"))


def last_delivery_per_slice(catalog: DataFrame) -> DataFrame:
    """Applicable deliveries that are the last of their slice in landing
    order (ties: file path).  One row per delivery is windowed, never a
    record."""
    w = Window.partitionBy(*SLICE).orderBy(F.col("landed_at").desc(), F.col("file_path").desc())
    return (catalog.where("applicable")
            .withColumn("_order", F.row_number().over(w))
            .where(F.col("_order") == 1).drop("_order"))


def loaded_records(parsed: DataFrame) -> DataFrame:
    """Records without faults: the rows a delivery writes."""
    return parsed.where(F.size("faults") == 0)


def final_target(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per slice, the loaded records of its last applicable delivery, with
    asset class and record key."""
    last = last_delivery_per_slice(catalog).select("file_path", "asset_class")
    return (loaded_records(parsed).join(last, "file_path")
            .select(*TYPED_COLUMNS, "asset_class", record_key().alias("record_key")))


def slice_rows(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Final target rows with the slice taken from the delivery name."""
    last = last_delivery_per_slice(catalog).select("file_path", *SLICE)
    return loaded_records(parsed).select("file_path", "line_no").join(last, "file_path")


def replace_slices(target: DataFrame, batch: DataFrame, slices: DataFrame,
                   keys: Sequence[str] = SLICE) -> DataFrame:
    """New state of a table after each slice in ``slices`` is replaced by
    ``batch``'s rows for it (none, for an empty delivery)."""
    return target.join(slices.select(*keys).distinct(), list(keys), "left_anti") \
        .unionByName(batch)


def purge_slices(table: DataFrame, condition: Column) -> DataFrame:
    """Rows outside the purged slices; a NULL condition never purges."""
    return table.where(~F.coalesce(condition, F.lit(False)))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Each faulty record as delivered, once per fault."""
    return (parsed.where(F.size("faults") > 0)
            .select("file_path", "line_no", "line", F.explode("faults").alias("f"))
            .select("file_path", "line_no", "line", F.col("f.column_name").alias("column_name")))


def load_errors(parsed: DataFrame) -> DataFrame:
    return fault_rows(parsed)


def product_dimension(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products first seen in applicable product-carrying deliveries.

    Deliveries apply in landing order; each inserts its distinct product
    tuples whose upi is not yet in the dimension.  Set-based: a non-NULL
    upi's tuples come from the first delivery holding it; NULL upis never
    match, so every delivery adds its NULL-upi tuples again.  NULL upis are
    split off before the window so they cannot form one hot partition.
    """
    eligible = (catalog.where(F.col("applicable") & F.col("layout").isin(*PRODUCT_LAYOUTS)
                              & F.col("asset_class").isin(*PRODUCT_ASSET_CLASSES))
                .select("file_path", "landed_at"))
    tuples = (loaded_records(parsed).select("file_path", *PRODUCT_COLUMNS)
              .join(eligible, "file_path").distinct())
    known = tuples.where(F.col("upi").isNotNull())
    first = (known.groupBy("upi")
             .agg(F.min(F.struct("landed_at", "file_path")).alias("_first")))
    firsts = (known.join(first, "upi")
              .where(F.struct("landed_at", "file_path") == F.col("_first")))
    return (firsts.select(*PRODUCT_COLUMNS)
            .unionByName(tuples.where(F.col("upi").isNull()).select(*PRODUCT_COLUMNS)))


def file_audit(catalog: DataFrame, stream: str = "TRDRPT", step: str = "STAGE") -> DataFrame:
    """Two lineage rows per delivery with a matching name: the landed file
    (parent) and the staged file derived from it (child).  Ids are hashes
    of (delivery, role), so reruns give the same ids."""
    m = catalog.where("matched")
    parent_id = F.abs(F.xxhash64("file_path", F.lit("parent")))
    child_id = F.abs(F.xxhash64("file_path", F.lit("child")))
    sub = F.concat_ws("_", "submitter_id", "asset_class")
    parent = m.select(F.col("file_path").alias("delivery"), F.lit("parent").alias("role"),
                      parent_id.alias("file_id"), F.lit(None).cast("bigint").alias("parent_file_id"),
                      folder("file_path").alias("file_path"), base_name("file_path").alias("file_name"),
                      F.lit(step).alias("process_step"), F.lit(stream).alias("data_stream"),
                      sub.alias("sub_data_stream"))
    child = m.select(F.col("file_path").alias("delivery"), F.lit("child").alias("role"),
                     child_id.alias("file_id"), parent_id.alias("parent_file_id"),
                     F.lit(f"staging/{stream.lower()}").alias("file_path"),
                     staged_name("file_path").alias("file_name"),
                     F.lit(step).alias("process_step"), F.lit(stream).alias("data_stream"),
                     sub.alias("sub_data_stream"))
    return parent.unionByName(child)


def count_reconcile(catalog: DataFrame, written: DataFrame, step: str = "DATAMART") -> DataFrame:
    """Expected (staged) records per applicable delivery against those found in the
    ``written`` records; balanced when every missing record had a fault."""
    found = written.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_written"))
    a = catalog.where("applicable").join(found, "file_path", "left").fillna(0, ["n_written"])
    rejected = F.col("n_records") - F.col("n_written")
    return a.select("file_path", F.col("n_records").alias("expected_record_count"),
                    F.col("n_written").alias("actual_record_count"),
                    rejected.alias("rejected_count"), F.lit(step).alias("process_step"),
                    (rejected == F.col("faulty_records")).alias("balanced"))


def load_outcomes(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """One success or failure message per delivery naming its first problem."""
    errs = load_errors(parsed)
    first = (errs.groupBy("file_path")
             .agg(F.min(F.struct("line_number", F.coalesce("column_name", F.lit("")).alias("c"),
                                 "reason")).alias("first")))
    c = catalog.join(first, "file_path", "left")
    name_bad = ~F.col("matched")
    header_bad = F.col("layout").isNull()
    faulty = F.col("error_count") > 0
    status = F.when(name_bad | header_bad | faulty, F.lit("FAILURE")).otherwise(F.lit("SUCCESS"))
    msg = (F.when(name_bad, F.format_string(
                "FAILURE: %s - the file name does not match the delivery name pattern",
                "base_name"))
           .when(header_bad, F.format_string(
                "FAILURE: %s - the header has %d fields, which matches no known layout",
                "base_name", "header_fields"))
           .when(faulty, F.format_string(
                "FAILURE: %s - %d load errors; first at line %d column '%s': %s",
                "base_name", "error_count", "first.line_number", "first.c", "first.reason"))
           .otherwise(F.format_string("SUCCESS: %s - %d records loaded",
                                      "base_name", "clean_records")))
    count = F.when(name_bad | header_bad, F.lit(0)).otherwise(F.col("error_count"))
    return c.select("file_path", status.alias("status"), count.cast("bigint").alias("error_count"),
                    msg.alias("message"))


def slice_counts(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per slice with an applicable delivery: how many deliveries, and how
    many rows its final state holds."""
    return (catalog.where("applicable").groupBy(*SLICE)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.max_by("clean_records", F.struct("landed_at", "file_path")).cast("bigint").alias("final_rows")))


def backfill_record_keys(records: DataFrame, audit_id: str) -> DataFrame:
    """``records`` with ``record_key`` computed anew for one load's rows only."""
    return backfill_column(records, F.col("audit_id") == audit_id, "record_key", record_key())


def late_deliveries(catalog: DataFrame) -> DataFrame:
    """Per matched delivery: days between file date and landing, and whether
    another delivery of the same slice landed before or after it."""
    m = catalog.where("matched")
    w = Window.partitionBy(*SLICE)
    return m.select("file_path", "asset_class", "submitter_id", "file_date", "landed_at",
                    F.datediff(F.to_date("landed_at"), "file_date").alias("days_late"),
                    (F.min("landed_at").over(w) < F.col("landed_at")).alias("is_correction"),
                    (F.max("landed_at").over(w) > F.col("landed_at")).alias("superseded"),
                    "n_records")


class FeedLoadRun(NamedTuple):
    target: DataFrame
    errors: DataFrame
    rejects: DataFrame
    dimension: DataFrame
    audit: DataFrame
    counts: DataFrame
    outcomes: DataFrame


def _read_if_exists(spark, path: str) -> DataFrame | None:
    from pyspark.sql.utils import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


STORED_TYPES = {"text": "string", "timestamp": "timestamp_ntz", "decimal": "decimal(38,2)"}
STATE_SCHEMAS = {
    "records": ", ".join([
        "file_path string, line_no bigint",
        *(f"{field.column} {STORED_TYPES.get(field.kind, field.kind)}" for field in TRADE_REPORT_FIELDS),
        "asset_class string, record_key string"]),
    "pointers": "asset_class string, file_date date, submitter_id string, file_path string, landed_at timestamp_ntz",
}


def read_state(spark, state: str, name: str) -> DataFrame:
    """The loaded ``records`` or slice ``pointers`` of a state folder.

    Their schema is declared, so a batch that loaded no record reads as empty, and
    batch ids and asset classes stay text whatever they look like.
    """
    return spark.read.schema(f"{STATE_SCHEMAS[name]}, batch string").parquet(f"{state}/{name}")


def current_target(spark, state: str) -> DataFrame:
    """The loaded target as of the last finished load batch: for every slice,
    the records written for its latest delivery (landing time, then path,
    then batch)."""
    pointers = read_state(spark, state, "pointers")
    latest = (pointers.groupBy(*SLICE)
              .agg(F.max_by(F.struct("file_path", "batch"),
                            F.struct("landed_at", "file_path", "batch")).alias("_p"))
              .select("_p.file_path", "_p.batch"))
    records = read_state(spark, state, "records")
    return records.join(latest, ["file_path", "batch"], "left_semi").drop("batch")


def compact_state(spark, state: str, new_state: str) -> None:
    """Start a new state folder holding only what the target needs: the
    current records as one batch and, per slice, its current pointer.
    Logs (errors, rejects, audit, counts, outcomes) and the product
    dimension are carried over unchanged."""
    pointers = read_state(spark, state, "pointers")
    latest = (pointers.groupBy(*SLICE)
              .agg(F.max_by(F.struct("file_path", "landed_at", "batch"),
                            F.struct("landed_at", "file_path", "batch")).alias("_p"))
              .select(*SLICE, "_p.file_path", "_p.landed_at"))
    latest.write.mode("overwrite").parquet(f"{new_state}/pointers/batch=0")
    current_target(spark, state).write.mode("overwrite").parquet(f"{new_state}/records/batch=0")
    for name in ("routes", "load_errors", "rejects", "product_dimension", "file_audit",
                 "counts", "outcomes"):
        logged = _read_if_exists(spark, f"{state}/{name}")
        if logged is not None:
            logged.write.mode("overwrite").partitionBy("batch").parquet(f"{new_state}/{name}")


def load_batch(spark, lines: DataFrame, state: str, batch_id: str | int | None = None,
               max_errors: int = DEFAULT_MAX_ERRORS, prefix: str = "TRDRPT") -> None:
    """Load a batch of deliveries into the loader's ``state`` folder.

    Every output is appended under ``batch=<batch_id>`` (overwriting only
    that batch's folders, so a retried batch converges): routes, file audit,
    load errors, rejects, the loaded records of every applicable delivery
    (one folder per asset class), one pointer per touched
    slice, new product-dimension rows, counts and outcomes.  The target is never rewritten: :func:`current_target`
    reads, per slice, the records of its latest pointer, so a later or
    corrected delivery replaces its slice, an empty delivery empties it, and
    loading the same deliveries again gives the same target.
    """
    import uuid

    batch = str(batch_id) if batch_id is not None else uuid.uuid4().hex
    part = f"batch={batch}"
    catalog, parsed = parse_and_check(lines, max_errors, prefix)

    def write(name: str, rows: DataFrame, *folders: str):
        return lambda: rows.write.mode("overwrite").partitionBy(*folders).parquet(f"{state}/{name}/{part}")

    routes = catalog.where("matched").select(
        "file_path", "asset_class", "submitter_id", "file_date", "target_table", "staged_name", "staged_path", "archive_path")
    records = (loaded_records(parsed)
               .join(catalog.where("applicable").select("file_path", "asset_class"), "file_path")
               .select(*TYPED_COLUMNS, "asset_class", record_key().alias("record_key")))
    pointers = last_delivery_per_slice(catalog).select(*SLICE, "file_path", "landed_at")
    added = product_dimension(parsed, catalog)
    known = _read_if_exists(spark, f"{state}/product_dimension")
    if known is not None:
        known_upis = known.where(F.col("batch").cast("string") != batch).select("upi") \
            .where(F.col("upi").isNotNull()).distinct()
        added = added.join(known_upis, "upi", "left_anti")
    # One folder per asset class: the per-asset-class target tables.
    run_together(spark, write("records", records, "asset_class"), write("routes", routes), write("file_audit", file_audit(catalog)),
                 write("load_errors", load_errors(parsed)), write("rejects", rejected_rows(parsed)),
                 write("outcomes", load_outcomes(catalog, parsed)), write("product_dimension", added))
    # The pointers make a batch count, so they come after its records.
    written = spark.read.schema(STATE_SCHEMAS["records"]).parquet(f"{state}/records/{part}")
    run_together(spark, write("pointers", pointers), write("counts", count_reconcile(catalog, written)))


def run_feed_load(spark, lines: DataFrame, state: str, batch_id: str | int | None = None,
                  max_errors: int = DEFAULT_MAX_ERRORS, prefix: str = "TRDRPT") -> FeedLoadRun:
    """Load a batch as :func:`load_batch` does, and read the target and all logs."""
    load_batch(spark, lines, state, batch_id, max_errors, prefix)
    read = spark.read
    return FeedLoadRun(current_target(spark, state),
                       *[read.parquet(f"{state}/{name}").drop("batch")
                         for name in ("load_errors", "rejects", "product_dimension",
                                      "file_audit", "counts", "outcomes")])


def load_landed_files(spark, root: str, landed: DataFrame, state: str,
                      batch_id: str | int | None = None) -> FeedLoadRun:
    """Load the zip and gzip deliveries lying under ``root``.

    ``landed`` is their listing: ``file_path`` relative to ``root`` and ``landed_at``.
    Each file is unpacked, loaded as :func:`run_feed_load` does, and kept whole in
    ``state/archive`` under its archive path.  A file that cannot be unpacked changes
    nothing but gets a failure among the outcomes.
    """
    import uuid

    batch = str(batch_id) if batch_id is not None else uuid.uuid4().hex
    unpacked = materialize(read_compressed_lines(spark, root, report_errors=True)
                           .withColumnRenamed("path", "file_path"), "unpacked")
    (unpacked.where("error is not null")
     .select("file_path", F.lit("FAILURE").alias("status"), F.lit(1).cast("bigint").alias("error_count"),
             F.format_string("FAILURE: %s - the file cannot be unpacked: %s",
                             base_name("file_path"), "error").alias("message"))
     .write.mode("overwrite").parquet(f"{state}/outcomes/batch={batch}-unpacking"))
    lines = (unpacked.where("error is null").join(landed, "file_path")
             .select("file_path", "landed_at", "line_no", "line"))
    run = run_feed_load(spark, lines, state, batch)
    routes = spark.read.parquet(f"{state}/routes/batch={batch}").select("file_path", "archive_path")
    (binary_files(spark, root)
     .select(relative_path(F.col("path"), root).alias("file_path"), "content")
     .join(routes, "file_path").select("archive_path", "content")
     .write.mode("overwrite").parquet(f"{state}/archive/batch={batch}"))
    return run


SLICE_PARTITIONS = ["asset_class", "slice_date", "slice_submitter"]


def replace_slice_partitions(parsed: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Store each slice's last delivery as its own partition of the table at ``path``.

    Only the delivered slices' partitions are rewritten.  A slice whose delivery has no
    valid record gets one marker row without a line number, which replaces the old rows
    and is left out when reading.  Returns the whole table, read back with its declared
    types.
    """
    last = last_delivery_per_slice(catalog).select(
        "file_path", "asset_class", F.col("file_date").alias("slice_date"),
        F.col("submitter_id").alias("slice_submitter"), "clean_records")
    records = loaded_records(parsed).select(*TYPED_COLUMNS, record_key().alias("record_key"))
    rows = records.join(last.drop("clean_records"), "file_path")
    emptied = last.where("clean_records = 0").drop("clean_records")
    rows = rows.unionByName(emptied, allowMissingColumns=True)
    write_table(rows.hint("rebalance", *SLICE_PARTITIONS), path, "overwrite", SLICE_PARTITIONS)
    stored = parsed.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where("line_no is not null").select(
        *TYPED_COLUMNS, "asset_class", "record_key", "slice_date", "slice_submitter")


def trade_activity(target: DataFrame) -> DataFrame:
    """Trades, notional, cleared trades and distinct counterparties per asset class,
    month of the report date and currency.

    Every trade is dealt to both of its parties and summed per party first, with the
    amounts on the first side only, so that one shuffle serves sums and distinct count.
    """
    group = ["asset_class", "month", "currency"]
    sides = target.select("asset_class", F.trunc("report_date", "month").alias("month"), "currency",
                          "notional", "cleared_ind", F.posexplode(F.array("cp1", "cp2")).alias("side", "party"))
    first = F.col("side") == 0
    per_party = sides.groupBy(*group, "party").agg(
        F.count(F.when(first, 1)).alias("trades"),
        F.sum(F.when(first, F.col("notional"))).alias("notional"),
        F.count(F.when(first & (F.col("cleared_ind") == "Y"), 1)).alias("cleared_trades"))
    return per_party.groupBy(*group).agg(
        F.sum("trades").alias("trades"), F.sum("notional").cast("decimal(38,2)").alias("notional"),
        F.sum("cleared_trades").alias("cleared_trades"), F.count("party").alias("counterparties"))


def submitter_quality(catalog: DataFrame) -> DataFrame:
    """Feed quality per submitter, asset class and month of the file date:
    deliveries, corrections (another delivery of the slice landed earlier),
    records delivered, records with faults, fault rows and the share of
    records rejected.  Deliveries whose name does not match are left out.
    One aggregate over the delivery table (one row per file)."""
    m = catalog.where("matched")
    w = Window.partitionBy(*SLICE)
    corrected = F.min("landed_at").over(w) < F.col("landed_at")
    per_delivery = m.select("submitter_id", "asset_class",
                            F.trunc("file_date", "month").alias("month"),
                            corrected.alias("_corrected"), "n_records", "faulty_records",
                            "error_count")
    return (per_delivery.groupBy("submitter_id", "asset_class", "month")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("_corrected"), F.lit(1))).alias("corrections"),
                 F.sum("n_records").alias("records"),
                 F.sum("faulty_records").alias("rejected_records"),
                 F.sum("error_count").alias("fault_rows"))
            .withColumn("reject_share",
                        F.try_divide(F.col("rejected_records").cast("double"), F.col("records"))))
