"""Content-addressed archive of web pages in WARC form.

An archive is a folder with two Parquet tables.  ``payloads`` holds every
distinct payload once, under its SHA-256 digest.  ``headers`` holds the exact
header block of every WARC record with the digest of its payload.  Joining the
two gives the original records back; each payload is checked against its digest
when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import run_folder

REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record_urn(page_id: Column) -> Column:
    """A fixed record id per page."""
    digest = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    parts = [digest.substr(start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def header_block(record_type: Column, digest: Column, payload_bytes: Column, archived_at: str) -> Column:
    """WARC and HTTP header lines up to the payload; NULL fields are left out."""
    revisit = record_type == "revisit"
    block_bytes = F.lit(len(HTTP_HEADER)) + F.when(revisit, 0).otherwise(payload_bytes)
    fields = [
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), record_urn(F.col("page_id"))),
        F.lit(f"WARC-Date: {archived_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), digest),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_urn(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block_bytes.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *fields), F.lit("\r\n\r\n"), F.lit(HTTP_HEADER))


def write_archive(pages: DataFrame, folder: str | None = None, archived_at: str = "2025-01-01T00:00:00Z") -> str:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and return the folder.

    Of pages with the same payload of at least ``REVISIT_BYTES`` bytes, the one
    with the smallest id becomes the response and the others revisit it; smaller
    payloads are always responses.  NULL html is an empty payload, and a page
    without an id can only revisit pages that have one.
    """
    folder = folder or run_folder(pages.sparkSession, "page-archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (pages.groupBy("digest").agg(F.any_value("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))
    facts = pages.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    firsts = facts.groupBy("digest").agg(F.min("page_id").alias("first_page"))
    revisit = ((F.col("payload_bytes") >= REVISIT_BYTES) & F.col("first_page").isNotNull()
               & ~F.col("page_id").eqNullSafe(F.col("first_page")))
    (facts.join(firsts, "digest")
     .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
     .withColumn("refers_to", F.when(revisit, F.col("first_page")))
     .select("page_id", "record_type", "refers_to", "digest",
             header_block(F.col("record_type"), F.col("digest"), F.col("payload_bytes"), archived_at).alias("header"))
     .write.parquet(f"{folder}/headers"))
    return folder


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payload under the digest computed from its bytes.

    Fails if a payload is not what its digest says.
    """
    stored = spark.read.parquet(f"{folder}/payloads").withColumn("computed", F.sha2("payload", 256))
    broken = F.raise_error(F.concat(F.lit("payload damaged: "), F.col("digest")))
    return stored.select(F.when(F.col("computed") == F.col("digest"), F.col("computed")).otherwise(broken)
                         .alias("digest"), "payload")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with the digest and size of its full payload."""
    facts = read_payloads(spark, folder).select(
        "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    return (spark.read.parquet(f"{folder}/headers").join(facts, "digest")
            .select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: ``record`` as in a WARC file, ``payload`` in full,
    also for revisits."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return (spark.read.parquet(f"{folder}/headers").join(read_payloads(spark, folder), "digest")
            .select("page_id", "record_type", "refers_to", F.col("digest").alias("payload_digest"), "payload",
                    F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record")))


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the records as compressed WARC files, one per task."""
    records = read_records(spark, folder)
    text = F.expr("cast(substring(record, 1, length(record) - 4) as string)")
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(target, compression="gzip")
