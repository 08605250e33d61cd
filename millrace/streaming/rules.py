"""Applying the product rules to loads as they arrive in staging.

The mandatory (rule 1) and domain (rule 2) checks are part of the stream, so they
are put together once and not for every micro-batch; its hits are written to ``hits/epoch=N``, overwriting only
that path, so a replayed batch neither loses nor repeats hits and the
checkpoint resumes after the last finished batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators import quality as Q


def stream_rule_hits(spark: SparkSession, landing: str, schema: StructType | str, out: str,
                     checkpoint: str, clock: dt.datetime, max_files_per_trigger: int = 1,
                     available_now: bool = True) -> StreamingQuery:
    def append(hits: DataFrame, epoch_id: int) -> None:
        hits.distinct().write.mode("overwrite").parquet(f"{out}/hits/epoch={epoch_id}")

    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (Q.check_rows(reader.parquet(landing), clock).writeStream.foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def rule_hits(spark: SparkSession, out: str) -> DataFrame:
    """All hits appended so far, each once."""
    return spark.read.parquet(f"{out}/hits").drop("epoch").distinct()
