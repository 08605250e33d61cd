"""Relational sources over JDBC: partitioned range reads with the filter
applied at the database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_range(spark: SparkSession, url: str, table: str, date_col: str,
                    start: dt.date, end: dt.date, num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of ``table`` whose ``date_col`` lies in [start, end].

    The read is split into ``num_partitions`` parallel queries on
    ``date_col`` between the bounds, and the range predicate is pushed into
    each query's WHERE clause, so only the range leaves the database.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", date_col)
              .option("lowerBound", start.isoformat()).option("upperBound", end.isoformat())
              .option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().where(F.col(date_col).between(F.lit(start), F.lit(end)))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               column_types: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a database table."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
