"""millrace: warehouse loading, checking, maintenance and reporting on Spark.

The library is a set of plain functions from DataFrames to DataFrames, with
reads and writes at the edges:

* ``millrace.functions``  column expressions (keys, dates, paths, blanks)
* ``millrace.sources``    readers for tables, delimited feeds, files, JDBC
* ``millrace.operators``  reusable relational steps (classify, rank, dedup,
  upsert, rules, mappings, inventory flattening)
* ``millrace.plans``      multi-step jobs built from the operators
  (month-end report, feed load, staged upsert, validated load, mapped load)
* ``millrace.streaming``  the same jobs driven by Structured Streaming
* ``millrace.jobs``       ready-to-run entry points taking ``(spark, root)``
  where ``root`` is a folder holding one Parquet file per input table
"""

__version__ = "0.1.0"
