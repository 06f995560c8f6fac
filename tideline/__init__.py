"""tideline: web access-log metrics and cell-tower dwell time on Spark.

The library is a set of DataFrame -> DataFrame functions built from Spark's
own expressions.  Reading and writing stay at the edges (``sources`` and
``sinks``) so every metric also works on tables that never were text.

Subpackages
-----------
functions   column expressions: tokenizing, strict time parsing, derived keys
sources     table and text readers, feed routing by file name
sinks       plain-text count and dwell reports
operators   parsing, filters, aggregations, windows, graph and model jobs
plans       one job per named query, taking (spark, tables_dir)
streaming   Structured Streaming and incremental (batch-arrival) jobs
"""

from tideline.session import scratch_path, use_utc

__all__ = ["scratch_path", "use_utc"]
