"""Scans.  Text is read with an explicit one-column schema (no inference);
staged line tables are Parquet with ``line_id, file_name, line``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line", T.StringType(), False),
])


PAGES_SCHEMA = T.StructType([
    T.StructField("page", T.StringType(), False),
    T.StructField("section", T.StringType(), False),
])

# Known layouts of the input tables; reading with them skips schema inference.
KNOWN_SCHEMAS = {"tracked_pages": PAGES_SCHEMA} | dict.fromkeys(
    ("weblog_lines", "feed_lines", "client_lines", "habit_lines"), LINES_SCHEMA)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``, with its known schema when there is one."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = KNOWN_SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A staged line table (``line_id, file_name, line``) read with its schema."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of text files: ``file_name`` (name only, no folder) and ``line``.

    ``paths`` may be files, folders or globs; partition columns found in
    ``key=value`` folders are kept.  The file name comes from the scan's hidden
    ``_metadata`` column, so no Python runs per row.  By default ``\n``,
    ``\r\n`` and ``\r`` all end a line; pass ``line_sep="\n"`` to keep
    carriage returns as part of the line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(TEXT_SCHEMA)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    df = reader.text(paths)
    extra = [c for c in df.columns if c != "value"]
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"), *extra)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The lines of an ordered text report with their place: ``line_no, line`` and any partition columns.

    Files follow each other by name.  Lines are counted per piece of a file
    first, so that no task has to number a whole report.
    """
    df = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path)
    keys = [c for c in df.columns if c != "value"]
    rows = df.select(*keys, F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    blocks = rows.groupBy(*keys, "file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    before = F.sum("n").over(Window.partitionBy(*keys).orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select(*keys, "file", "block", F.coalesce(before, F.lit(0)).alias("before"), "first")
    # a piece is read by one task in order, so ids within it have no gaps
    return rows.join(starts, [*keys, "file", "block"]).select(
        *keys, (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "line")
