"""Append-only writes with a commit log.

Every write goes to a fresh attempt folder; only after all of a batch's
outputs are written is one row appended to the ``_commits`` table.  Readers
see a batch through its first committed attempt only, so an attempt cut short
by a stop or a lost executor is ignored, a replayed batch cannot be counted
twice, and nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def new_attempt() -> str:
    """A fresh attempt id (prefixed so partition discovery keeps it a string)."""
    return "a" + uuid.uuid4().hex


def attempt_path(root: str, name: str, batch: str, attempt: str) -> str:
    """Folder of one attempt of one batch of output ``name``."""
    return f"{root}/{name}/batch={batch}/attempt={attempt}"


def write_batch(frames: dict[str, DataFrame], root: str, batch: str) -> str:
    """Write each frame under ``root/<name>/batch=<batch>/attempt=<new>``, then commit."""
    attempt = new_attempt()
    spark = None
    for name, df in frames.items():
        spark = df.sparkSession
        df.write.parquet(attempt_path(root, name, batch, attempt))
    commit(spark, root, batch, attempt)
    return attempt


def commit(spark: SparkSession, root: str, batch: str, attempt: str) -> None:
    """Append the commit row of one attempt (one small file)."""
    # a row of constants, since local rows would start a Python worker for each commit
    spark.range(1, numPartitions=1).select(F.lit(str(batch)).alias("batch"), F.lit(attempt).alias("attempt")) \
        .write.mode("append").parquet(f"{root}/_commits")


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """One committed attempt per batch: ``batch, attempt``."""
    log = read_or_none(spark, f"{root}/_commits")
    if log is None:
        return None
    return log.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def read_committed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of ``name`` from committed attempts, with a string ``batch`` column."""
    done = committed(spark, root)
    data = spark.read.parquet(f"{root}/{name}").withColumn("batch", F.col("batch").cast("string"))
    if done is None:
        return data.limit(0).drop("attempt")
    return data.join(done, ["batch", "attempt"], "left_semi").drop("attempt")
