"""Moving text between Spark and numpy in bounded pieces, and shared scratch tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import scratch_path

ROWS_PER_BATCH = 500
BYTES_PER_PIECE = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches that Spark sends to Python small, as single texts may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)


def in_share(key: Column, wanted: int, total: int, seed: int) -> Column:
    """Whether a hash of ``key`` picks its row when about ``wanted`` of ``total`` rows shall be, however many there are."""
    if total <= wanted:
        return F.lit(True)
    return F.xxhash64(F.lit(seed), key) < F.lit(wanted * 2**64 // total - 2**63)


def free_prefix(docs: DataFrame) -> str:
    """Underscores that no column name of ``docs`` begins with, for helper columns beside them."""
    prefix = "_"
    while any(c.startswith(prefix) for c in docs.columns):
        prefix += "_"
    return prefix


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: later stages and retries after a lost executor start
    from the files, not from the work that made them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BYTES_PER_PIECE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one piece holds about ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row (one more at the end); null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
