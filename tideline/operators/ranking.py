"""Top-k and arg-max per group without gathering a group in one place.

``top_k`` uses ``row_number`` over a window and filters ``rank <= k``; Spark
plans this with a partial per-partition group limit before the shuffle, so a
group sends at most ``k`` rows per map partition however large it is.
``arg_max`` is an ordinary aggregate over a struct and is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k).withColumn(rank_col, F.col(rank_col).cast("int"))


def arg_max(group_cols: Sequence[str], df: DataFrame, value: str, key: str,
            extra: Sequence[Column] = ()) -> DataFrame:
    """Per group, the ``key`` with the largest ``value`` (ties: smallest key).

    Returns the group columns, ``key``, ``value`` and any ``extra`` aggregates.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k")))
    out = df.groupBy(*group_cols).agg(best.alias("_best"), *extra)
    return out.select(*group_cols, F.col("_best.k").alias(key), (-F.col("_best.neg")).alias(value),
                      *[c for c in out.columns if c not in (*group_cols, "_best")])
