"""Filters small enough to broadcast: which cells of a fixed bit table a set of keys falls on.

Built from Spark's bitmap functions.  A key whose cell is not set is certainly
not in the set, so its row need not be shuffled to find out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 27 bits are 16 MiB at most, whatever the input.  More keys than cells
# only let more rows through.
FILTER_BITS = 27
BITS_PER_BITMAP = 32768  # of Spark's bitmap functions


def bitmaps(cells: DataFrame) -> DataFrame:
    """``bucket, bitmap`` with the bits of ``cells(cell)`` set."""
    return cells.groupBy(F.floor(F.col("cell") / BITS_PER_BITMAP).alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("cell", F.lit(BITS_PER_BITMAP))).alias("bitmap"))


def probed(rows: DataFrame, cell: Column, maps: DataFrame, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: whether the bit of ``cell`` is set."""
    side = F.broadcast(maps.select(F.col("bucket").alias(f"{name}_bucket"), F.col("bitmap").alias(f"{name}_bitmap")))
    joined = rows.join(side, F.floor(cell / BITS_PER_BITMAP) == F.col(f"{name}_bucket"), "left")
    place = F.pmod(cell, F.lit(BITS_PER_BITMAP))
    byte = F.conv(F.hex(F.substring(F.col(f"{name}_bitmap"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return joined.select(*[rows[f"`{c}`"] for c in rows.columns], F.coalesce(bit, F.lit(False)).alias(name))


def id_cell(key: Column, bits: int = FILTER_BITS) -> Column:
    """The cell of an integer key."""
    return F.pmod(F.xxhash64(key.cast("long")), F.lit(1 << bits))
