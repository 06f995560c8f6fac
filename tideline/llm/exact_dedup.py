"""Exact duplicates by a two-pass Bloom filter.

The first pass counts how many digests fall on each cell of a Bloom filter and
keeps the cells hit more than once as bitmaps.  The second pass looks every
digest up: a text whose digest misses a repeated cell is certainly unique and
passes straight through; only the others are shuffled and grouped.  Everything
is built-in Spark functions; texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import saved
from tideline.llm.filters import FILTER_BITS, bitmaps, probed


def without_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line ends; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _cells(digest: Column, bits: int) -> list[Column]:
    """Two filter cells per digest, from different hex digits of it."""
    return [F.conv(F.substring(digest, at, 12), 16, 10).cast("long") % F.lit(1 << bits) for at in (1, 33)]


def _repeated_cells(digests: DataFrame, bits: int) -> DataFrame:
    """``bucket, bitmap`` of the cells that more than one digest row falls on."""
    hit = digests.select(F.explode(F.array(*_cells(F.col("text_sha256"), bits))).alias("cell"))
    return bitmaps(hit.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def exact_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """For every row of ``docs(doc_id, text)``, the row that stays for its text.

    Texts are equal when they agree after white space is removed; null counts
    as empty, and all empty texts are equal.  Of equal texts the longest
    original stays, then the smallest ``doc_id``.  Other columns are ignored.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row; an empty table gives an empty result.
    """
    digests = saved(docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.sha2(without_space(F.col("text")).cast("binary"), 256).alias("text_sha256")), "digests")
    repeated = _repeated_cells(digests, filter_bits)
    first, second = _cells(F.col("text_sha256"), filter_bits)
    checked = probed(probed(digests, first, repeated, "first"), second, repeated, "second")

    suspects = checked.where("first and second")
    groups = suspects.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("length"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("group_size"))
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", "text_sha256")
    alone = checked.where("not (first and second)").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return alone.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256")
