"""Mixing sources to target weights by nested hash-threshold histograms.

A source whose target is ``q + f`` times its size gives every document ``q``
whole times and one more time to a share ``f`` of its words.  That share is
picked by a threshold on a hash of the document: words are summed by source and
hash bucket, the bucket in which the budget runs out is found, and only that
bucket is split again.  No document is sorted, and a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import free_prefix, saved

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BUCKET_BITS = 10
LEVELS = 3
SEED = 20240317


def word_count(text: Column) -> Column:
    """Runs of anything but white space; 0 for null."""
    squeezed = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    spaces = F.length(squeezed) - F.length(F.replace(squeezed, F.lit(" "), F.lit("")))
    return F.when(F.length(squeezed) == 0, 0).otherwise(spaces + 1).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order, null last, get ``weights`` in turn and share
    the words of all.  No target exceeds ``max_repeats`` times its source's
    size; what is cut off is shared out again by weight.  A source is full
    when ``cap / weight`` lies below the common level, so the level follows
    from running sums over the sources in that order: one row per source, not
    per document.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))).cast("int")
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    per = per.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # the first source whose cap is not reached sets the level for all after it
    per = per.withColumn("level", left / weight_left)
    open_level = F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))
    level = F.first(open_level, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, 0))
    target = F.when(level.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), level * F.col("weight")))
    return per.select("source", "source_size", target.alias("target"))


def _bucket(key: Column, level: int) -> Column:
    shift = BUCKET_BITS * (level + 1)
    return F.shiftrightunsigned(key, 64 - shift).bitwiseAND((1 << BUCKET_BITS) - 1)


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, whole, threshold``: rows whose hash prefix is below ``threshold`` get one copy more."""
    state = budgets.select(F.col("source").alias("of"), "whole", F.col("extra").alias("room"),
                           F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        rows = sizes.where("size > 0")
        if level:
            boundary = state.select("of", "prefix")
            above = F.shiftrightunsigned(F.col("key"), 64 - BUCKET_BITS * level)
            rows = rows.join(boundary, F.equal_null("source", "of") & (above == F.col("prefix")), "left_semi")
        cells = rows.groupBy("source", _bucket(F.col("key"), level).alias("bucket")).agg(F.sum("size").alias("words"))
        run = Window.partitionBy("source").orderBy("bucket")
        cells = cells.withColumn("upto", F.sum("words").over(run))
        joined = state.join(cells, F.equal_null("of", "source"), "left")
        fits = F.col("upto") <= F.col("room")
        last = level == LEVELS - 1
        if last:  # the last cell joins the mix when that brings the source nearer to its target
            fits = F.col("upto") - F.col("words") / 2 <= F.col("room")
        taken = F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))
        cut = F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.lit(1 << BUCKET_BITS))
        state = joined.groupBy("of", "whole", "room", "prefix").agg(taken.alias("used"), cut.alias("cut")).select(
            "of", "whole", (F.col("room") - F.col("used")).alias("room"),
            (F.col("prefix") * (1 << BUCKET_BITS) + F.col("cut")).alias("prefix"))
        state = saved(state, f"thresholds-{level}")
    return state.select("of", "whole", F.col("prefix").alias("threshold"))


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))


def _cuts(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its size and target, whole repeats, and the hash threshold for one more."""
    targets = saved(source_targets(sizes, weights, max_repeats), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(ratio + F.lit(1e-12)).cast("long")
    budgets = targets.select("source", whole.alias("whole"),
                             F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)).alias("extra"))
    cuts = _thresholds(sizes, budgets).join(targets, F.equal_null("of", "source"))
    return saved(cuts.select(*[F.col(c).alias(f"_mix_{c}") for c in
                               ("source", "source_size", "target", "whole", "threshold")]), "cuts")


def _copies(key: Column, prefix: str = "") -> Column:
    place = F.shiftrightunsigned(key, 64 - BUCKET_BITS * LEVELS)
    return F.col(f"{prefix}_mix_whole") + F.when(place < F.col(f"{prefix}_mix_threshold"), 1).otherwise(0)


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                             _key(seed).alias("key")), "sizes")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
             seed: int = SEED) -> DataFrame:
    """How often each row of ``docs(doc_id, source, text)`` enters the mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` for
    every row.  Empty and null texts have size 0 and are taken 0 times.  The
    choice depends on ``seed`` and the rows alone, so equal rows are taken
    alike and a rerun takes the same ones.
    """
    sizes = _sizes(docs, seed)
    rows = sizes.join(_cuts(sizes, weights, max_repeats), F.equal_null("source", "_mix_source"))
    copies = F.when(F.col("size") == 0, 0).otherwise(_copies(F.col("key"))).cast("long")
    return rows.select("doc_id", "source", "size", F.col("_mix_source_size").alias("source_size"),
                       F.col("_mix_target").alias("target"), copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_plan`` takes them, with the same columns.

    Texts are only filtered and repeated in place: each row needs no more than
    the threshold of its source.
    """
    prefix = free_prefix(docs)
    cuts = _cuts(_sizes(docs, seed), weights, max_repeats)
    cuts = cuts.select(*[F.col(c).alias(prefix + c) for c in cuts.columns])
    rows = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(cuts, F.equal_null("source", f"{prefix}_mix_source"))
    copies = _copies(_key(seed), prefix)
    times = F.sequence(F.lit(1), copies.cast("int"))
    return rows.where(copies > 0).withColumn(f"{prefix}_mix_copy", F.explode(times)).select(
        *[F.col(f"`{c}`") for c in docs.columns])
