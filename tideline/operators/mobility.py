"""Dwell time and the metrics around it.

Pipeline: valid sightings -> one sighting per subscriber and second
(greatest cell wins) -> each subscriber-day in time order -> interval to the
next sighting or to 23:59:59 -> drop zero-length and over-limit intervals ->
sum per subscriber, day and cell.

Scale: a placeholder subscriber may own a large share of all lines.  The
per-second deduplication is an aggregate on ``(imsi, day, epoch_s)``, which
is combined map-side and spreads a hot subscriber over many tasks; after it a
subscriber-day holds at most 86,400 rows, so the ordered window per
``(imsi, day)`` is bounded whatever the input size.  The final sum reuses the
window's partitioning on ``(imsi, day)`` and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.functions.estimates import distinct_estimate
from tideline.operators.ranking import arg_max
from tideline.operators.sightings import valid_sightings
from tideline.session import checkpoint_root

DEFAULT_MAX_GAP_S = 3600
MOST_TASKS = 10_000


def day_window(*parts: str):
    """Each subscriber-day in time order; ``parts`` are columns that follow from subscriber and day."""
    return Window.partitionBy(*parts, "imsi", "day").orderBy("epoch_s")


def dedup_seconds(sightings: DataFrame) -> DataFrame:
    """One row per ``(imsi, epoch_s)`` with the greatest ``loc``; adds ``day`` and ``ts``."""
    g = valid_sightings(sightings).groupBy("imsi", "day", "epoch_s").agg(F.max("loc").alias("loc"))
    return g.withColumn("ts", times.epoch_to_ts(F.col("epoch_s")))


def trajectory(dedup: DataFrame) -> DataFrame:
    """Each subscriber-day's sightings numbered from 1 in time order."""
    return dedup.select("imsi", "day", F.row_number().over(day_window()).cast("bigint").alias("seq"),
                        "ts", "loc", "epoch_s")


def all_intervals(dedup: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    """Every sighting with the time to the next one of its day, or to 23:59:59.

    Includes zero-length closing intervals (a last sighting at 23:59:59).
    """
    end = F.coalesce(F.lead("epoch_s").over(day_window(*parts)), times.end_of_day(F.col("day")))
    return dedup.withColumn("end_s", end).withColumn("gap_s", F.col("end_s") - F.col("epoch_s"))


def _interval_columns(df: DataFrame) -> DataFrame:
    return df.select("imsi", "day", "loc", "ts", times.epoch_to_ts(F.col("end_s")).alias("end_ts"),
                     F.col("gap_s").cast("bigint").alias("gap_s"))


def sighting_intervals(dedup: DataFrame) -> DataFrame:
    """Intervals of positive length: ``imsi, day, loc, ts, end_ts, gap_s``."""
    return _interval_columns(all_intervals(dedup).where(F.col("gap_s") > 0))


def active_intervals(dedup: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Intervals the phone counts as on: ``0 < gap_s <= max_gap_seconds``."""
    a = all_intervals(dedup).where((F.col("gap_s") > 0) & (F.col("gap_s") <= max_gap_seconds))
    return _interval_columns(a)


def dwell_from_intervals(active: DataFrame) -> DataFrame:
    """Sum of active interval lengths per subscriber, cell and day."""
    g = active.groupBy("imsi", "day", "loc").agg(F.sum("gap_s").cast("bigint").alias("dwell_seconds"))
    return g.select("imsi", "loc", "day", "dwell_seconds", (F.col("dwell_seconds") / 60).alias("dwell_minutes"))


def dwell_from_dedup(dedup: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S, parts: tuple[str, ...] = ()) -> DataFrame:
    """Dwell from one-per-second sightings ``imsi, day, epoch_s, loc``.

    ``parts`` names columns that follow from subscriber and day, and are kept.
    Rows already dealt out by them are not shuffled again.
    """
    a = all_intervals(dedup, parts).where((F.col("gap_s") > 0) & (F.col("gap_s") <= max_gap_seconds))
    g = a.groupBy(*parts, "imsi", "day", "loc").agg(F.sum("gap_s").cast("bigint").alias("dwell_seconds"))
    return g.select("imsi", "loc", "day", "dwell_seconds", (F.col("dwell_seconds") / 60).alias("dwell_minutes"), *parts)


def dwell_time(sightings: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """``imsi, loc, day, dwell_seconds, dwell_minutes`` from a sightings table."""
    return dwell_from_intervals(active_intervals(dedup_seconds(sightings), max_gap_seconds))


def dwell_time_by_feed(sightings: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Dwell computed separately for each source, every rule unchanged.

    The source becomes part of the subscriber-day key, so both feeds are
    handled by one pass rather than two.
    """
    s = valid_sightings(sightings).withColumnRenamed("source", "feed")
    g = s.groupBy("feed", "imsi", "day", "epoch_s").agg(F.max("loc").alias("loc"))
    w = Window.partitionBy("feed", "imsi", "day").orderBy("epoch_s")
    end = F.coalesce(F.lead("epoch_s").over(w), times.end_of_day(F.col("day")))
    gaps = g.withColumn("gap_s", end - F.col("epoch_s"))
    kept = gaps.where((F.col("gap_s") > 0) & (F.col("gap_s") <= max_gap_seconds))
    d = kept.groupBy("feed", "imsi", "day", "loc").agg(F.sum("gap_s").cast("bigint").alias("dwell_seconds"))
    return d.select("feed", "imsi", "loc", "day", "dwell_seconds",
                    (F.col("dwell_seconds") / 60).alias("dwell_minutes"))


def report_line():
    """A tab, then ``imsi|loc|MM-dd|minutes``; minutes print as a 32-bit float (``70.0``)."""
    minutes = (F.col("dwell_seconds") / 60).cast("float").cast("string")
    body = F.concat_ws("|", "imsi", "loc", F.date_format("day", "MM-dd"), minutes)
    return F.concat(F.lit("\t"), body)


def dwell_report_lines(dwell: DataFrame) -> DataFrame:
    """The dwell report as text lines, one per dwell row; the year is not printed."""
    return dwell.select(report_line().alias("line"))


def power_off_gaps(dedup: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Per subscriber-day, the gaps over the limit (closing gap included)."""
    off = all_intervals(dedup).where(F.col("gap_s") > max_gap_seconds)
    return off.groupBy("imsi", "day").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("gap_s").cast("bigint").alias("off_seconds"),
        F.max("gap_s").cast("bigint").alias("longest_gap_s"))


def subscriber_daily_summary(dedup: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """One row per subscriber-day: sightings, cells, first/last seen, active time, off gaps."""
    iv = all_intervals(dedup)
    g = F.col("gap_s")
    out = iv.groupBy("imsi", "day").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("loc").alias("cells"),
        F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last"),
        F.coalesce(F.sum(F.when((g > 0) & (g <= max_gap_seconds), g)), F.lit(0)).cast("bigint")
        .alias("active_seconds"),
        F.count(F.when(g > max_gap_seconds, F.lit(1))).alias("off_gaps"))
    return out.select("imsi", "day", "sightings", "cells",
                      times.epoch_to_ts(F.col("_first")).alias("first_seen"),
                      times.epoch_to_ts(F.col("_last")).alias("last_seen"),
                      "active_seconds", "off_gaps")


def subscriber_active_days(sightings: DataFrame, dwell: DataFrame) -> DataFrame:
    """Per subscriber: days seen, first and last day, total dwell and distinct cells."""
    v = valid_sightings(sightings)
    seen = v.groupBy("imsi").agg(F.count_distinct("day").alias("days_seen"), F.min("day").alias("first_day"),
                                 F.max("day").alias("last_day"), F.count_distinct("loc").alias("cells"))
    total = dwell.groupBy("imsi").agg(F.sum("dwell_seconds").alias("dwell_seconds"))
    return seen.join(total, "imsi", "left").select(
        "imsi", "days_seen", "first_day", "last_day",
        F.coalesce(F.col("dwell_seconds"), F.lit(0)).cast("bigint").alias("dwell_seconds"), "cells")


def cell_daily_dwell(dwell: DataFrame) -> DataFrame:
    """Per cell and day: subscribers who stayed and their total dwell."""
    g = dwell.groupBy("loc", "day").agg(F.count_distinct("imsi").alias("subscribers"),
                                        F.sum("dwell_seconds").cast("bigint").alias("dwell_seconds"))
    return g.withColumn("dwell_minutes", F.col("dwell_seconds") / 60)


def top_cell_per_subscriber(dwell: DataFrame) -> DataFrame:
    """Each subscriber's cell with the largest total dwell (ties: smallest cell)."""
    per_cell = dwell.groupBy("imsi", "loc").agg(F.sum("dwell_seconds").cast("bigint").alias("dwell_seconds"))
    best = arg_max(["imsi"], per_cell, "dwell_seconds", "loc",
                   [F.sum("dwell_seconds").cast("bigint").alias("total_seconds")])
    return best.select("imsi", "loc", "dwell_seconds", "total_seconds",
                       (F.col("dwell_seconds") / F.col("total_seconds")).alias("share"))


def cell_transitions(dedup: DataFrame, within_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Moves between consecutive sightings of a subscriber-day at different cells."""
    nxt_loc = F.lead("loc").over(day_window())
    nxt_s = F.lead("epoch_s").over(day_window())
    m = dedup.select("imsi", F.col("loc").alias("from_loc"), nxt_loc.alias("to_loc"),
                     (nxt_s - F.col("epoch_s")).alias("dt"))
    m = m.where(F.col("to_loc").isNotNull() & (F.col("from_loc") != F.col("to_loc")))
    return m.groupBy("from_loc", "to_loc").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("imsi").alias("subscribers"),
        F.count(F.when(F.col("dt") <= within_seconds, F.lit(1))).alias("within_hour"))


def cell_presence(sightings: DataFrame, bucket: str = "day", estimated: bool = False) -> DataFrame:
    """Distinct subscribers and sightings per cell and ``day`` or ``hour_start``.

    No same-second deduplication: repeated lines count in ``sightings``.
    """
    v = valid_sightings(sightings)
    if bucket == "hour_start":
        v = v.withColumn("hour_start", times.epoch_to_ts(times.hour_floor(F.col("epoch_s"))))
    if not estimated:
        distinct = F.count_distinct("imsi").alias("subscribers")
    else:
        distinct = distinct_estimate("imsi").alias("subscribers_estimate")
    return v.groupBy("loc", bucket).agg(distinct, F.count(F.lit(1)).alias("sightings"))


def subscriber_cell_visits(dedup: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Maximal runs of consecutive sightings of a subscriber-day at one cell."""
    iv = all_intervals(dedup)
    changed = F.lag("loc").over(day_window()).isNull() | (F.lag("loc").over(day_window()) != F.col("loc"))
    run_no = F.sum(F.col("_chg").cast("int")).over(
        day_window().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = iv.withColumn("_chg", changed).withColumn("_run", run_no)
    g = F.col("gap_s")
    v = marked.groupBy("imsi", "day", "_run", "loc").agg(
        F.min("epoch_s").alias("_start"), F.max("end_s").alias("_end"),
        F.count(F.lit(1)).alias("sightings"),
        F.coalesce(F.sum(F.when((g > 0) & (g <= max_gap_seconds), g)), F.lit(0)).cast("bigint")
        .alias("active_seconds"))
    return v.select("imsi", "day", "loc", times.epoch_to_ts(F.col("_start")).alias("visit_start"),
                    times.epoch_to_ts(F.col("_end")).alias("visit_end"), "sightings", "active_seconds")


def cell_hourly_occupancy(active: DataFrame) -> DataFrame:
    """Subscriber-seconds per cell and clock hour; intervals are cut at whole hours.

    An active interval lasts at most the gap limit, so it yields few pieces.
    """
    s = F.unix_seconds("ts")
    e = F.unix_seconds("end_ts")
    hours = F.sequence(times.hour_floor(s), times.hour_floor(e - 1), F.lit(3600).cast("bigint"))
    pieces = active.select("imsi", "loc", s.alias("s"), e.alias("e"), F.explode(hours).alias("h"))
    secs = F.least(F.col("e"), F.col("h") + 3600) - F.greatest(F.col("s"), F.col("h"))
    pieces = pieces.select("imsi", "loc", "h", secs.alias("sec")).where(F.col("sec") > 0)
    g = pieces.groupBy("loc", "h").agg(F.sum("sec").cast("bigint").alias("seconds"),
                                       F.count_distinct("imsi").alias("subscribers"))
    return g.select("loc", times.epoch_to_ts(F.col("h")).alias("hour_start"), "seconds", "subscribers")


def colocated_subscribers(active: DataFrame, bucket_seconds: int = 900, block_subscribers: int = 8000) -> DataFrame:
    """Pairs of subscribers whose active intervals overlap at one cell, per day.

    Subscribers are dealt into blocks of about ``block_subscribers``, and a task
    gets the intervals of two blocks on a day.  All meetings of a pair are in
    that task, so they are added up where they are found: only intervals are
    shuffled, once per block, never pairs, of which busy cells make very many.

    Within a task each interval is cut into pieces on a ``bucket_seconds`` grid.
    Only pieces of one cell and bucket meet, and their overlap is measured inside
    the bucket, so every overlapping second is counted once.
    """
    checkpoint_root(active.sparkSession)
    stay = F.struct("loc", F.unix_seconds("ts").alias("s"), F.unix_seconds("end_ts").alias("e"))
    rows = active.dropna(subset=["imsi", "loc"]).groupBy("imsi", "day").agg(F.collect_list(stay).alias("stays")).checkpoint()
    subscribers, days = rows.select(F.count_distinct("imsi"), F.count_distinct("day")).first()
    blocks = max(1, -(-subscribers // block_subscribers))
    tasks = max(1, min(days * blocks * (blocks + 1) // 2, MOST_TASKS))

    own, other = F.pmod(F.xxhash64("imsi"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select("*", own.alias("own"), other.alias("other")).select(
        "imsi", "day", "stays", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    pair = ["day", "low", "high"]
    stays = dealt.repartition(tasks, *pair).select("imsi", "own", *pair, F.explode("stays").alias("stay")).select("imsi", "own", *pair, "stay.*")
    grid = F.sequence(F.col("s") - F.pmod("s", F.lit(bucket_seconds)), F.col("e") - 1 - F.pmod(F.col("e") - 1, F.lit(bucket_seconds)),
                      F.lit(bucket_seconds).cast("bigint"))
    pieces = stays.select("*", F.explode(grid).alias("b"))
    piece = F.struct("imsi", F.greatest("s", "b").alias("s"), F.least(F.col("e"), F.col("b") + bucket_seconds).alias("e"))
    together = pieces.groupBy(*pair, "loc", "b").agg(
        F.collect_list(F.when(F.col("own") == F.col("low"), piece)).alias("xs"), F.collect_list(F.when(F.col("own") == F.col("high"), piece)).alias("ys"))
    met = together.select(*pair, "loc", "ys", F.explode("xs").alias("x")).select(*pair, "loc", "x", F.explode("ys").alias("y"))
    overlap = F.least("x.e", "y.e") - F.greatest("x.s", "y.s")
    met = met.where((overlap > 0) & ((F.col("low") != F.col("high")) | (F.col("x.imsi") < F.col("y.imsi"))))
    per_cell = met.groupBy(*pair, F.least("x.imsi", "y.imsi").alias("imsi_a"), F.greatest("x.imsi", "y.imsi").alias("imsi_b"), "loc").agg(
        F.sum(overlap).alias("seconds"))
    return per_cell.groupBy(*pair, "imsi_a", "imsi_b").agg(
        F.sum("seconds").cast("bigint").alias("overlap_seconds"), F.count(F.lit(1)).alias("cells")).select(
        "imsi_a", "imsi_b", "day", "overlap_seconds", "cells")


def same_second_conflicts(sightings: DataFrame) -> DataFrame:
    """Subscriber-seconds placed at more than one cell, and the cell dwell keeps."""
    v = valid_sightings(sightings)
    g = v.groupBy("imsi", "epoch_s").agg(F.count_distinct("loc").alias("cells"),
                                         F.count(F.lit(1)).alias("rows"), F.max("loc").alias("kept_loc"))
    return g.where(F.col("cells") >= 2).select("imsi", times.epoch_to_ts(F.col("epoch_s")).alias("ts"),
                                                "cells", "rows", "kept_loc")


def dwell_quantiles(dwell: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cell: stays, and approximate median and 90th percentile of daily dwell.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error below 1/A.
    """
    q = F.percentile_approx("dwell_seconds", [0.5, 0.9], accuracy)
    g = dwell.groupBy("loc").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
    return g.select("loc", "stays", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds"))


def _overlap(start: Column, end: Column, from_hour: int, to_hour: int) -> Column:
    """Seconds of ``[start, end)``, in seconds of the day, between two hours."""
    first, last = F.lit(from_hour * times.SECONDS_PER_HOUR), F.lit(to_hour * times.SECONDS_PER_HOUR)
    return F.greatest(F.lit(0), F.least(end, last) - F.greatest(start, first))


def home_work_cells(active: DataFrame) -> DataFrame:
    """Per subscriber, the cells with most active time at home hours and at working hours.

    Home hours are before 07:00 and from 20:00 every day; working hours are
    09:00 to 17:00 from Monday to Friday.  Ties go to the smallest cell; without
    any such time the cell is null.
    """
    start = F.pmod(F.unix_seconds("ts"), F.lit(times.SECONDS_PER_DAY))
    end = start + F.col("gap_s")
    at_work = F.when(F.weekday("day") < 5, _overlap(start, end, 9, 17)).otherwise(0)
    spent = active.groupBy("imsi", "loc").agg(
        F.sum(_overlap(start, end, 0, 7) + _overlap(start, end, 20, 24)).alias("home"), F.sum(at_work).alias("work"))

    def most(seconds: str) -> Column:
        return F.min(F.when(F.col(seconds) > 0, F.struct((-F.col(seconds)).alias("neg"), "loc"))).alias(seconds)

    best = spent.groupBy("imsi").agg(most("home"), most("work"))
    return best.select("imsi", *[c for kind in ("home", "work") for c in (
        F.col(kind)["loc"].alias(f"{kind}_loc"), F.coalesce(-F.col(kind)["neg"], F.lit(0)).alias(f"{kind}_seconds"))])


def commuters(cells: DataFrame) -> DataFrame:
    """Subscribers per pair of home and work cell, from ``home_work_cells``."""
    known = cells.where("home_loc is not null and work_loc is not null")
    return known.groupBy("home_loc", "work_loc").agg(F.count(F.lit(1)).alias("subscribers"))


def cell_peak_occupancy(active: DataFrame) -> DataFrame:
    """Per cell and day, the most subscribers at once, when first, and for how many seconds in all.

    A sweep over arrivals and departures.  They are added up per second first,
    so the running count of even the busiest cell orders 86,400 rows a day at
    most, however many subscribers it has.  Whoever leaves at the moment
    another arrives is not there together with them.
    """
    event = F.explode(F.array(F.struct(F.unix_seconds("ts").alias("s"), F.lit(1).alias("change")),
                              F.struct(F.unix_seconds("end_ts").alias("s"), F.lit(-1).alias("change"))))
    moments = active.select("loc", "day", event.alias("e")).groupBy("loc", "day", "e.s").agg(F.sum("e.change").alias("change"))
    sweep = Window.partitionBy("loc", "day").orderBy("s")
    levels = moments.select("loc", "day", "s", F.sum("change").over(sweep.rowsBetween(Window.unboundedPreceding, 0)).alias("present"),
                            (F.lead("s").over(sweep) - F.col("s")).alias("seconds"))
    per_level = levels.groupBy("loc", "day", "present").agg(F.min("s").alias("start"), F.sum("seconds").alias("seconds"))
    top = per_level.groupBy("loc", "day").agg(F.max(F.struct("present", "start", "seconds")).alias("top"))
    return top.select("loc", "day", F.col("top.present").alias("peak_subscribers"),
                      times.epoch_to_ts(F.col("top.start")).alias("peak_start"), F.col("top.seconds").alias("peak_seconds"))
