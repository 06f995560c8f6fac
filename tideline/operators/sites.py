"""Hourly view reports of many sites: forecasts, and lasting shifts in traffic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import times

WEEK = 168            # hours
PATTERN_KEEPS = 0.9   # weight of a week's pattern, against the week after it
LEVEL_KEEPS = 0.6     # weight of a day's level, against the day after it
LEAST_PERIOD = 7      # days between two shifts
SHIFT_COST = 1.0      # squared log level that a shift must save


def latest_reports(reports: DataFrame) -> DataFrame:
    """``site, epoch, views``: of several reports for one hour, the one with the greatest ``report_id``.

    Reports without a real hour, or with negative views, are ignored.
    """
    real = F.col("hour_key").rlike(r"^[0-9]{8}([01][0-9]|2[0-3])\z")
    epoch = F.when(real, times.hour_key_epoch(F.col("hour_key")))
    rows = reports.select("site", epoch.alias("epoch"), "report_id", "views").where("epoch is not null and views >= 0")
    return rows.groupBy("site", "epoch").agg(F.max_by("views", "report_id").alias("views"))


def _weights(keeps: float, count: Column) -> Column:
    """Sum of ``count`` weights that shrink by ``keeps`` from one to the next."""
    return (1 - F.pow(F.lit(keeps), count)) / (1 - keeps)


def site_forecast(reports: DataFrame, pattern_keeps: float = PATTERN_KEEPS, level_keeps: float = LEVEL_KEEPS) -> DataFrame:
    """Views of every site in each hour of the week after its last report: ``site, hour_key, forecast_views``.

    Exponential smoothing in closed form.  The pattern is a mean of the same hour
    of earlier weeks, the level how far recent days lie above or below it; both
    weigh recent reports most.  An hour without a report had no views.  Each
    step is an aggregate over sites and hours, so no series is held in memory.
    """
    hours = latest_reports(reports).withColumn("epoch", F.floor(F.col("epoch") / 3600))
    spans = hours.groupBy("site").agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
    age = F.col("last") - F.col("epoch")
    aged = hours.join(spans, "site").select(
        "site", "first", "last", F.pmod(age, F.lit(WEEK)).alias("slot"), F.floor(age / WEEK).alias("weeks"), "views")
    by_slot = aged.groupBy("site", "first", "last", "slot").agg(
        F.sum(F.pow(F.lit(pattern_keeps), "weeks") * F.col("views")).alias("pattern_sum"),
        F.sum(F.pow(F.lit(level_keeps), F.col("weeks") * 7 + F.col("slot") / 24) * F.col("views")).alias("level_sum"))
    # weeks in which the slot lies between the first and the last report
    weeks = F.floor((F.col("last") - F.col("first") - F.col("slot")) / WEEK) + 1
    slots = by_slot.withColumn("pattern", F.col("pattern_sum") / _weights(pattern_keeps, weeks)).withColumn(
        "expected", F.col("pattern") * F.pow(F.lit(level_keeps), F.col("slot") / 24) * _weights(level_keeps ** 7, weeks))
    levels = slots.groupBy("site").agg(F.coalesce(F.sum("level_sum") / F.nullif(F.sum("expected"), F.lit(0.0)), F.lit(0.0)).alias("level"))
    every = spans.select("site", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("slot"), "last")
    views = F.coalesce(F.col("pattern") * F.col("level"), F.lit(0.0))
    return every.join(slots.select("site", "slot", "pattern"), ["site", "slot"], "left").join(levels, "site").select(
        "site", times.hour_key_of_epoch((F.col("last") - F.col("slot") + WEEK) * 3600).alias("hour_key"), views.alias("forecast_views"))


def shifts(levels: np.ndarray, least: int = LEAST_PERIOD, cost: float = SHIFT_COST) -> list[int]:
    """Starts of the periods after the first that explain ``levels`` best, each of at least ``least`` days.

    Minimizes the squared distances to the periods' means plus ``cost`` per
    shift.  Of equally good divisions, the one with fewest periods counts, then
    the one with the earliest shifts.
    """
    count = len(levels)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (levels, levels * levels))
    best, periods, ends = np.full(count + 1, np.inf), np.zeros(count + 1, int), np.zeros(count + 1, int)
    best[count] = -cost
    for start in range(count - least, -1, -1):
        end = np.arange(start + least, count + 1)
        total = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + cost + best[end]
        close = np.flatnonzero(total <= total.min() + 1e-9)
        pick = close[np.argmin(periods[end[close]])]
        best[start], periods[start], ends[start] = total[pick], periods[end[pick]] + 1, end[pick]
    found, start = [], 0
    while count and ends[start] < count:
        start = int(ends[start])
        found.append(start)
    return found


def traffic_shifts(reports: DataFrame) -> DataFrame:
    """Days on which a site's traffic moved to a lastingly different level: ``site, shift_day, change, days``.

    A day's level is the log of its views, less the mean of the same weekday.
    ``change`` is the new period's mean level minus the one before, ``days``
    its length.  Sites with under two periods' worth of days have no row.  A
    task holds one number per day of a site.
    """
    days = latest_reports(reports).groupBy("site", F.floor(F.col("epoch") / times.SECONDS_PER_DAY).alias("day")).agg(
        F.sum("views").alias("views"))

    def run(site: pa.Table) -> pa.Table:
        day = site.column("day").to_numpy()
        first = int(day.min())
        views = np.zeros(int(day.max()) - first + 1)
        views[day - first] = site.column("views").to_numpy()
        levels = np.log1p(views)
        for weekday in range(7):
            levels[weekday::7] -= levels[weekday::7].mean()
        starts = shifts(levels) if len(levels) >= 2 * LEAST_PERIOD else []
        edges = [0, *starts, len(levels)]
        means = [levels[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
        return pa.table({"site": pa.array([site.column("site")[0].as_py()] * len(starts), pa.string()),
                         "day": pa.array([first + s for s in starts], pa.int32()),
                         "change": pa.array(np.diff(means), pa.float64()), "days": pa.array(np.diff(edges[1:]), pa.int64())})

    found = days.groupBy("site").applyInArrow(run, "site string, day int, change double, days long")
    return found.select("site", F.date_from_unix_date("day").alias("shift_day"), "change", "days")
