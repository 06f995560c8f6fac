"""Hours for which a log server or feed gateway delivered no file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions import times

HOUR = "([01][0-9]|2[0-3])"
LOG_FILE = rf"(?s)\A(.+)/access\.log-([0-9]{{8}}{HOUR})\z"
FEED_FILE = rf"\A([^_]+)_([0-9]{{8}})_{HOUR}_([^_]+)\.txt\z"


def _file_hours(files: DataFrame, pattern: str, table: str, source: Column, hour_key: Column) -> DataFrame:
    """``table_name, source, hour`` of the well-named files; hours are counted from the epoch."""
    hour = (times.hour_key_epoch(hour_key) / times.SECONDS_PER_HOUR).cast("bigint")
    named = files.where(F.col("file_name").rlike(pattern))
    return named.select(F.lit(table).alias("table_name"), source.alias("source"), hour.alias("hour")).where(
        "hour is not null")


def log_file_hours(lines: DataFrame) -> DataFrame:
    """Server and hour of each log file ``SERVER/access.log-yyyyMMddHH``."""
    def part(n: int) -> Column:
        return F.regexp_extract("file_name", LOG_FILE, n)

    return _file_hours(lines, LOG_FILE, "weblog_lines", part(1), part(2))


def feed_file_hours(lines: DataFrame) -> DataFrame:
    """Feed, gateway and hour of each feed file ``KIND_yyyyMMdd_HH_GATEWAY.txt``; the source is ``KIND_GATEWAY``."""
    def part(n: int) -> Column:
        return F.regexp_extract("file_name", FEED_FILE, n)

    return _file_hours(lines, FEED_FILE, "feed_lines", F.concat_ws("_", part(1), part(4)), F.concat(part(2), part(3)))


def missing_hours(file_hours: DataFrame) -> DataFrame:
    """Longest runs of hours without a file, per source.

    Every source owes a file for each hour between the first and the last hour
    of its table.  A source's hours are collected into one array, which holds
    each hour once however many lines its files have.
    """
    owned = file_hours.groupBy("table_name", "source").agg(F.sort_array(F.collect_set("hour")).alias("hours"))
    # one row per table, so always small enough to broadcast
    span = owned.groupBy(F.col("table_name").alias("of")).agg(
        F.min(F.element_at("hours", 1)).alias("first"), F.max(F.element_at("hours", -1)).alias("last"))
    known = owned.join(F.broadcast(span), F.col("table_name") == F.col("of"))
    starts = F.concat(F.array("first"), F.transform("hours", lambda h: h + 1))
    ends = F.concat(F.transform("hours", lambda h: h - 1), F.array("last"))
    gaps = known.select("table_name", "source", F.inline(F.arrays_zip(starts.alias("a"), ends.alias("b"))))
    return gaps.where("a <= b").select(
        "table_name", "source", times.epoch_to_ts(F.col("a") * times.SECONDS_PER_HOUR).alias("gap_start"),
        times.epoch_to_ts(F.col("b") * times.SECONDS_PER_HOUR).alias("gap_end"),
        (F.col("b") - F.col("a") + 1).alias("missing_hours"))
