"""Strict, zone-free time parsing.

Times are kept as epoch seconds of the wall-clock value read as UTC.  The
calendar date is validated with a strict ``try_to_date``; the clock fields
are validated by the pattern and added as integers.  No step consults the
session time zone, so a clock change in the session zone cannot move a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# English month abbreviations, in calendar order, as access logs write them.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_CLOCK = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
LOG_TIME_PATTERN = r"^[0-9]{2}/(" + "|".join(MONTHS) + r")/[0-9]{4}:" + _CLOCK + r"\z"
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} " + _CLOCK + r"\z"


def _clock_seconds(text: Column, start: int) -> Column:
    """Seconds of the day from ``HH:mm:ss`` starting at 1-based ``start``."""
    hh = F.substring(text, start, 2).cast("int")
    mm = F.substring(text, start + 3, 2).cast("int")
    ss = F.substring(text, start + 6, 2).cast("int")
    return hh * SECONDS_PER_HOUR + mm * 60 + ss


def log_epoch(time_local: Column) -> Column:
    """Epoch seconds of ``dd/MMM/yyyy:HH:mm:ss``; null unless strictly valid."""
    day = F.try_to_date(F.substring(time_local, 1, 11), "dd/MMM/yyyy")
    epoch = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + _clock_seconds(time_local, 13)
    return F.when(time_local.rlike(LOG_TIME_PATTERN), epoch)


def feed_epoch(time_text: Column) -> Column:
    """Epoch seconds of ``yyyy-MM-dd HH:mm:ss``; null unless strictly valid."""
    day = F.try_to_date(F.substring(time_text, 1, 10), "yyyy-MM-dd")
    epoch = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + _clock_seconds(time_text, 12)
    return F.when(time_text.rlike(FEED_TIME_PATTERN), epoch)


def epoch_to_ts(epoch: Column) -> Column:
    """Timestamp of epoch seconds; shows the logged wall clock in a UTC session."""
    return F.timestamp_seconds(epoch)


def epoch_day(epoch: Column) -> Column:
    """Calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int"))


def end_of_day(day: Column) -> Column:
    """Epoch seconds of 23:59:59 on ``day``."""
    return (F.unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY - 1


def hour_floor(epoch: Column) -> Column:
    """Epoch seconds truncated to the whole hour."""
    return epoch - F.pmod(epoch, F.lit(SECONDS_PER_HOUR))


def hour_key_of_epoch(epoch: Column) -> Column:
    """``yyyyMMddHH`` of epoch seconds, computed without any time zone."""
    day = epoch_day(epoch)
    hour = F.floor(F.pmod(epoch, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
    return F.concat(
        F.lpad(F.year(day).cast("string"), 4, "0"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        F.lpad(hour.cast("string"), 2, "0"),
    )


def hour_key_epoch(hour_key: Column) -> Column:
    """Epoch seconds of the start of a ``yyyyMMddHH`` hour."""
    day = F.try_to_date(F.substring(hour_key, 1, 8), "yyyyMMdd")
    hour = F.substring(hour_key, 9, 2).cast("int")
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * SECONDS_PER_HOUR
