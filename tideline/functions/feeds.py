"""Column derivations for the two tab-separated telecom feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_POSITION_PREFIX = "POS"

# Field positions of each layout: position feed, then network feed.
POSITION_FIELDS = ("imsi", "imei", "update_type", "loc", "time_text")
NETWORK_FIELDS = ("imsi", "imei", "loc", "time_text", "url")


def fields(line: Column) -> Column:
    """Fields of a feed line split on each tab; empties and carriage returns kept."""
    return F.split(line, "\t", -1)


def is_position_file(file_name: Column, prefix: str = DEFAULT_POSITION_PREFIX) -> Column:
    """True when the file name starts with ``prefix`` (case-sensitive)."""
    return F.startswith(file_name, F.lit(prefix))


def feed_kind(file_name: Column, prefix: str = DEFAULT_POSITION_PREFIX) -> Column:
    """``position`` or ``network`` from the file name."""
    return F.when(is_position_file(file_name, prefix), F.lit("position")).otherwise(F.lit("network"))


def url_host(url: Column) -> Column:
    """Host of a url: after the first ``://`` up to ``/``, ``?``, ``:`` or the end.

    Null when the url is null, empty or has no ``://``.  Case is kept.
    """
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://([^/?:]*)", 1))


def file_hour_epoch(file_name: Column) -> Column:
    """Epoch seconds of the first ``yyyyMMdd_HH`` group after the first ``_``."""
    after = F.substring(file_name, F.instr(file_name, "_") + 1, 1 << 30)
    group = F.regexp_extract(after, r"([0-9]{8})_([01][0-9]|2[0-3])", 0)
    day = F.try_to_date(F.substring(group, 1, 8), "yyyyMMdd")
    hour = F.substring(group, 10, 2).cast("int")
    return F.when((F.instr(file_name, "_") > 0) & (group != ""),
                  F.unix_date(day).cast("bigint") * 86400 + hour * 3600)
