"""Telecom feed ingestion: route each line by its file name, parse the
position or network layout, and merge both into one sightings table.

The mixed table is scanned once; the layout is chosen per row with ``when``
rather than by scanning twice and taking a union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import feeds as FD
from tideline.functions import times


def route(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """``line_id, file_name, feed``: ``position`` for names starting with ``prefix``."""
    return lines.select("line_id", "file_name", FD.feed_kind(F.col("file_name"), prefix).alias("feed"))


def _parsed(lines: DataFrame, prefix: str) -> DataFrame:
    """One scan: fields split once, layout picked per row, time parsed once.

    ``_f`` holds the fields and ``_e`` the epoch seconds of the time field;
    both come from one-row generators, so every derived column reads them
    instead of re-splitting or re-parsing.
    """
    pos = FD.is_position_file(F.col("file_name"), prefix)
    split = lines.select(
        "line_id", "file_name", "line",
        F.when(pos, F.lit("position")).otherwise(F.lit("network")).alias("source"),
        F.explode(F.array(FD.fields(F.col("line")))).alias("_f"))
    time_text = F.when(F.col("source") == "position", F.get(F.col("_f"), 4)).otherwise(F.get(F.col("_f"), 3))
    return split.select("*", F.explode(F.array(times.feed_epoch(time_text))).alias("_e"))


def _typed(df: DataFrame, names: tuple[str, ...], min_fields: int) -> DataFrame:
    f = F.col("_f")
    epoch = F.col("_e")
    reason = (F.when(F.size(f) < min_fields, F.lit("short_line"))
              .when(epoch.isNull(), F.lit("bad_time")))
    cols = [F.get(f, i).alias(n) for i, n in enumerate(names)]
    return df.select("line_id", *cols, times.epoch_to_ts(epoch).alias("ts"), reason.alias("reject_reason"))


def parse_position(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Position-feed rows: ``imsi, imei, update_type, loc, time_text, ts, reject_reason``."""
    rows = _parsed(lines, prefix).where(F.col("source") == "position")
    return _typed(rows, FD.POSITION_FIELDS, 5)


def parse_network(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Network-feed rows: ``imsi, imei, loc, time_text, url, ts, reject_reason``.

    A missing url alone does not reject the line.
    """
    rows = _parsed(lines, prefix).where(F.col("source") == "network")
    return _typed(rows, FD.NETWORK_FIELDS, 4)


def sightings(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Both feeds as ``line_id, imsi, loc, ts, epoch_s, day, source, reject_reason``.

    Rejected lines (``short_line``, ``bad_time``) stay, flagged; ``epoch_s``
    and ``day`` are null when the time does not parse.
    """
    p = _parsed(lines, prefix)
    f = F.col("_f")
    is_pos = F.col("source") == "position"
    loc = F.when(is_pos, F.get(f, 3)).otherwise(F.get(f, 2))
    min_fields = F.when(is_pos, F.lit(5)).otherwise(F.lit(4))
    epoch = F.col("_e")
    reason = (F.when(F.size(f) < min_fields, F.lit("short_line"))
              .when(epoch.isNull(), F.lit("bad_time")))
    return p.select(
        "line_id", *keep,
        F.get(f, 0).alias("imsi"), loc.alias("loc"),
        times.epoch_to_ts(epoch).alias("ts"), epoch.alias("epoch_s"),
        times.epoch_day(epoch).alias("day"),
        "source", reason.alias("reject_reason"))


def valid_sightings(s: DataFrame) -> DataFrame:
    """Sightings the dwell job can use."""
    return s.where(F.col("reject_reason").isNull())


def quarantine(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Feed lines the dwell job cannot use, unchanged, with layout and reason."""
    s = sightings(lines, prefix, keep=("file_name", "line"))
    return s.where(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line", F.col("source").alias("feed"), "reject_reason")


def feed_file_quality(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Per feed file: layout, lines, and lines rejected by reason."""
    s = sightings(lines, prefix, keep=("file_name",))
    r = F.col("reject_reason")
    return s.groupBy("file_name", F.col("source").alias("feed")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r == "short_line", F.lit(1))).alias("short_lines"),
        F.count(F.when(r == "bad_time", F.lit(1))).alias("bad_time_lines"),
        F.count(F.when(r.isNull(), F.lit(1))).alias("valid_lines"))


def feed_lateness(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Valid sightings per source and whole hours between their hour and their file's hour."""
    s = valid_sightings(sightings(lines, prefix, keep=("file_name",)))
    late = (FD.file_hour_epoch(F.col("file_name")) - times.hour_floor(F.col("epoch_s"))) / 3600
    rows = s.select("source", late.cast("bigint").alias("lateness_h")).where(F.col("lateness_h").isNotNull())
    return rows.groupBy("source", "lateness_h").agg(F.count(F.lit(1)).alias("lines"))


def device_counts(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Per subscriber: distinct devices, the device of its earliest sighting, and lines."""
    p = _parsed(lines, prefix)
    f = F.col("_f")
    min_fields = F.when(F.col("source") == "position", F.lit(5)).otherwise(F.lit(4))
    ok = (F.size(f) >= min_fields) & F.col("_e").isNotNull()
    rows = p.where(ok).select(F.get(f, 0).alias("imsi"), F.get(f, 1).alias("imei"), F.col("_e").alias("epoch"))
    first = F.min(F.struct(F.col("epoch"), F.col("imei")))
    g = rows.groupBy("imsi").agg(F.count_distinct("imei").alias("devices"), first.alias("_first"),
                                 F.count(F.lit(1)).alias("lines"))
    return g.select("imsi", "devices", F.col("_first.imei").alias("first_device"), "lines")


def network_url_hosts(lines: DataFrame, prefix: str = FD.DEFAULT_POSITION_PREFIX) -> DataFrame:
    """Network usage records per day and url host, with distinct subscribers."""
    n = parse_network(lines, prefix).where(F.col("reject_reason").isNull())
    rows = n.select("imsi", times.epoch_day(F.unix_seconds("ts")).alias("day"),
                    FD.url_host(F.col("url")).alias("host")).where(F.col("host").isNotNull())
    return rows.groupBy("day", "host").agg(F.count(F.lit(1)).alias("records"),
                                           F.count_distinct("imsi").alias("subscribers"))
