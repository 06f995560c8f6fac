"""Access-log ingestion and the log filters.

``parse_access_log`` turns raw lines into the typed table; invalid lines stay
and carry a ``reject_reason``.  The filters then select rows of that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.functions import weblog as W

PARSED_COLUMNS = (
    "remote_addr", "remote_user", "time_local", "request", "status", "body_bytes_sent",
    "http_referer", "http_user_agent", "ts", "hour_key", "referer_domain", "valid", "reject_reason",
)


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("line_id",),
                     error_from: int = W.DEFAULT_ERROR_FROM) -> DataFrame:
    """Typed, flagged rows of access-log lines (one row per input row).

    ``lines`` needs a ``line`` column; the columns in ``keep`` pass through.
    Lines under 12 tokens are ``short_line`` with every parsed field null.
    A non-numeric status is ``bad_status``; status ``error_from`` or more is
    ``http_error``.  ``ts`` is null when the time is not strictly
    ``dd/MMM/yyyy:HH:mm:ss`` (the row stays valid).  The UTC offset is ignored.

    The line is tokenized once: the token array is produced by a generator,
    so filters on parsed fields are not re-tokenized below it.
    """
    tok = lines.select(*keep, F.explode(F.array(W.tokens(F.col("line")))).alias("_t"))
    t = F.col("_t")
    n = F.size(t)
    ok = n >= W.MIN_TOKENS
    time_local = F.when(ok, F.substring(W.token(t, 3), 2, 1 << 30))
    # The epoch is also produced by a one-row generator, so the strict time
    # parse runs once per line however many columns derive from it.
    timed_tok = tok.select(*keep, "_t", F.explode(F.array(times.log_epoch(time_local))).alias("_e"))
    epoch = F.col("_e")

    def field(i: int):
        return F.when(ok, W.token(t, i))

    status = F.when(ok, W.digits_as(W.token(t, 8), "int"))
    referer = field(10)
    reason = W.reject_reason(n, status, error_from)
    return timed_tok.select(
        *keep,
        field(0).alias("remote_addr"),
        field(1).alias("remote_user"),
        time_local.alias("time_local"),
        field(6).alias("request"),
        status.alias("status"),
        F.when(ok, W.digits_as(W.token(t, 9), "bigint")).alias("body_bytes_sent"),
        referer.alias("http_referer"),
        F.when(ok, W.agent_key(t)).alias("http_user_agent"),
        times.epoch_to_ts(epoch).alias("ts"),
        F.when(epoch.isNotNull(), times.hour_key_of_epoch(epoch)).alias("hour_key"),
        W.referrer_domain(referer).alias("referer_domain"),
        reason.isNull().alias("valid"),
        reason.alias("reject_reason"),
    )


def valid_lines(log: DataFrame) -> DataFrame:
    """Rows that pass both the well-formed and the HTTP-error filter."""
    return log.where(F.col("valid"))


def well_formed(log: DataFrame) -> DataFrame:
    """Rows with a numeric status (errors included): reason null or ``http_error``."""
    return log.where(F.col("reject_reason").isNull() | (F.col("reject_reason") == "http_error"))


def timed(log: DataFrame) -> DataFrame:
    """Valid rows whose time parsed."""
    return log.where(F.col("valid") & F.col("ts").isNotNull())


def on_pages(log: DataFrame, pages: DataFrame, page_col: str = "page") -> DataFrame:
    """Rows whose ``request`` equals a page of ``pages`` exactly (a semi-join)."""
    allow = pages.select(F.col(page_col).alias("_page")).where(F.col("_page").isNotNull())
    return log.join(allow, log["request"] == allow["_page"], "left_semi")


def tracked_views(lines: DataFrame, pages: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Valid parsed rows on the tracked pages: the rows every per-page metric counts."""
    return on_pages(valid_lines(parse_access_log(lines, keep)), pages)


def log_day(ts_col: str = "ts"):
    """Calendar date of a parsed time, as logged."""
    return times.epoch_day(F.unix_seconds(F.col(ts_col)))


def rejects(lines: DataFrame, error_from: int = W.DEFAULT_ERROR_FROM) -> DataFrame:
    """Quarantine rows: every line that fails validation, unchanged, with its reason."""
    parsed = parse_access_log(lines, keep=("line_id", "file_name", "line"), error_from=error_from)
    return parsed.where(~F.col("valid")).select("line_id", "file_name", "line", "reject_reason")
