"""Column derivations for combined-format access-log lines.

A line is split on every single space after trailing spaces are removed;
quoting is ignored, so a space inside a field shifts the later fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TOKENS = 12
DEFAULT_ERROR_FROM = 400
_DIGITS = r"^[0-9]+\z"


def tokens(line: Column) -> Column:
    """Tokens of a line: trailing U+0020 removed, split on each space, empties kept."""
    return F.split(F.rtrim(line), " ", -1)


def token(t: Column, i: int) -> Column:
    """Token ``i`` (from 0), null when the line is shorter."""
    return F.get(t, i)


def digits_as(text: Column, type_name: str) -> Column:
    """``text`` as a number when it is one or more ASCII digits, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast(type_name))


def agent_key(t: Column) -> Column:
    """User-agent key: token 11, plus a space and token 12 when it exists."""
    return F.when(F.size(t) > MIN_TOKENS, F.concat_ws(" ", token(t, 11), token(t, 12))).otherwise(token(t, 11))


def referrer_domain(referer: Column) -> Column:
    """Domain of a quoted referrer token.

    Under 8 characters the token is kept as is (so ``"-"`` keeps its quotes).
    Otherwise every double quote, ``http://`` and ``https://`` is removed and
    the rest is cut at the first ``/`` unless that slash is the first character.
    Case and port are kept; other schemes leave values such as ``ftp:``.
    """
    x = F.replace(F.replace(F.replace(referer, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
                  F.lit("https://"), F.lit(""))
    return (F.when(F.length(referer) < 8, referer)
            .when(F.instr(x, "/") > 1, F.substring_index(x, "/", 1))
            .otherwise(x))


def reject_reason(n_tokens: Column, status: Column, error_from: int = DEFAULT_ERROR_FROM) -> Column:
    """``short_line``, ``bad_status``, ``http_error`` or null for a valid line."""
    return (F.when(n_tokens < MIN_TOKENS, F.lit("short_line"))
            .when(status.isNull(), F.lit("bad_status"))
            .when(status >= error_from, F.lit("http_error")))


def file_hour_epoch(file_name: Column) -> Column:
    """Epoch seconds of the rotation hour ``yyyyMMddHH`` ending a log file name.

    The ten digits must follow the last ``-`` of the name; otherwise null.
    """
    tail = F.substring_index(file_name, "-", -1)
    day = F.try_to_date(F.substring(tail, 1, 8), "yyyyMMdd")
    hour = F.substring(tail, 9, 2).cast("int")
    ok = F.instr(file_name, "-") > 0
    ok = ok & tail.rlike(r"^[0-9]{8}([01][0-9]|2[0-3])\z")
    return F.when(ok, F.unix_date(day).cast("bigint") * 86400 + hour * 3600)
