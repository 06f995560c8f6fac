"""Access-log metrics: views per page, hits per address, views per agent and
per hour, views per referrer domain, distinct addresses per page, and the
reports built around them.  All inputs are parsed logs
(``tideline.operators.weblog.parse_access_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.functions.estimates import SKETCH_BITS, distinct_estimate
from tideline.functions import weblog as W
from tideline.operators.ranking import arg_max, top_k
from tideline.operators.weblog import log_day, on_pages, timed, valid_lines, well_formed


def count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per distinct ``key``: the shape of every count report."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def views_by_page(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Views per tracked page: valid rows whose request equals a page exactly."""
    return count_by(on_pages(valid_lines(log), pages), "request", "views")


def hits_by_ip(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits per client address over the tracked pages (lines, not distinct addresses)."""
    return count_by(on_pages(valid_lines(log), pages), "remote_addr", "hits")


def views_by_agent(log: DataFrame) -> DataFrame:
    """Views per raw user-agent key, any page."""
    return count_by(valid_lines(log), "http_user_agent", "views")


def views_by_hour(log: DataFrame) -> DataFrame:
    """Views per logged calendar hour ``yyyyMMddHH``; lines without a time are left out."""
    return count_by(timed(log), "hour_key", "views")


def views_by_referrer(log: DataFrame) -> DataFrame:
    """Views per referrer domain, any page."""
    return count_by(valid_lines(log), "referer_domain", "views")


def unique_ips_by_page(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct client addresses per tracked page."""
    kept = on_pages(valid_lines(log), pages)
    return kept.groupBy("request").agg(F.count_distinct("remote_addr").alias("unique_ips"))


METRICS = ("page", "ip", "agent", "hour", "referrer", "page_unique_ips")


def traffic_report(log: DataFrame, pages: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All six metrics from one scan as ``(metric, key, value)``, apart for each value of the columns ``by``.

    Each valid row emits one (metric, key) pair per metric it belongs to; the
    distinct-address metric also carries the address.  One aggregation counts
    pairs, a second (over already-aggregated rows) finishes the distinct count.
    """
    allow = pages.select(F.col("page").alias("_page")).distinct()
    v = valid_lines(log).join(allow, F.col("request") == F.col("_page"), "left")
    tracked = F.col("_page").isNotNull()

    def pair(metric, key, sub=None):
        return F.struct(F.lit(metric).alias("metric"), key.cast("string").alias("key"),
                        (sub if sub is not None else F.lit(None).cast("string")).alias("sub"))

    pairs = v.select(*by, F.explode(F.array(
        pair("page", F.when(tracked, F.col("request"))),
        pair("ip", F.when(tracked, F.col("remote_addr"))),
        pair("agent", F.col("http_user_agent")),
        pair("hour", F.when(F.col("ts").isNotNull(), F.col("hour_key"))),
        pair("referrer", F.col("referer_domain")),
        pair("page_unique_ips", F.when(tracked, F.col("request")), F.col("remote_addr")),
    )).alias("p")).select(*by, "p.*").where(F.col("key").isNotNull())
    per_sub = pairs.groupBy(*by, "metric", "key", "sub").agg(F.count(F.lit(1)).alias("n"))
    return per_sub.groupBy(*by, "metric", "key").agg(
        F.when(F.col("metric") == "page_unique_ips", F.count(F.lit(1))).otherwise(F.sum("n"))
        .cast("bigint").alias("value"))


def count_report_lines(report: DataFrame) -> DataFrame:
    """Text lines of the count reports: key, a tab, the count."""
    return report.select("metric", F.concat_ws("\t", "key", F.col("value").cast("string")).alias("line"))


def file_quality(parsed_with_file: DataFrame) -> DataFrame:
    """Per log file: lines, rejects by reason, valid lines and valid lines without time."""
    r = F.col("reject_reason")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return parsed_with_file.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n(r == "short_line")("short_lines"),
        n(r == "bad_status")("bad_status_lines"),
        n(r == "http_error")("http_error_lines"),
        n(F.col("valid"))("valid_lines"),
        n(F.col("valid") & F.col("ts").isNull())("no_time_lines"),
    )


def views_by_page_dedup(parsed_with_line: DataFrame, pages: DataFrame) -> DataFrame:
    """Views per tracked page counting identical line texts once; ``copies`` counts all."""
    kept = on_pages(valid_lines(parsed_with_line), pages)
    return kept.groupBy("request").agg(F.count_distinct("line").alias("views"),
                                       F.count(F.lit(1)).alias("copies"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts that occur at least twice, compared in full."""
    g = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"),
                                  F.count_distinct("file_name").alias("files"),
                                  F.min("line_id").alias("first_line_id"))
    return g.where(F.col("copies") >= 2)


def with_day(df: DataFrame) -> DataFrame:
    """Adds ``day``: the calendar date of ``ts`` as logged."""
    return df.withColumn("day", log_day())


def unique_ips_by_page_daily(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Views and distinct addresses per tracked page and logged day (timed lines only)."""
    kept = with_day(on_pages(timed(log), pages))
    return kept.groupBy("request", "day").agg(F.count(F.lit(1)).alias("views"),
                                              F.count_distinct("remote_addr").alias("unique_ips"))


def agent_views_by_page(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Views of each tracked page per user-agent key."""
    kept = on_pages(valid_lines(log), pages)
    return kept.groupBy("request", "http_user_agent").agg(F.count(F.lit(1)).alias("views"))


def ip_page_hits(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Hits of each client address on each tracked page."""
    kept = on_pages(valid_lines(log), pages)
    return kept.groupBy("remote_addr", "request").agg(F.count(F.lit(1)).alias("hits"))


def referrer_page_flows(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Views of each tracked page per referrer domain."""
    kept = on_pages(valid_lines(log), pages)
    return kept.groupBy("referer_domain", "request").agg(F.count(F.lit(1)).alias("views"))


def page_views_by_hour(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Views of each tracked page per logged hour (timed lines only)."""
    kept = on_pages(timed(log), pages)
    return kept.groupBy("request", "hour_key").agg(F.count(F.lit(1)).alias("views"))


def bytes_by_page(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Per tracked page: views, bytes sent (0 when none is known) and lines without a byte count."""
    kept = on_pages(valid_lines(log), pages)
    b = F.col("body_bytes_sent")
    return kept.groupBy("request").agg(
        F.count(F.lit(1)).alias("views"),
        F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("bytes_sent"),
        F.count(F.when(b.isNull(), F.lit(1))).alias("lines_without_bytes"))


def status_by_hour(log: DataFrame) -> DataFrame:
    """Requests per logged hour and status class (``2xx``...), errors included."""
    rows = well_formed(log).where(F.col("ts").isNotNull())
    cls = F.concat(F.floor(F.col("status") / 100).cast("string"), F.lit("xx"))
    return rows.groupBy("hour_key", cls.alias("status_class")).agg(F.count(F.lit(1)).alias("requests"))


def error_rate_by_page(log: DataFrame, error_from: int = W.DEFAULT_ERROR_FROM) -> DataFrame:
    """Share of well-formed requests to each exact path that ended in an HTTP error."""
    g = well_formed(log).groupBy("request").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= error_from, F.lit(1))).alias("errors"))
    return g.withColumn("error_rate", F.col("errors") / F.col("requests"))


def daily_unique_ips(log: DataFrame, estimated: bool = False) -> DataFrame:
    """Per logged day, views and distinct addresses (an estimate if ``estimated``)."""
    rows = with_day(timed(log))
    if not estimated:
        distinct = F.count_distinct("remote_addr").alias("unique_ips")
    else:
        distinct = distinct_estimate("remote_addr").alias("unique_ips_estimate")
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("views"), distinct)


def approx_unique_ips_by_page(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Tracked pages with exact views and a HyperLogLog++ estimate of distinct addresses."""
    kept = on_pages(valid_lines(log), pages)
    return kept.groupBy("request").agg(
        F.count(F.lit(1)).alias("views"),
        distinct_estimate("remote_addr").alias("unique_ips_estimate"))


def top_per_day(log: DataFrame, key: str, count_name: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most valid timed lines per logged day (ties: smallest key)."""
    counts = with_day(timed(log)).groupBy("day", key).agg(F.count(F.lit(1)).alias(count_name))
    ranked = top_k(counts, ["day"], [F.col(count_name).desc(), F.col(key).asc()], k)
    return ranked.select("day", "rank", key, count_name)


def daily_traffic_share_top_ip(log: DataFrame) -> DataFrame:
    """Per day, the busiest address, its lines, all lines and its share."""
    per_ip = with_day(timed(log)).groupBy("day", "remote_addr").agg(F.count(F.lit(1)).alias("top_hits"))
    best = arg_max(["day"], per_ip, "top_hits", "remote_addr", [F.sum("top_hits").alias("views")])
    return best.select("day", F.col("remote_addr").alias("top_addr"), "top_hits",
                       F.col("views").cast("bigint").alias("views"),
                       (F.col("top_hits") / F.col("views")).alias("share"))


def peak_hour_daily(hourly: DataFrame) -> DataFrame:
    """Per day, the hour with most views (ties: earliest) and the day's total."""
    h = hourly.withColumn("day", F.try_to_date(F.substring("hour_key", 1, 8), "yyyyMMdd"))
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("hour_key").alias("h")))
    g = h.groupBy("day").agg(best.alias("_b"), F.sum("views").cast("bigint").alias("day_views"))
    return g.select("day", F.col("_b.h").alias("hour_key"), (-F.col("_b.neg")).alias("views"), "day_views")


def new_ips_daily(log: DataFrame) -> DataFrame:
    """Per day, addresses seen for the first time and addresses returning."""
    days = with_day(timed(log)).select("remote_addr", "day").distinct()
    first = F.min("day").over(Window.partitionBy("remote_addr"))
    d = days.withColumn("first_day", first)
    return d.groupBy("day").agg(
        F.count(F.when(F.col("day") == F.col("first_day"), F.lit(1))).alias("new_ips"),
        F.count(F.when(F.col("day") > F.col("first_day"), F.lit(1))).alias("returning_ips"))


def visitor_retention(log: DataFrame) -> DataFrame:
    """Of the addresses first seen on each day, how many were seen again so many days later.

    An address is reduced to its set of days before anything else, which costs
    one shuffle and holds a busy crawler in one short row.
    """
    days = with_day(timed(log)).groupBy("remote_addr").agg(F.collect_set("day").alias("days"))
    seen = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors"))
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))  # day 0 has them all
    return counts.withColumn("first_visitors", everyone).withColumn("share", F.col("visitors") / F.col("first_visitors"))


def log_lateness(parsed_with_file: DataFrame) -> DataFrame:
    """Lines per whole hours between a line's own hour and its file's rotation hour."""
    fh = W.file_hour_epoch(F.col("file_name"))
    own = times.hour_floor(F.unix_seconds(F.col("ts")))
    rows = timed(parsed_with_file).select(((fh - own) / 3600).cast("bigint").alias("lateness_h"))
    return rows.where(F.col("lateness_h").isNotNull()).groupBy("lateness_h").agg(
        F.count(F.lit(1)).alias("lines"))


def views_by_section(page_views: DataFrame, pages: DataFrame) -> DataFrame:
    """Views per site section from the per-page counts (both sides are small)."""
    joined = page_views.join(pages, page_views["request"] == pages["page"])
    return joined.groupBy("section").agg(F.count_distinct("request").alias("pages"),
                                         F.sum("views").cast("bigint").alias("views"))


def heavy_hitter_pages(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Request paths with at least ``share`` of all valid views.

    Counts are exact: the map-side partial aggregate bounds the shuffle by
    the number of distinct paths per task, and the total is summed from the
    same shuffled counts, so the log is read once.
    """
    counts = valid_lines(log).groupBy("request").agg(F.count(F.lit(1)).alias("views"))
    total = counts.select(F.sum("views")).scalar()
    return counts.where(F.col("views") >= total * F.lit(share)).select(
        "request", F.col("views").cast("double").alias("views_estimate"))


def daily_visitor_summaries(log: DataFrame) -> DataFrame:
    """``day, views, visitors``: exact views of every logged day, and its visitors as a sketch of limited size."""
    return with_day(timed(log)).groupBy("day").agg(
        F.count(F.lit(1)).alias("views"), F.hll_sketch_agg("remote_addr", SKETCH_BITS).alias("visitors"))


def visitors_by_range(summaries: DataFrame) -> DataFrame:
    """Views and estimated distinct visitors of every range of logged days, from the daily summaries alone.

    For each first day the sketches are merged day by day, so a visitor who
    comes on several days of a range counts once in it.
    """
    first = summaries.select(F.col("day").alias("from_day"))
    ranges = first.join(summaries, F.col("from_day") <= F.col("day"))
    upto = Window.partitionBy("from_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("from_day", F.col("day").alias("to_day"), F.sum("views").over(upto).alias("views"),
                         F.hll_union_agg("visitors").over(upto).alias("merged")).select(
        "from_day", "to_day", "views", F.hll_sketch_estimate("merged").cast("double").alias("visitors_estimate"))
