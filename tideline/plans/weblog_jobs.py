"""Access-log jobs over ``weblog_lines`` (and ``tracked_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import sessions as S
from tideline.operators import traffic as T
from tideline.operators import weblog as W
from tideline.operators.graph import node_importance
from tideline.session import scratch_path, use_utc
from tideline.sources import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "weblog_lines")


def _log(spark: SparkSession, tables_dir: str, keep=("line_id",)) -> DataFrame:
    return W.parse_access_log(_lines(spark, tables_dir), keep=keep)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracked_pages")


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line as a typed row with its validity and reject reason."""
    return _log(spark, tables_dir)


def views_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per tracked page: valid lines whose request equals a tracked page exactly."""
    return T.views_by_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def hits_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per client address over the tracked pages (lines, not distinct addresses)."""
    return T.hits_by_ip(_log(spark, tables_dir), _pages(spark, tables_dir))


def views_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per raw user-agent key (first one or two words, opening quote kept), any page."""
    return T.views_by_agent(_log(spark, tables_dir))


def views_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per logged calendar hour ``yyyyMMddHH``; lines without a readable time are left out."""
    return T.views_by_hour(_log(spark, tables_dir))


def views_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per referrer domain, any page."""
    return T.views_by_referrer(_log(spark, tables_dir))


def unique_ips_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses per tracked page."""
    return T.unique_ips_by_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def traffic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six log metrics from one scan, as ``metric, key, value``."""
    return T.traffic_report(_log(spark, tables_dir), _pages(spark, tables_dir))


def count_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines of the six count reports: key, a tab, the count."""
    return T.count_report_lines(traffic_report(spark, tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every line that fails validation, unchanged, with its reason."""
    return W.rejects(_lines(spark, tables_dir))


def log_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines read, rejects by reason, valid lines and valid lines without time."""
    return T.file_quality(_log(spark, tables_dir, keep=("line_id", "file_name")))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits: each client's valid timed lines split by more than 30 minutes of silence."""
    return S.visitor_sessions(_log(spark, tables_dir))


def session_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of visit start: visits, visitors, mean visit length and depth, one-hit visits."""
    return S.session_summary_daily(visitor_sessions(spark, tables_dir))


def time_on_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds spent on each tracked page until the client's next request (gaps over an hour dropped)."""
    return S.time_on_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def views_by_page_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per tracked page counting identical line texts once, for files shipped twice."""
    return T.views_by_page_dedup(_log(spark, tables_dir, keep=("line_id", "line")), _pages(spark, tables_dir))


def repeated_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur more than once, to detect files ingested twice."""
    use_utc(spark)
    return T.repeated_lines(read_table(spark, tables_dir, "weblog_lines"))


def unique_ips_by_page_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct client addresses per tracked page and logged day."""
    return T.unique_ips_by_page_daily(_log(spark, tables_dir), _pages(spark, tables_dir))


def agent_views_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each tracked page by user-agent key."""
    return T.agent_views_by_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def ip_page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of each client address on each tracked page."""
    return T.ip_page_hits(_log(spark, tables_dir), _pages(spark, tables_dir))


def daily_traffic_share_top_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day, the busiest client address and its share of valid views."""
    return T.daily_traffic_share_top_ip(_log(spark, tables_dir))


def page_views_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each tracked page in each logged hour."""
    return T.page_views_by_hour(_log(spark, tables_dir), _pages(spark, tables_dir))


def status_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per logged hour and status class (``2xx``, ``4xx``...), errors included."""
    return T.status_by_hour(_log(spark, tables_dir))


def error_rate_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of well-formed requests to each exact path that ended in an HTTP error."""
    return T.error_rate_by_page(_log(spark, tables_dir))


def bytes_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response bytes sent per tracked page, and lines without a byte count."""
    return T.bytes_by_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def daily_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day, valid timed views and distinct client addresses."""
    return T.daily_unique_ips(_log(spark, tables_dir))


def top_pages_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed request paths of each logged day."""
    return T.top_per_day(_log(spark, tables_dir), "request", "views")


def top_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten client addresses with most valid requests on each logged day."""
    return T.top_per_day(_log(spark, tables_dir), "remote_addr", "hits")


def referrer_page_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of each tracked page by referrer domain."""
    return T.referrer_page_flows(_log(spark, tables_dir), _pages(spark, tables_dir))


def peak_hour_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each logged day, the hour with the most valid views and the day's total."""
    return T.peak_hour_daily(views_by_hour(spark, tables_dir))


def new_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day, addresses seen for the first time and addresses returning."""
    return T.new_ips_daily(_log(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of first visit, the share of addresses that came back each number of days later."""
    return T.visitor_retention(_log(spark, tables_dir))


def log_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines by whole hours between their own hour and the rotation hour of their file."""
    return T.log_lateness(_log(spark, tables_dir, keep=("line_id", "file_name")))


def views_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per site section, from the per-page counts and each page's section."""
    return T.views_by_section(views_by_page(spark, tables_dir), _pages(spark, tables_dir))


def approx_unique_ips_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked pages with exact views and an estimate of distinct addresses (HyperLogLog++)."""
    return T.approx_unique_ips_by_page(_log(spark, tables_dir), _pages(spark, tables_dir))


def approx_daily_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged day, exact views and an estimate of distinct addresses."""
    return T.daily_unique_ips(_log(spark, tables_dir), estimated=True)


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request paths ranked by how much visitors' paths through the site lead to them."""
    return node_importance(S.page_steps(_log(spark, tables_dir))).withColumnRenamed("id", "request")


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page of both kept logs, the ten pages most often seen in the same visits."""
    lines = _lines(spark, tables_dir).unionByName(read_table(spark, tables_dir, "client_lines"))
    return S.related_pages(W.parse_access_log(lines))


def visitors_by_date_range(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Estimated distinct visitors of every range of logged days, from one stored summary per day.

    The summaries are written to ``summaries_dir``, which must not exist; by default to a new folder in the shared one.
    """
    path = summaries_dir or scratch_path(spark, "visitor-summaries")
    T.daily_visitor_summaries(_log(spark, tables_dir)).write.parquet(path)
    return T.visitors_by_range(spark.read.parquet(path))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request paths with at least 1 % of all valid views."""
    return T.heavy_hitter_pages(_log(spark, tables_dir), share=0.01)


def hourly_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day views per hour from the last week of hourly views."""
    from tideline.operators.models import hourly_forecast
    return hourly_forecast(views_by_hour(spark, tables_dir))


def traffic_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged hours whose views or error share stray from the same hour on other days."""
    from tideline.operators.models import anomaly_hours
    return anomaly_hours(_log(spark, tables_dir))


def crawler_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client addresses labelled automated or human from their behaviour."""
    from tideline.operators.models import crawler_scores
    return crawler_scores(_log(spark, tables_dir, keep=("line_id", "line")))
