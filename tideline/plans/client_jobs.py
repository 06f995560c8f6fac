"""Jobs over the log of a site some of whose clients have been reviewed: ``client_lines`` and ``known_clients``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import clients as C
from tideline.operators.weblog import parse_access_log
from tideline.session import scratch_path, use_utc
from tideline.sinks import write_traffic_reports
from tideline.sources import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_access_log(read_table(spark, tables_dir, "client_lines"), keep=("line_id", "line"))


def client_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client as a person or a program, learned from the reviewed ones, with the behaviour that tells."""
    behaviour = C.client_behaviour(_log(spark, tables_dir))
    return C.client_kinds(behaviour, C.learn_kinds(behaviour, read_table(spark, tables_dir, "known_clients")))


def people_report_job(spark: SparkSession, tables_dir: str, reports_dir: str | None = None) -> DataFrame:
    """All log reports for people alone, beside the values with programs; also written as text.

    ``reports_dir`` gets one key-ordered report folder per metric and must not
    exist; by default it is a new folder in the shared one.
    """
    reviewed = read_table(spark, tables_dir, "known_clients")
    programs = C.programs(client_kinds(spark, tables_dir), reviewed)
    report = C.people_report(_log(spark, tables_dir), read_table(spark, tables_dir, "tracked_pages"), programs).checkpoint()
    write_traffic_reports(report.where("value > 0"), reports_dir or scratch_path(spark, "people-reports"), ordered=True)
    return report
