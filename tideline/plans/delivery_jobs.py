"""Jobs over the file names of both kinds of raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import deliveries as D
from tideline.session import use_utc
from tideline.sources import read_table


def missing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of hours for which a log server or feed gateway delivered no file."""
    use_utc(spark)
    logs = D.log_file_hours(read_table(spark, tables_dir, "weblog_lines"))
    feeds = D.feed_file_hours(read_table(spark, tables_dir, "feed_lines"))
    return D.missing_hours(logs.unionByName(feeds))
