"""Jobs over the kept views-per-hour reports of many sites: ``hour_reports``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import sites
from tideline.session import use_utc
from tideline.sources import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "hour_reports")


def site_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views of every site in each hour of the week after its last report."""
    return sites.site_forecast(_reports(spark, tables_dir))


def traffic_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a site's traffic moved to a lastingly higher or lower level."""
    return sites.traffic_shifts(_reports(spark, tables_dir))
