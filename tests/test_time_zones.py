"""Operators give the same rows in any session time zone."""

import pytest
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators import sessions as S
from tideline.operators import traffic as T
from tideline.operators.sightings import sightings
from tideline.operators.weblog import parse_access_log
from tideline.sources import read_table


def _collect_all(spark, d):
    log = parse_access_log(read_table(spark, d, "weblog_lines"), keep=("line_id", "file_name"))
    s = sightings(read_table(spark, d, "feed_lines"))
    dedup = M.dedup_seconds(s)
    frames = {
        "hour": T.views_by_hour(log),
        "daily": T.daily_unique_ips(log),
        "lateness": T.log_lateness(log),
        "summary": S.session_summary_daily(S.visitor_sessions(log)),
        "dwell": M.dwell_time(s),
        "occupancy": M.cell_hourly_occupancy(M.active_intervals(dedup)),
        "report": M.dwell_report_lines(M.dwell_time(s)),
    }
    # Times are compared as epoch seconds, which do not depend on the zone they are shown in.
    out = {}
    for k, df in frames.items():
        cols = [F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        out[k] = sorted(df.select(*cols).collect())
    return out


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_same_rows_in_any_zone(spark, data_dir, zone):
    d = f"{data_dir}/sf0.001"
    base = _collect_all(spark, d)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        other = _collect_all(spark, d)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for k in base:
        assert base[k] == other[k], k
