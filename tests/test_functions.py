"""Column functions on odd values."""

import datetime as dt

from pyspark.sql import functions as F

from tideline.functions import feeds as FD
from tideline.functions import weblog as W


def _epoch(y, m, d, h):
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp())


def _apply(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.x for r in df.select(fn(F.col("v")).alias("x")).collect()]


def test_url_host(spark):
    values = ["http://a.b/c", "https://A.B:8080/x", "x", "", None, "ftp://h?q=1", "a://b://c", "http://",
              "http://h\r"]
    assert _apply(spark, values, FD.url_host) == ["a.b", "A.B", None, None, None, "h", "b", "", "h\r"]


def test_feed_file_hour(spark):
    values = ["POS_20240304_18_g000.txt", "NET_20240317_23_g002.txt", "POS_x.txt", "NOUNDERSCORE",
              "POS_20240304_24_g0.txt"]
    assert _apply(spark, values, FD.file_hour_epoch) == [_epoch(2024, 3, 4, 18), _epoch(2024, 3, 17, 23),
                                                         None, None, None]


def test_log_file_hour(spark):
    values = ["edge00-1/access.log-2024030413", "access.log", "a-2024030424", "x-20240304130", "edge-1/a-2024031700"]
    assert _apply(spark, values, W.file_hour_epoch) == [_epoch(2024, 3, 4, 13), None, None, None,
                                                        _epoch(2024, 3, 17, 0)]


def test_agent_key_and_feed_kind(spark):
    df = spark.createDataFrame([(["t"] * 11 + ['"-"'],), (["t"] * 11 + ['"A', 'B', 'C"'],), (["t"] * 11 + ['"A', ''],)],
                               "t array<string>")
    assert [r.k for r in df.select(W.agent_key(F.col("t")).alias("k")).collect()] == ['"-"', '"A B', '"A ']
    assert _apply(spark, ["POS_a", "pos_b", "POSITION", " POS", None], FD.feed_kind) == [
        "position", "network", "position", "network", "network"]
