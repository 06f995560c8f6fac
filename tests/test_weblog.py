"""Access-log parsing, filters and the six count metrics on hand-made lines."""

import datetime as dt

from line_frames import lines_df
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.functions import weblog as W
from tideline.operators import traffic as T
from tideline.operators.weblog import parse_access_log, rejects

# Made-up lines, several deliberately malformed: an error status, a bare "-" request,
# an unreadable time, a space inside the path and an empty line.
EDGE_LINES = [
    '192.0.2.1 - - [12/May/2024:07:11:30 +0000] "GET /page/0 HTTP/1.1" 200 512 "http://www.example.com/a" '
    '"Mozilla/5.0 (Windows NT 6.1) Chrome/29.0"',
    '192.0.2.1 - sam [12/May/2024:07:59:59 +0800] "POST /page/0 HTTP/1.1" 399 - "-" "curl/7.29.0"  ',
    '192.0.2.2 - - [12/May/2024:08:00:00 +0000] "GET /page/0 HTTP/1.1" 304 0 "-" '
    '"Mozilla/5.0 (Windows NT 10.0) Firefox/99.0"',
    '192.0.2.2 - - [12/May/2024:08:01:00 +0000] "GET /page/0?x=1 HTTP/1.1" 200 9 "/local/path" "-"',
    '192.0.2.3 - - [12/May/2024:08:02:00 +0000] "GET /page/1 HTTP/1.1" 400 0 "-" "-"',
    '192.0.2.3 - - [12/May/2024:08:03:00 +0000] "-" 400 0 "-" "-"',
    '192.0.2.4 - - [garbage +0000] "GET /page/1 HTTP/1.1" 200 1 "-" "-"',
    '192.0.2.5 - - [12/May/2024:08:04:00 +0000] "GET /a b HTTP/1.1" 200 1 "-" "-"',
    "",
]
PAGES = ["/page/0", "/page/1"]


def _log(spark):
    return parse_access_log(lines_df(spark, EDGE_LINES))


def _pages(spark):
    return spark.createDataFrame([(p, "s") for p in PAGES], "page string, section string")


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_outcomes_per_line(spark):
    rows = {r.line_id: r for r in _log(spark).collect()}
    assert [rows[i].reject_reason for i in range(1, 10)] == [
        None, None, None, None, "http_error", "short_line", None, "bad_status", "short_line"]
    assert rows[2].remote_user == "-" and rows[2].body_bytes_sent is None and rows[2].hour_key == "2024051207"
    assert rows[7].valid and rows[7].ts is None and rows[7].hour_key is None
    assert rows[6].remote_addr is None and rows[6].request is None and not rows[6].valid
    assert rows[1].http_user_agent == '"Mozilla/5.0 (Windows'
    assert rows[2].http_user_agent == '"curl/7.29.0"'


def test_fields_of_one_line(spark):
    # Made up for this test.
    line = ('203.0.113.9 - kim [02/Jun/2024:21:05:08 +0200] "PUT /carts/77/items HTTP/2.0" 201 364 '
            '"https://shop.example.org:8443/carts" "TestClient/3.1 build 12"')
    r = parse_access_log(lines_df(spark, [line])).first()
    assert (r.time_local, r.hour_key, r.request) == ("02/Jun/2024:21:05:08", "2024060221", "/carts/77/items")
    assert (r.status, r.body_bytes_sent, r.http_referer) == (201, 364, '"https://shop.example.org:8443/carts"')
    assert (r.referer_domain, r.http_user_agent, r.valid) == ("shop.example.org:8443", '"TestClient/3.1 build', True)


def test_metrics_on_edge_lines(spark):
    log, pages = _log(spark), _pages(spark)
    assert _as_dict(T.views_by_page(log, pages), "request", "views") == {"/page/0": 3, "/page/1": 1}
    assert _as_dict(T.hits_by_ip(log, pages), "remote_addr", "hits") == {
        "192.0.2.1": 2, "192.0.2.2": 1, "192.0.2.4": 1}
    assert _as_dict(T.views_by_agent(log), "http_user_agent", "views") == {
        '"Mozilla/5.0 (Windows': 2, '"-"': 2, '"curl/7.29.0"': 1}
    assert _as_dict(T.views_by_hour(log), "hour_key", "views") == {"2024051207": 2, "2024051208": 2}
    assert _as_dict(T.views_by_referrer(log), "referer_domain", "views") == {
        '"-"': 3, "www.example.com": 1, "/local/path": 1}
    assert _as_dict(T.unique_ips_by_page(log, pages), "request", "unique_ips") == {"/page/0": 2, "/page/1": 1}


def test_traffic_report_equals_separate_metrics(spark):
    log, pages = _log(spark), _pages(spark)
    one_pass = {(r.metric, r.key): r.value for r in T.traffic_report(log, pages).collect()}
    separate = {}
    for metric, df, k, v in [("page", T.views_by_page(log, pages), "request", "views"),
                             ("ip", T.hits_by_ip(log, pages), "remote_addr", "hits"),
                             ("agent", T.views_by_agent(log), "http_user_agent", "views"),
                             ("hour", T.views_by_hour(log), "hour_key", "views"),
                             ("referrer", T.views_by_referrer(log), "referer_domain", "views"),
                             ("page_unique_ips", T.unique_ips_by_page(log, pages), "request", "unique_ips")]:
        separate.update({(metric, key): val for key, val in _as_dict(df, k, v).items()})
    assert one_pass == separate


def test_strict_times_are_null(spark):
    bad = ["31/Sep/2024:07:11:30", "8/Sep/2024:07:11:30", "12/May/2024:24:10:00", "12/May/2024:07:11:30x",
           "12/may/2024:06:49:57", "12/Mayo/2024:06:49:57", "", "12/May/2024:07:49:60"]
    df = spark.createDataFrame([(s,) for s in bad], "s string")
    assert [r.e for r in df.select(times.log_epoch(F.col("s")).alias("e")).collect()] == [None] * len(bad)
    feed_bad = ["2013-9-12 10:40:00", "0000-09-00 10:40:00", "2024-02-30 10:00:00", "2024-03-05T10:40:00",
                "2024-03-05 10:40", "2024-03-05 10:40:00\r", ""]
    df = spark.createDataFrame([(s,) for s in feed_bad], "s string")
    assert [r.e for r in df.select(times.feed_epoch(F.col("s")).alias("e")).collect()] == [None] * len(feed_bad)


def test_hour_key_ignores_session_zone(spark):
    line = '1.2.3.4 - - [10/Mar/2013:02:30:00 -0500] "GET / HTTP/1.1" 200 1 "-" "a b"'
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        r = parse_access_log(lines_df(spark, [line])).select("hour_key", F.unix_seconds("ts").alias("e")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.hour_key == "2013031002"
    assert r.e == int(dt.datetime(2013, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())


def test_referrer_domain_table(spark):
    cases = {'"-"': '"-"', '"a.cn"': '"a.cn"', '"http://www.example.com/a/b"': "www.example.com",
             '"https://Example.org"': "Example.org", '"http://m.example.net:8080/x"': "m.example.net:8080",
             '"http://example.com?q=1"': "example.com?q=1", '"/local/path"': "/local/path",
             '"ftp://example.com/x"': "ftp:", '"HTTP://example.com/x"': "HTTP:"}
    df = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.d for r in df.select("r", W.referrer_domain(F.col("r")).alias("d")).collect()}
    assert got == cases


def test_carriage_return_and_inner_blank(spark):
    lines = ['1.1.1.1 - - [12/May/2024:07:11:30 +0000] "GET /x HTTP/1.1" 200 5 "-" "-"\r',
             '1.1.1.1 - - [12/May/2024:07:11:30 +0000] "GET  /x HTTP/1.1" 200 5 "-" "-"']
    rows = sorted(parse_access_log(lines_df(spark, lines)).collect(), key=lambda r: r.line_id)
    assert rows[0].http_user_agent == '"-"\r' and rows[0].valid
    assert rows[1].request == "" and rows[1].status is None and rows[1].reject_reason == "bad_status"


def test_rejects_plus_valid_cover_every_line(spark):
    df = lines_df(spark, EDGE_LINES + EDGE_LINES)
    q = rejects(df)
    assert q.count() + parse_access_log(df).where("valid").count() == df.count()
    assert {r.line for r in q.collect()} <= set(EDGE_LINES)


def test_file_quality_sums(spark):
    q = T.file_quality(parse_access_log(lines_df(spark, EDGE_LINES), keep=("line_id", "file_name"))).first()
    assert q.lines == 9 and q.short_lines == 2 and q.bad_status_lines == 1 and q.http_error_lines == 1
    assert q.valid_lines == 5 and q.no_time_lines == 1
