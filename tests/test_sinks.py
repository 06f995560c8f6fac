"""Text reports: exact bytes, key order, refusal of existing folders, one-pass folders."""

import glob
import os

import pytest
from line_frames import feed_df, lines_df
from pyspark.sql.utils import AnalysisException

from tideline.operators import mobility as M
from tideline.operators import traffic as T
from tideline.operators.sightings import sightings
from tideline.operators.weblog import parse_access_log
from tideline.sinks import write_count_report, write_dwell_report, write_traffic_reports
from tideline.sources import read_text_lines


def _read(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_count_report_bytes_and_order(spark, tmp_path):
    df = spark.createDataFrame([('"Mozilla/5.0 (Windows', 2), ('"-"', 3), ("b,c é", 1)], "k string, n bigint")
    out = str(tmp_path / "agents")
    write_count_report(df, "k", "n", out, ordered=True, single_file=True)
    assert _read(out) == ['"-"\t3', '"Mozilla/5.0 (Windows\t2', "b,c é\t1"]
    with pytest.raises(AnalysisException):
        write_count_report(df, "k", "n", out)


def test_dwell_report_round_trip(spark, tmp_path):
    rows = [("POS_x", "1\t9\t0\tA\t2013-09-12 23:30:00"), ("POS_x", "2\t9\t0\tB\t2013-09-12 09:00:00"),
            ("POS_x", "2\t9\t0\tC\t2013-09-12 09:10:00")]
    dwell = M.dwell_time(sightings(feed_df(spark, rows)))
    out = str(tmp_path / "dwell")
    write_dwell_report(dwell, out, ordered=True, single_file=True)
    assert _read(out) == ["\t1|A|09-12|29.983334", "\t2|B|09-12|10.0"]


def test_traffic_reports_one_folder_per_metric(spark, tmp_path):
    lines = lines_df(spark, ['1.1.1.1 - - [12/May/2024:07:11:30 +0000] "GET /p HTTP/1.1" 200 5 "-" "a b"'])
    pages = spark.createDataFrame([("/p", "s")], "page string, section string")
    out = str(tmp_path / "reports")
    write_traffic_reports(T.traffic_report(parse_access_log(lines), pages), out)
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "metric=*")))
    assert names == ["metric=agent", "metric=hour", "metric=ip", "metric=page", "metric=page_unique_ips",
                     "metric=referrer"]
    assert _read(os.path.join(out, "metric=page")) == ["/p\t1"]


def test_text_scan_routes_by_file_name(spark, tmp_path):
    folder = tmp_path / "POSdir"
    folder.mkdir()
    (folder / "POS_a").write_text("1\t9\t0\tA\t2013-09-12 09:00:00\n")
    (folder / "pos_b").write_text("1\t9\tB\t2013-09-12 09:10:00\tu\n")
    (folder / "_skip").write_text("1\t9\t0\tZ\t2013-09-12 09:20:00\n")
    raw = read_text_lines(spark, str(folder))
    staged = raw.selectExpr("monotonically_increasing_id() AS line_id", "file_name", "line")
    got = {(r.loc, r.source) for r in sightings(staged).collect()}
    assert got == {("A", "position"), ("B", "network")}


def test_text_reader_keeps_carriage_returns_on_request(spark, tmp_path):
    f = tmp_path / "logs" / "access.log-2024051207"
    f.parent.mkdir()
    f.write_bytes(b"first line\r\nsecond\n\nlast")
    default = [r.line for r in read_text_lines(spark, str(f.parent)).collect()]
    exact = [r.line for r in read_text_lines(spark, str(f.parent), line_sep="\n").collect()]
    assert default == ["first line", "second", "", "last"]
    assert exact == ["first line\r", "second", "", "last"]
    assert {r.file_name for r in read_text_lines(spark, str(f.parent)).collect()} == {"access.log-2024051207"}
