"""The command-line runner writes each kind of output and refuses existing folders."""

import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from tideline.plans import cli, mobility_jobs, weblog_jobs


def _lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "**", "part-*"), recursive=True)):
        with open(f, encoding="utf-8", newline="\n") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_count_report_in_key_order(spark, data_dir, tmp_path):
    tables, out = f"{data_dir}/sf0.001", str(tmp_path / "pages")
    cli.main(["views_by_page", tables, out, "--single-file"], spark=spark)
    got = _lines(out)
    keys = [ln.split("\t")[0] for ln in got]
    assert keys == sorted(keys)
    want = {f"{r.request}\t{r.views}" for r in weblog_jobs.views_by_page(spark, tables).collect()}
    assert set(got) == want and len(got) == len(want)
    with pytest.raises(AnalysisException):
        cli.main(["views_by_page", tables, out], spark=spark)


def test_dwell_report_and_parquet_output(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    cli.main(["dwell_time", tables, str(tmp_path / "dwell")], spark=spark)
    want = {r.line for r in mobility_jobs.dwell_report_lines(spark, tables).collect()}
    assert set(_lines(str(tmp_path / "dwell"))) == want
    cli.main(["cell_daily_dwell", tables, str(tmp_path / "cells")], spark=spark)
    assert spark.read.parquet(str(tmp_path / "cells")).count() == mobility_jobs.cell_daily_dwell(spark, tables).count()


def test_every_job_is_listed():
    names = cli.job_names()
    assert "dwell_time" in names and "traffic_report" in names and "views_by_page" in names


def test_dwell_job_on_raw_feed_files(spark, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    # Made-up feed files: the first is a position feed by its name, the second a network feed.
    (feeds / "POS_20130912").write_text("1\t9\t0\tA\t2013-09-12 09:00:00\n1\t9\t0\tB\t2013-09-12 09:30:00\n")
    (feeds / "NET_20130912").write_text("1\t9\tA\t2013-09-12 09:10:00\tu\n")
    out = str(tmp_path / "dwell")
    cli.main(["dwell_time", str(feeds), out, "--text", "--single-file"], spark=spark)
    assert _lines(out) == ["\t1|A|09-12|30.0"]


def test_page_report_on_raw_log_files(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # Made-up access log lines.
    (logs / "access.log").write_text(
        '192.0.2.1 - - [12/May/2024:07:11:30 +0000] "GET /a HTTP/1.1" 200 5 "-" "x y"\n'
        '192.0.2.2 - - [12/May/2024:07:20:57 +0000] "GET /a HTTP/1.1" 200 5 "-" "x y"\n'
        '192.0.2.2 - - [12/May/2024:07:21:57 +0000] "GET /b HTTP/1.1" 404 5 "-" "x y"\n')
    pages = tmp_path / "pages.txt"
    pages.write_text("/a\n/b\n")
    out = str(tmp_path / "ips")
    cli.main(["hits_by_ip", str(logs), out, "--text", "--pages", str(pages), "--single-file"], spark=spark)
    assert _lines(out) == ["192.0.2.1\t1", "192.0.2.2\t1"]


def test_parse_jobs_on_raw_text_keep_carriage_returns(spark, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    # Made-up position feed; the second line ends in a carriage return.
    (feeds / "POS_1").write_bytes(b"1\t9\t0\tA\t2013-09-12 09:00:00\n2\t9\t0\tA\t2013-09-12 09:00:00\r\n")
    out = str(tmp_path / "parsed")
    cli.main(["sightings", str(feeds), out, "--text"], spark=spark)
    assert {(r.imsi, r.reject_reason) for r in spark.read.parquet(out).collect()} == {("1", None), ("2", "bad_time")}


def test_report_line_jobs_write_ordered_text(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    cli.main(["dwell_report_lines", tables, str(tmp_path / "dwell")], spark=spark)
    assert len(_lines(str(tmp_path / "dwell"))) == mobility_jobs.dwell_time(spark, tables).count()
    cli.main(["count_report_lines", tables, str(tmp_path / "counts")], spark=spark)
    for metric in ("agent", "hour", "ip", "page"):
        keys = [ln.rsplit("\t", 1)[0] for ln in _lines(str(tmp_path / "counts" / f"metric={metric}"))]
        assert keys and keys == sorted(keys)
