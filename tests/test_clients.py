"""Telling programs from people: held-out accuracy, and the reports without programs."""

import pytest
from pyspark.sql import functions as F
from tideline.operators.traffic import traffic_report
from tideline.operators.weblog import parse_access_log
from tideline.plans import client_jobs
from tideline.sources import read_report, read_table


@pytest.fixture(scope="module")
def log(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.1", "client_lines")
    return parse_access_log(lines, keep=("line_id", "line"))


def test_people_report(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.01"
    rows = client_jobs.people_report_job(spark, path, str(tmp_path / "reports")).collect()
    log = parse_access_log(read_table(spark, path, "client_lines"))
    pages, known = read_table(spark, path, "tracked_pages"), read_table(spark, path, "known_clients")

    def report(kind=None):
        part = log if kind is None else log.join(known.where(F.col("kind") == kind), "remote_addr", "left_semi")
        return {(r.metric, r.key): r.value for r in traffic_report(part, pages).collect()}

    everyone, people, programs = report(), report("person"), report("program")
    assert {(r.metric, r.key): r.value_all for r in rows} == everyone
    for r in rows:
        key = (r.metric, r.key)
        assert people.get(key, 0) <= r.value <= r.value_all - programs.get(key, 0)

    lines = {}
    for r in read_report(spark, str(tmp_path / "reports")).collect():
        lines.setdefault(r.metric, {})[r.line_no] = r.line
    for metric, by_place in lines.items():
        want = sorted((r.key, r.value) for r in rows if r.metric == metric and r.value)
        assert [by_place[i + 1] for i in range(len(by_place))] == [f"{key}\t{value}" for key, value in want]
