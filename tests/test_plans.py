"""Plan shape: no Python in the hot path, one tokenization, few exchanges, pushdown."""

import re

import pytest

from tideline.operators import mobility as M
from tideline.plans import mobility_jobs, weblog_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


BATCH_JOBS = [(weblog_jobs, n) for n in ("access_log_parse", "views_by_page", "traffic_report", "visitor_sessions",
                                         "time_on_page", "top_pages_daily", "status_by_hour")] + \
             [(mobility_jobs, n) for n in ("sightings", "dwell_time", "colocated_subscribers",
                                           "cell_hourly_occupancy", "subscriber_cell_visits")]


@pytest.mark.parametrize("mod,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_evaluation(spark, data_dir, mod, name):
    plan = _plan(getattr(mod, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_line_is_tokenized_once(spark, data_dir):
    df = weblog_jobs.views_by_page(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_page_metric_has_one_shuffle(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(weblog_jobs.views_by_page(spark, f"{data_dir}/sf0.001"))
        assert _exchanges(plan) == 1 and "BroadcastExchange" in plan
        plan = _plan(mobility_jobs.dwell_time(spark, f"{data_dir}/sf0.001"))
        assert _exchanges(plan) == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(weblog_jobs.views_by_page(spark, f"{data_dir}/sf0.001"))
    scan = [ln for ln in plan.split("\n") if "FileScan parquet" in ln and "weblog_lines" in ln][0]
    assert "ReadSchema: struct<line:string>" in scan


def test_top_k_limits_before_shuffle(spark, data_dir):
    plan = _plan(weblog_jobs.top_pages_daily(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_colocated_pairs_are_never_shuffled(spark, data_dir):
    """Pairs grow with the square of the subscribers, so only their intervals may go over the network."""
    plan = _plan(mobility_jobs.colocated_subscribers(spark, f"{data_dir}/sf0.001"))
    assert _exchanges(plan) == 1 and "REPARTITION_BY_NUM" in plan and "Join" not in plan


def test_colocated_pairs_do_not_depend_on_the_blocks(spark, data_dir):
    active = mobility_jobs.active_intervals(spark, f"{data_dir}/sf0.001")
    whole, split = (sorted(M.colocated_subscribers(active, block_subscribers=n).collect()) for n in (4000, 2))
    assert whole and split == whole
