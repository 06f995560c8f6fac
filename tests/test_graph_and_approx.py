"""Label propagation against a plain search; estimates against exact answers."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tideline.operators.graph import connected_components
from tideline.operators.weblog import timed
from tideline.plans import mobility_jobs, weblog_jobs


def _components_by_search(nodes, edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    seen, out = set(), {}
    for n in sorted(set(nodes) | set(adj)):
        if n in seen:
            continue
        comp, stack = set(), [n]
        while stack:
            x = stack.pop()
            if x not in comp:
                comp.add(x)
                stack.extend(adj[x] - comp)
        seen |= comp
        for x in comp:
            out[x] = (min(comp), len(comp))
    return out


def test_components_match_search(spark):
    edges = [("f", "e"), ("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("q", "q"), ("m", "z")]
    nodes = ["a", "b", "c", "d", "e", "f", "x", "y", "q", "lone", "m"]
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: (r.component, r.component_size) for r in connected_components(n, e).collect()}
    assert got == _components_by_search(nodes, [x for x in edges if x[0] != x[1]])


def test_cell_components_match_search(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    moves = mobility_jobs.cell_transitions(spark, d).where("within_hour > 0").collect()
    nodes = [r.loc for r in mobility_jobs.sightings(spark, d).where("reject_reason IS NULL")
             .select("loc").distinct().collect()]
    want = _components_by_search(nodes, [(r.from_loc, r.to_loc) for r in moves])
    got = {r.loc: (r.component, r.component_size) for r in mobility_jobs.cell_movement_components(spark, d).collect()}
    assert got == want


def test_distinct_estimates_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    exact = {r.request: r.unique_ips for r in weblog_jobs.unique_ips_by_page(spark, d).collect()}
    for r in weblog_jobs.approx_unique_ips_by_page(spark, d).collect():
        assert abs(r.unique_ips_estimate - exact[r.request]) <= 0.05 * exact[r.request]
    exact = {r.day: r.unique_ips for r in weblog_jobs.daily_unique_ips(spark, d).collect()}
    for r in weblog_jobs.approx_daily_unique_ips(spark, d).collect():
        assert abs(r.unique_ips_estimate - exact[r.day]) <= 0.05 * exact[r.day]
    exact = {(r.loc, r.day): (r.subscribers, r.sightings)
             for r in mobility_jobs.cell_daily_subscribers(spark, d).collect()}
    approx = mobility_jobs.approx_cell_daily_subscribers(spark, d).collect()
    assert len(approx) == len(exact)
    for r in approx:
        subs, n = exact[(r.loc, r.day)]
        assert r.sightings == n and abs(r.subscribers_estimate - subs) <= 0.05 * subs


def test_quantiles_within_rank_rule(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    stays = defaultdict(list)
    for r in mobility_jobs.dwell_time(spark, d).select("loc", "dwell_seconds").collect():
        stays[r.loc].append(r.dwell_seconds)
    for r in mobility_jobs.approx_dwell_quantiles(spark, d).collect():
        s = sorted(stays[r.loc])
        assert r.stays == len(s)
        tol = max(1, math.floor(0.01 * len(s)))
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            target = math.ceil(q * len(s))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_rule(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    log = weblog_jobs.access_log_parse(spark, d).where("valid")
    n = log.count()
    exact = {r.request: r.c for r in log.groupBy("request").agg(F.count("*").alias("c")).collect()}
    got = {r.request: r.views_estimate for r in weblog_jobs.approx_top_pages(spark, d).collect()}
    for req, c in exact.items():
        if c >= 0.01 * n:
            assert req in got
        if c < 0.005 * n:
            assert req not in got
    for req, est in got.items():
        assert abs(est - exact[req]) <= 0.02 * exact[req]


def test_visitors_of_every_range_of_days(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    by_day = {}
    for r in timed(weblog_jobs.access_log_parse(spark, path)).select("ts", "remote_addr").collect():
        by_day.setdefault(r.ts.date(), []).append(r.remote_addr)
    found = {(r.from_day, r.to_day): r for r in weblog_jobs.visitors_by_date_range(spark, path).collect()}
    days = sorted(by_day)
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (first, last), r in found.items():
        visitors = [v for day in days if first <= day <= last for v in by_day[day]]
        assert r.views == len(visitors) and abs(r.visitors_estimate / len(set(visitors)) - 1) < 0.05
