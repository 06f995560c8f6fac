"""Laws between metrics on whole tables, and dwell time against a brute-force version."""

import datetime as dt
from collections import defaultdict

from line_frames import feed_df
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators.sightings import sightings
from tideline.plans import mobility_jobs as MJ
from tideline.plans import weblog_jobs as WJ


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_log_metric_laws(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    log = WJ.access_log_parse(spark, d)
    valid = log.where("valid").count()
    assert _total(WJ.views_by_page(spark, d), "views") == _total(WJ.hits_by_ip(spark, d), "hits")
    assert _total(WJ.views_by_agent(spark, d), "views") == valid == _total(WJ.views_by_referrer(spark, d), "views")
    views = {r.request: r.views for r in WJ.views_by_page(spark, d).collect()}
    for r in WJ.unique_ips_by_page(spark, d).collect():
        assert 1 <= r.unique_ips <= views[r.request]
    assert WJ.log_rejects(spark, d).count() + valid == log.count()
    q = WJ.log_file_quality(spark, d)
    assert q.where("short_lines + bad_status_lines + http_error_lines + valid_lines != lines").count() == 0
    assert _total(WJ.views_by_section(spark, d), "views") == sum(views.values())


def test_dwell_metric_laws(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    dwell = MJ.dwell_time(spark, d)
    total = _total(dwell, "dwell_seconds")
    assert _total(MJ.cell_daily_dwell(spark, d), "dwell_seconds") == total
    occ = MJ.cell_hourly_occupancy(spark, d).groupBy("loc", F.to_date("hour_start").alias("day")) \
        .agg(F.sum("seconds").alias("s"))
    cells = MJ.cell_daily_dwell(spark, d).select("loc", "day", F.col("dwell_seconds").alias("s"))
    assert sorted(occ.collect()) == sorted(cells.collect())
    assert MJ.subscriber_daily_summary(spark, d).where("active_seconds > 86399").count() == 0
    assert MJ.dwell_quarantine(spark, d).count() + MJ.sightings(spark, d).where("reject_reason IS NULL").count() \
        == MJ.feed_routing(spark, d).count()
    assert _total(MJ.top_cell_per_subscriber(spark, d), "total_seconds") == total


def _brute_dwell(rows, max_gap=3600):
    """Plain-Python dwell: rows are (imsi, loc, datetime)."""
    best = {}
    for imsi, loc, t in rows:
        k = (imsi, t)
        best[k] = max(best.get(k, loc), loc)
    days = defaultdict(list)
    for (imsi, t), loc in best.items():
        days[(imsi, t.date())].append((t, loc))
    out = defaultdict(int)
    for (imsi, day), seq in days.items():
        seq.sort()
        eod = dt.datetime.combine(day, dt.time(23, 59, 59))
        for i, (t, loc) in enumerate(seq):
            end = seq[i + 1][0] if i + 1 < len(seq) else eod
            gap = int((end - t).total_seconds())
            if 0 < gap <= max_gap:
                out[(imsi, loc, day)] += gap
    return dict(out)


sighting = st.tuples(st.sampled_from(["001", "002", "000"]), st.sampled_from(["A", "B", "C", "A#1"]),
                     st.integers(min_value=0, max_value=2 * 86400 - 1).map(
                         lambda s: dt.datetime(2024, 3, 4) + dt.timedelta(seconds=s // 60 * 60 + (s % 3) * 59)),
                     st.booleans())


@settings(max_examples=12, deadline=None)
@given(st.lists(sighting, min_size=1, max_size=40))
def test_dwell_equals_brute_force(spark, rows):
    lines = []
    for imsi, loc, t, pos in rows:
        ts = t.strftime("%Y-%m-%d %H:%M:%S")
        lines.append(("POS_f", f"{imsi}\t9\t0\t{loc}\t{ts}") if pos else ("NET_f", f"{imsi}\t9\t{loc}\t{ts}\tu"))
    got = {(r.imsi, r.loc, r.day): r.dwell_seconds for r in M.dwell_time(sightings(feed_df(spark, lines))).collect()}
    assert got == _brute_dwell([(i, loc, t) for i, loc, t, _ in rows])
