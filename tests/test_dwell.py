"""Dwell time: two small sample feeds, edge cases and invariants."""

from line_frames import feed_df
from pyspark.sql import functions as F

from tideline.operators import mobility as M
from tideline.operators.sightings import sightings

# Made up for this test: a morning at home (H), a ride past R and work (W), then a long silence.
POSITION = ["501\t77\t2\tH\t2024-05-14 07:05:10", "501\t77\t2\tR\t2024-05-14 07:50:10",
            "501\t77\t3\tW\t2024-05-14 08:20:10"]
NETWORK = ["501\t77\tH\t2024-05-14 07:35:10\tnews.example.org", "501\t77\tW\t2024-05-14 08:02:10\t",
           "501\t77\tW\t2024-05-14 25:00:00\t"]


def _dwell(spark, rows):
    return {(r.loc, str(r.day)): r.dwell_seconds for r in M.dwell_time(sightings(feed_df(spark, rows))).collect()}


def _minutes(spark, rows):
    return {r.loc: r.dwell_minutes for r in M.dwell_time(sightings(feed_df(spark, rows))).collect()}


def test_feeds_merged_and_alone(spark):
    pos = [("POSITION", r) for r in POSITION]
    net = [("NETWORK", r) for r in NETWORK]
    # merged: H 07:05:10-07:50:10, R to 08:02:10, W to 08:20:10; the silence after that is over an hour
    assert _minutes(spark, pos + net) == {"H": 45.0, "R": 12.0, "W": 18.0}
    assert _minutes(spark, pos) == {"H": 45.0, "R": 30.0}
    assert _minutes(spark, net) == {"H": 27.0}
    lines = M.dwell_report_lines(M.dwell_time(sightings(feed_df(spark, pos + net)))).collect()
    assert "\t501|R|05-14|12.0" in {r.line for r in lines}


def _one(spark, sightings_list):
    """Position-feed rows for subscriber 1 from (cell, 'yyyy-MM-dd HH:mm:ss') pairs."""
    return [("POS_x", f"1\t9\t0\t{loc}\t{t}") for loc, t in sightings_list]


def test_gap_limit_and_totals(spark):
    d = "2013-09-12"
    assert _dwell(spark, _one(spark, [("A", f"{d} 09:00:00"), ("B", f"{d} 10:00:00"), ("C", f"{d} 11:00:01")])) \
        == {("A", d): 3600}
    assert _dwell(spark, _one(spark, [("A", f"{d} 09:00:00"), ("A", f"{d} 09:50:00"), ("A", f"{d} 10:40:00")])) \
        == {("A", d): 6000}


def test_end_of_day_and_last_second(spark):
    d = "2013-09-12"
    assert _dwell(spark, _one(spark, [("A", f"{d} 23:30:00")])) == {("A", d): 1799}
    assert _dwell(spark, _one(spark, [("A", f"{d} 23:30:00"), ("B", f"{d} 23:59:59")])) == {("A", d): 1799}
    line = M.dwell_report_lines(M.dwell_time(sightings(feed_df(spark, _one(spark, [("A", f"{d} 23:30:00")])))))
    assert line.first().line == "\t1|A|09-12|29.983334"


def test_midnight_same_second_and_other_year(spark):
    got = _dwell(spark, _one(spark, [("A", "2013-09-12 23:50:00"), ("B", "2013-09-13 00:10:00"),
                                     ("C", "2013-09-13 00:20:00")]))
    assert got[("A", "2013-09-12")] == 599 and got[("B", "2013-09-13")] == 600
    d = "2013-09-12"
    got = _dwell(spark, _one(spark, [("A", f"{d} 09:00:00"), ("B", f"{d} 09:00:00"), ("C", f"{d} 09:10:00")]))
    assert got[("B", d)] == 600 and ("A", d) not in got
    assert _dwell(spark, _one(spark, [("A", "2024-01-05 23:30:00")])) == {("A", "2024-01-05"): 1799}


def test_routing_short_lines_and_hash_in_ids(spark):
    rows = [("POS_a", "1\t9\t0\tA#1\t2013-09-12 09:00:00"), ("pos_b", "1\t9\tB\t2013-09-12 09:10:00\tu"),
            ("POS_c", "1\t9\t0\tC"), ("NET_d", "1\t9\tD"), ("NET_e", "1\t9\tE\t2013-09-12 09:20:00")]
    s = {r.line_id: r for r in sightings(feed_df(spark, rows)).collect()}
    assert s[1].source == "position" and s[1].loc == "A#1"
    assert s[2].source == "network" and s[2].loc == "B"
    assert s[3].reject_reason == "short_line" and s[4].reject_reason == "short_line"
    assert s[5].reject_reason is None
    got = _dwell(spark, rows)
    assert got == {("A#1", "2013-09-12"): 600, ("B", "2013-09-12"): 600}


def test_invariants_on_table(spark, data_dir):
    from tideline.sources import read_table
    lines = read_table(spark, f"{data_dir}/sf0.001", "feed_lines")
    base = M.dwell_time(sightings(lines))
    shuffled = M.dwell_time(sightings(lines.unionByName(lines).repartition(7).orderBy(F.rand(3))))
    assert sorted(base.collect()) == sorted(shuffled.collect())
    per_day = base.groupBy("imsi", "day").agg(F.sum("dwell_seconds").alias("s"))
    assert per_day.where("s > 86399").count() == 0


def test_minutes_print_as_shortest_float(spark):
    import numpy as np
    df = spark.range(1, 86400).select(F.col("id").alias("dwell_seconds"))
    got = df.select("dwell_seconds", (F.col("dwell_seconds") / 60).cast("float").cast("string").alias("m")).collect()
    for r in got:
        want = np.format_float_positional(np.float32(r.dwell_seconds / 60), unique=True, trim="0")
        want = want + "0" if want.endswith(".") else want
        assert r.m == want, r.dwell_seconds


def test_report_lines_match_python_rendering(spark, data_dir):
    import numpy as np
    from tideline.plans import mobility_jobs as MJ
    d = f"{data_dir}/sf0.01"

    def render(r):
        m = np.format_float_positional(np.float32(r.dwell_seconds / 60), unique=True, trim="0")
        m = m + "0" if m.endswith(".") else m
        return f"\t{r.imsi}|{r.loc}|{r.day:%m-%d}|{m}"

    want = sorted(render(r) for r in MJ.dwell_time(spark, d).collect())
    got = sorted(r.line for r in MJ.dwell_report_lines(spark, d).collect())
    assert got == want
