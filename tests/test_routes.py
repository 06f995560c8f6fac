"""Next-cell prediction: better than the most frequent next cell, and blind to what comes later."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tideline.operators.routes import moves, next_cells
from tideline.plans import mobility_jobs


def test_beats_the_most_frequent_next_cell(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    steps = moves(mobility_jobs._all_dedup(spark, path)).select("imsi", "day", F.timestamp_seconds("epoch_s").alias("ts"), "from_loc", "to_loc").collect()
    rows = mobility_jobs.next_cell_prediction(spark, path).collect()
    days = sorted({r.day for r in steps})
    assert sorted((r.imsi, r.ts, r.from_loc, r.to_loc) for r in rows) == sorted(
        (r.imsi, r.ts, r.from_loc, r.to_loc) for r in steps if r.day in days[-3:])
    counts = {}
    for r in steps:
        if r.day < days[-3]:
            nexts = counts.setdefault(r.from_loc, {})
            nexts[r.to_loc] = nexts.get(r.to_loc, 0) + 1
    usual = {loc: max(nexts, key=nexts.get) for loc, nexts in counts.items()}
    assert all(r.predicted_loc not in (None, r.from_loc) for r in rows)
    assert sum(r.predicted_loc == r.to_loc for r in rows) > 1.5 * sum(usual.get(r.from_loc) == r.to_loc for r in rows)


def _dedup(spark, rows):
    return spark.createDataFrame([(imsi, dt.date(1970, 1, 1 + day), day * 86400 + hour * 3600, loc) for imsi, day, hour, loc in rows],
                                 "imsi string, day date, epoch_s long, loc string")


def test_later_sightings_change_nothing(spark):
    # made-up commuters: one at home and work by turns, one who is new on the last day
    past = [("a", day, hour, loc) for day in range(8) for hour, loc in ((7, "home"), (9, "work"), (18, "home"))]
    last = [("a", 8, 7, "home"), ("a", 8, 9, "work"), ("b", 8, 9, "moon"), ("b", 8, 10, "work"), ("b", 8, 11, "moon")]

    def predicted(rows):
        return {(r.imsi, r.ts): r.predicted_loc for r in next_cells(moves(_dedup(spark, rows)), 1).collect()}

    found = predicted(past + last)
    assert [found[key] for key in sorted(found)] == ["work", "home", "home"]
    other = predicted([*past, ("a", 8, 7, "home"), ("a", 8, 9, "sea"), ("b", 8, 9, "moon"), ("b", 8, 10, "work"), ("b", 8, 11, "sun"), ("b", 8, 12, "sea")])
    assert {key: other[key] for key in found} == found
    assert predicted([("a", 0, 1, "x"), ("a", 0, 2, "y")]).popitem()[1] is None
    assert predicted([]) == {}


def test_own_contexts_are_not_shuffled(spark):
    found = next_cells(moves(_dedup(spark, [("a", day, hour, loc) for day in range(5) for hour, loc in ((7, "home"), (9, "work"))])))
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\), ", found._jdf.queryExecution().executedPlan().toString())
    assert any(re.fullmatch(r"imsi#\d+, \d+", k) for k in keys)
    assert not any("imsi" in k and "context" in k for k in keys)
