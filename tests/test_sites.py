"""Site forecasts on held-out weeks, and traffic shifts against all ways to divide the days."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.operators import sites


@pytest.mark.parametrize("first", ["20240226", "20240311"])
def test_forecast_beats_the_week_before(spark, data_dir, first):
    reports = spark.read.parquet(f"{data_dir}/sf0.01/hour_reports.parquet")
    last = (dt.datetime.strptime(first, "%Y%m%d") + dt.timedelta(7)).strftime("%Y%m%d")
    key = times.hour_key_of_epoch(F.col("epoch"))
    actual = sites.latest_reports(reports.where((F.col("hour_key") >= first) & (F.col("hour_key") < last))).select(
        "site", key.alias("hour_key"), "views")
    past = reports.where(F.col("hour_key") < first)
    before = sites.latest_reports(past).select(
        "site", times.hour_key_of_epoch(F.col("epoch") + 7 * 86400).alias("hour_key"), F.col("views").alias("before"))
    rows = sites.site_forecast(past).join(actual, ["site", "hour_key"], "left").join(before, ["site", "hour_key"], "left").fillna(0).collect()
    error = sum(abs(r.forecast_views - r.views) for r in rows)
    assert len(rows) == 168 * 20 and error < 0.9 * sum(abs(r.before - r.views) for r in rows)


def _reports(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "report_id long, site string, hour_key string, views long")


def test_forecast_of_steady_traffic(spark):
    rows = [("a", f"202404{d:02d}{h:02d}", 10 + h) for d in range(1, 22) for h in range(24) if h != 3]
    rows += [("a", "2024040205", 15), ("a", "2024040299", 900), ("a", "20240402", 900), ("b", "2024040100", 0)]
    found = {(r.site, r.hour_key): r.forecast_views for r in sites.site_forecast(_reports(spark, rows)).collect()}
    assert len(found) == 336 and found["a", "2024042203"] == 0 and found["b", "2024040200"] == 0
    assert all(found["a", f"20240423{h:02d}"] == pytest.approx(10 + h) for h in range(24) if h != 3)
    assert sites.site_forecast(_reports(spark, [])).collect() == []


def _divided(levels):
    """Best way to divide ``levels`` into periods of seven or more, by trying all."""
    def ways(start):
        if start == len(levels):
            yield ()
        for end in range(start + 7, len(levels) + 1):
            for rest in ways(end):
                yield ((start, end), *rest)

    def cost(way):
        return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in way) + len(way) - 1
    return min(ways(0), key=lambda way: (round(cost(way), 9), len(way), [a for a, _ in way]))


def test_shifts_are_the_best_division():
    rng = np.random.default_rng(8)
    for _ in range(60):
        size = int(rng.integers(14, 34))
        levels = rng.normal(0, 0.3, size) + 0.9 * (np.arange(size) > rng.integers(0, size))
        assert sites.shifts(levels) == [a for a, _ in _divided(levels)][1:]


def test_planted_shift_and_steady_site(spark):
    rng = random.Random(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(42)]
    rows = [(site, f"{day:%Y%m%d}12", int(rng.gauss(1000, 30)) * (3 if site == "moved" and i >= 21 else 1))
            for site in ("moved", "steady") for i, day in enumerate(days)]
    rows += [("young", f"{day:%Y%m%d}12", 10 ** (i // 7)) for i, day in enumerate(days[:13])]
    found = sites.traffic_shifts(_reports(spark, rows)).collect()
    assert [(r.site, r.shift_day, r.days) for r in found] == [("moved", days[21], 21)]
    assert found[0].change == pytest.approx(math.log(3), abs=0.05)
