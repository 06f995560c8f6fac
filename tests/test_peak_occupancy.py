"""Peak occupancy against a look at every stretch of time."""

from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from tideline.operators.mobility import active_intervals, cell_peak_occupancy
from tideline.plans import mobility_jobs


def _counted(rows):
    """``(cell, day) -> (most at once, first second of it, seconds of it)``, by looking at every stretch between two events."""
    stays = defaultdict(list)
    for r in rows:
        stays[r.loc, r.day].append((r.start, r.end, r.imsi))
    out = {}
    for key, here in stays.items():
        moments = sorted({t for stay in here for t in stay[:2]})
        present = [(len({who for start, end, who in here if start <= a < end}), a, b) for a, b in pairwise(moments)]
        most = max(n for n, _, _ in present)
        out[key] = (most, min(a for n, a, _ in present if n == most), sum(b - a for n, a, b in present if n == most))
    return out


def test_same_as_counting_seconds(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    found = {(r.loc, r.day): (r.peak_subscribers, r.start, r.peak_seconds)
             for r in mobility_jobs.cell_peak_occupancy(spark, path).withColumn("start", F.unix_seconds("peak_start")).collect()}
    active = active_intervals(mobility_jobs._all_dedup(spark, path)).select(
        "imsi", "loc", "day", F.unix_seconds("ts").alias("start"), F.unix_seconds("end_ts").alias("end"))
    some = active.where(F.pmod(F.crc32(F.col("loc").cast("binary")), F.lit(16)) == 0).collect()
    want = _counted(some)
    assert want and {key: found[key] for key in want} == want
    assert len(found) == active.select("loc", "day").distinct().count()
