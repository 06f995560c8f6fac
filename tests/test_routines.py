"""Routine routes and travel companions against plain Python."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F
from tideline.operators.routes import routine_routes


def _holds(day, route):
    rest = iter(day)
    return all(cell in rest for cell in route)


def _plain_routes(days):
    """Every subsequence of every day, counted, without those that a longer one makes redundant."""
    found = {}
    for route in {c for day in days for n in range(2, len(day) + 1) for c in itertools.combinations(day, n)}:
        on = sum(_holds(day, route) for day in days)
        if all(a != b for a, b in zip(route, route[1:])) and on >= 3 and 2 * on >= len(days):
            found[route] = on
    return {(route, on) for route, on in found.items()
            if not any(len(other) > len(route) and n == on and _holds(other, route) for other, n in found.items())}


def test_routine_routes_equal_brute_force(spark):
    rng = random.Random(5)
    days = {}
    for who in range(60):
        habit = [rng.choice("ABC") for _ in range(5)]
        for day in range(rng.randint(1, 8)):
            trip = [c for c in habit if rng.random() < 0.8] + [rng.choice("ABCD") for _ in range(rng.randint(0, 3))]
            days.setdefault(f"s{who}", []).append([c for c, _ in itertools.groupby(trip or ["A"])])
    visits = [(who, dt.date(2024, 3, 1 + d), dt.datetime(2024, 3, 1 + d, hour), cell)
              for who, trips in days.items() for d, trip in enumerate(trips) for hour, cell in enumerate(trip)]
    schema = "imsi string, day date, visit_start timestamp, loc string"
    rows = routine_routes(spark.createDataFrame(visits, schema)).collect()
    want = {(who, *found) for who, trips in days.items() for found in _plain_routes(trips)}
    assert len(rows) == len(want) > 50
    assert {(r.imsi, tuple(r.route.split("\t")), r.days) for r in rows} == want
    assert all(r.cells == len(r.route.split("\t")) and r.share == r.days / len(days[r.imsi]) for r in rows)
    assert routine_routes(spark.createDataFrame([], schema)).count() == 0


def _plain_companions(trail):
    found = {}
    for a, b in itertools.combinations(sorted(trail), 2):
        common = trail[a] & trail[b]
        share = len(common) / len(trail[a] | trail[b])
        if len(common) >= 10 and len({loc for loc, _ in common}) >= 2 and share >= 0.3:
            found[a, b] = (len(common), len({loc for loc, _ in common}), share)
    return found


def _by_pair(rows):
    return {(r.imsi_a, r.imsi_b): (r.shared, r.cells, r.similarity) for r in rows}
