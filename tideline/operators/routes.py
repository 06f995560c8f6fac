"""Where subscribers go: the next cell of a move, and the routes of their routine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.operators.mobility import day_window
from tideline.session import checkpoint_root

TEST_DAYS = 3
DOUBT = 4  # moves elsewhere that every context is taken to have had


def moves(dedup: DataFrame) -> DataFrame:
    """Moves between consecutive sightings of a subscriber-day at different cells, with the cells before.

    ``imsi, day, epoch_s`` (first sighting at the new cell), ``left_s`` (last
    one at the old cell), ``from_loc, to_loc``, and ``before``, the cell that
    the subscriber came to ``from_loc`` from on that day, if any.
    """
    steps = dedup.select("imsi", "day", "epoch_s", F.lag("epoch_s").over(day_window()).alias("left_s"),
                         F.lag("loc").over(day_window()).alias("from_loc"), F.col("loc").alias("to_loc"))
    steps = steps.where("from_loc != to_loc")
    return steps.withColumn("before", F.lag("from_loc").over(day_window()))


def _contexts(known: list[tuple[str, ...]]) -> Column:
    """What is known before a move, as strings that name the kind of knowledge and its values."""
    hour = F.floor(F.pmod("left_s", F.lit(times.SECONDS_PER_DAY)) / times.SECONDS_PER_HOUR).cast("int")
    times_of_day = {"hour": hour.cast("string"), "part": F.floor(hour / 4).cast("string")}
    return F.explode(F.array(*[F.concat_ws("\t", F.lit(str(i)), *[F.coalesce(times_of_day.get(c, F.col(c)), F.lit(""))
                                                                for c in columns]) for i, columns in enumerate(known)])).alias("context")


ANYBODY = [("from_loc",), ("part", "from_loc"), ("before", "from_loc")]
SUBSCRIBER = [(), ("part",), ("hour",), ("from_loc",), ("before", "from_loc"), ("part", "from_loc"), ("hour", "from_loc"),
              ("hour", "before", "from_loc")]


def _with_proposals(counts: DataFrame, *keys: str) -> DataFrame:
    """Adds ``first`` and ``second``, the cells that most of the ``n`` moves of a context led to, with their chances.

    There are two, as the subscriber may be at one of them already.
    """
    same = Window.partitionBy(*keys)
    chance = F.col("n") / (F.sum("n").over(same) + DOUBT)
    ranked = counts.withColumns({"proposal": F.when(F.col("n") > 0, F.struct(chance.alias("chance"), F.col("to_loc").alias("loc"))),
                                 "rank": F.row_number().over(same.orderBy(F.desc("n"), "to_loc"))})
    return ranked.withColumns({name: F.max(F.when(F.col("rank") == i, F.col("proposal"))).over(same)
                               for i, name in ((1, "first"), (2, "second"))}).drop("proposal")


def _best() -> Column:
    """The likelier of both proposals that is not where the subscriber is."""
    return F.greatest(*[F.when(F.col(f"{p}.loc") != F.col("from_loc"), F.col(p)) for p in ("first", "second")]).alias("best")


def next_cells(all_moves: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict each move of the last days from the moves before them: ``imsi, ts, from_loc, to_loc, predicted_loc``.

    A Markov model of variable order.  Each context, from this subscriber
    leaving this cell at this hour after that other cell to anybody leaving this
    cell, proposes the cells that earlier moves in it led to most.  The proposal
    with the best chance counts, where rarely seen contexts are trusted less, so
    that they fall back to shorter ones.  A cell that nobody has left before
    leads to where most moves led.

    Most contexts are a subscriber's own.  Moves are dealt out by subscriber
    before they are multiplied by these contexts, which are then counted and
    looked up where they are.  A subscriber has one move a second at most, so
    even a placeholder that stands for many people fits in a task.
    """
    spark = all_moves.sparkSession
    checkpoint_root(spark)
    rows = all_moves.checkpoint()
    days = [r["day"] for r in rows.select("day").distinct().orderBy(F.desc("day")).limit(test_days).collect()]
    past = F.col("day") < F.lit(min(days, default=None)).cast("date")
    totals = rows.where(past).groupBy("to_loc").agg(F.count(F.lit(1)).alias("n"))
    common = [F.lit(r["to_loc"]) for r in totals.orderBy(F.desc("n"), "to_loc").limit(2).collect()]
    other = F.coalesce(*[F.when(loc != F.col("from_loc"), loc) for loc in common], F.lit(None).cast("string"))

    # a fixed number of tasks, as the few bytes dealt out say little about the work that follows
    dealt = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "imsi")
    key = ["imsi", "epoch_s", "from_loc", "to_loc"]
    # past moves are counted; each move to predict keeps a row of its own, which counts for nothing
    asked = [F.when(~past, F.col(c)).alias(c) for c in ("epoch_s", "from_loc")]
    own = dealt.select("imsi", "to_loc", _contexts(SUBSCRIBER), *asked, F.when(past, F.lit(1)).alias("seen")).groupBy("context", *key).agg(
        F.count("seen").alias("n"))
    own = _with_proposals(own, "imsi", "context").where("epoch_s IS NOT NULL")
    own = own.select(*key, _best()).groupBy(*key).agg(F.max("best").alias("best"))

    shared = rows.where(past).select(_contexts(ANYBODY), "to_loc").groupBy("context", "to_loc").agg(F.count(F.lit(1)).alias("n"))
    shared = _with_proposals(shared, "context").where("rank = 1").select("context", "first", "second")
    anybody = rows.where(~past).select(*key, _contexts(ANYBODY)).join(shared, "context").select(*key, _best())
    found = own.unionByName(anybody).groupBy(*key).agg(F.max("best").alias("best"))
    return found.select("imsi", times.epoch_to_ts(F.col("epoch_s")).alias("ts"), "from_loc", "to_loc",
                        F.coalesce("best.loc", other).alias("predicted_loc"))


def _closed_routes(days: list[list[str]], least: int) -> Iterator[tuple[list[str], int]]:
    """Routes followed on ``least`` days or more that no longer one contains on equally many, with their days.

    Routes grow cell by cell.  For each day that follows the route so far,
    ``ends`` holds where each of its cells is first reached.
    """
    def between(day: list[str], route: list[str], ends: list[int], stop: int) -> list[set[str]]:
        """Per place in the route, the cells that fit in there on this day before ``stop``."""
        fits = [set(day[ends[-1] + 1:stop])]
        for i in range(len(route) - 1, -1, -1):
            stop = max(k for k in range(stop) if day[k] == route[i])
            fits.append(set(day[ends[i - 1] + 1 if i else 0:stop]))
        return fits[::-1]

    def extendable(route: list[str], reached: list[tuple[list[str], list[int]]], whole_day: bool) -> bool:
        """Whether one more cell fits in at the same place on every day."""
        days_fits = [between(day, route, ends, len(day) if whole_day else ends[-1] + 1) for day, ends in reached]
        return any(set.intersection(*fits) - set(route[max(i - 1, 0):i + 1]) for i, fits in enumerate(zip(*days_fits)))

    open_routes = [([], [(day, []) for day in days])]
    while open_routes:
        route, reached = open_routes.pop()
        if route:
            if extendable(route, reached, False):
                continue  # whatever the route grows into, a longer one contains it on the same days
            if len(route) > 1 and not extendable(route, reached, True):
                yield route, len(reached)
        longer: dict[str, list[tuple[list[str], list[int]]]] = {}
        for day, ends in reached:
            first: dict[str, int] = {}
            for place in range(ends[-1] + 1 if ends else 0, len(day)):
                first.setdefault(day[place], place)
            for cell, place in first.items():
                longer.setdefault(cell, []).append((day, [*ends, place]))
        open_routes += [([*route, cell], found) for cell, found in longer.items() if len(found) >= least and route[-1:] != [cell]]


def routine_routes(visits: DataFrame, min_days: int = 3, min_share: float = 0.5) -> DataFrame:
    """Routes that subscribers follow on most of their days: ``imsi, route, cells, days, share``.

    ``visits`` comes from ``subscriber_cell_visits``.  A route is two or more
    cells, joined by tabs, that a day's visits include in this order, perhaps
    with others between.  It is routine if followed on ``min_days`` days and on
    ``min_share`` of the days with a visit.  Routes within a longer one that is
    followed on equally many days are left out.

    Sequences are mined per subscriber, whose days are a few short lists of
    cells.  The work can double with each cell that all days have in common, so
    take out placeholder subscribers that stand for many people.
    """
    @F.pandas_udf("array<struct<route: string, cells: int, days: bigint>>")
    def mined(subscribers: pd.Series) -> pd.Series:
        return pd.Series([[{"route": "\t".join(route), "cells": len(route), "days": days} for route, days in _closed_routes(
            [list(day) for day in trips], max(min_days, math.ceil(min_share * len(trips))))] for trips in subscribers])

    daily = visits.groupBy("imsi", "day").agg(F.sort_array(F.collect_list(F.struct("visit_start", "loc"))).alias("trip"))
    trips = daily.groupBy("imsi").agg(F.collect_list("trip.loc").alias("trips"))
    found = trips.select("imsi", F.size("trips").alias("all_days"), F.explode(mined("trips")).alias("r"))
    return found.select("imsi", "r.route", "r.cells", "r.days", (F.col("r.days") / F.col("all_days")).alias("share"))
