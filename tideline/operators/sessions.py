"""Per-client time series over the access log: visits and time on page.

A heavy client (a crawler sending a tenth of all lines) must not be sorted
line by line in one task.  Both operators therefore first collapse a client's
lines to one row per second, which bounds a client's series by the seconds
in the logged span, and only then order the series with a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.operators.weblog import on_pages, timed
from tideline.session import checkpoint_root

DEFAULT_SESSION_GAP_S = 1800
DEFAULT_MAX_GAP_S = 3600


def _shared(df: DataFrame) -> DataFrame:
    """Materialize counts that feed two branches of a plan, once.

    The counts are written to the shared checkpoint folder, so the log is
    parsed once, the lineage is cut, and a lost executor does not send the
    job back to the raw lines.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def request_seconds(log: DataFrame) -> DataFrame:
    """How often each client made each request in each second: ``remote_addr, epoch, request, n``."""
    base = timed(log).select("remote_addr", F.unix_seconds("ts").alias("epoch"), "request")
    return base.groupBy("remote_addr", "epoch", "request").agg(F.count(F.lit(1)).alias("n"))


def session_members(per_req: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S, open_from: int | None = None) -> DataFrame:
    """The rows of ``request_seconds`` with ``start``, the first second of the visit that each belongs to.

    Given ``open_from``, ``closed`` tells whether that visit ended before this second.
    """
    seconds = per_req.select("remote_addr", "epoch").distinct()
    w = Window.partitionBy("remote_addr").orderBy("epoch")
    prev = F.lag("epoch").over(w)
    starts = seconds.withColumn("_new", prev.isNull() | (F.col("epoch") - prev > gap_seconds))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = starts.select("remote_addr", "epoch",
                           F.max(F.when(F.col("_new"), F.col("epoch"))).over(run).alias("start"))
    if open_from is not None:
        # a client's visits follow each other, so all from the first open one on are open
        first_open = F.min(F.when(F.col("epoch") >= open_from, F.col("start"))).over(Window.partitionBy("remote_addr"))
        marked = marked.withColumn("closed", F.coalesce(F.col("start") < first_open, F.lit(True)))
    return per_req.join(marked, ["remote_addr", "epoch"])


def summarize_sessions(members: DataFrame) -> DataFrame:
    """One row per visit from ``session_members``."""
    out = members.groupBy("remote_addr", "start").agg(
        F.max("epoch").alias("end"), F.sum("n").cast("bigint").alias("requests"),
        F.count_distinct("request").alias("distinct_requests"))
    return out.select(
        "remote_addr",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        "requests", "distinct_requests",
        (F.col("end") - F.col("start")).cast("bigint").alias("duration_s"))


def visitor_sessions(log: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """Visits: a client's valid timed lines split where silence exceeds ``gap_seconds``.

    Exactly ``gap_seconds`` continues a visit; lines sharing a second never
    split one.  Lines are first counted per (client, second, request); the
    ordered window runs over the client's distinct seconds only, and the
    visit each second opens is joined back to the counts.
    """
    return summarize_sessions(session_members(_shared(request_seconds(log)), gap_seconds))


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    """Per day of session start: visits, visitors, mean length and depth, one-hit visits."""
    day = times.epoch_day(F.unix_seconds("session_start"))
    return sessions.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("remote_addr").alias("visitors"),
        F.avg(F.col("duration_s").cast("double")).alias("avg_duration_s"),
        F.avg(F.col("requests").cast("double")).alias("avg_requests"),
        F.count(F.when(F.col("requests") == 1, F.lit(1))).alias("single_request_sessions"))


def time_on_page(log: DataFrame, pages: DataFrame, max_gap_seconds: int = DEFAULT_MAX_GAP_S) -> DataFrame:
    """Seconds clients spend on each tracked page, credited until their next request.

    Within one second the gap is 0, so only the last line of a second (largest
    ``line_id``) can carry a positive gap: to the client's next second.  Gaps
    above ``max_gap_seconds`` are dropped, and a client's last line has none.
    Lines are first counted per (client, second, request), and both the
    per-page line counts and the per-second last request come from that.
    """
    base = timed(log).select("remote_addr", F.unix_seconds("ts").alias("epoch"), "line_id", "request")
    per_req = _shared(base.groupBy("remote_addr", "epoch", "request").agg(
        F.count(F.lit(1)).alias("n"), F.max("line_id").alias("last_id")))
    last = per_req.groupBy("remote_addr", "epoch").agg(F.max_by("request", "last_id").alias("request"))
    w = Window.partitionBy("remote_addr").orderBy("epoch")
    gaps = last.withColumn("gap", F.lead("epoch").over(w) - F.col("epoch"))
    ends = on_pages(gaps, pages).groupBy("request").agg(
        F.sum(F.when(F.col("gap") <= max_gap_seconds, F.col("gap"))).alias("seconds"),
        F.count(F.when(F.col("gap").isNull() | (F.col("gap") > max_gap_seconds), F.lit(1))).alias("untimed"))
    lines = on_pages(per_req, pages).groupBy("request").agg(F.sum("n").alias("lines"))
    out = lines.join(ends, "request", "left").select(
        "request",
        F.coalesce(F.col("seconds"), F.lit(0)).cast("bigint").alias("seconds"),
        (F.col("lines") - F.coalesce(F.col("untimed"), F.lit(0))).cast("bigint").alias("timed_views"))
    return out.where(F.col("timed_views") >= 1)


def page_steps(log: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S) -> DataFrame:
    """How often visitors went from one request to a different one: ``src, dst, steps``.

    A step joins two neighbouring lines of a visit, in the order of time and
    ``line_id``.  Lines are ordered within each client's seconds first; only one
    row per second, with its first and last request, enters the client's series.
    Pages that no step touches have a row without ``dst``.
    """
    base = timed(log).select("remote_addr", F.unix_seconds("ts").alias("epoch"), "line_id", "request")
    second = Window.partitionBy("remote_addr", "epoch").orderBy("line_id")
    whole = second.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = _shared(base.select(
        "remote_addr", "epoch", "request", F.lag("request").over(second).alias("previous"),
        F.when(F.row_number().over(second) == 1, F.last("request").over(whole)).alias("last")))
    client = Window.partitionBy("remote_addr").orderBy("epoch")
    near = F.col("epoch") - F.lag("epoch").over(client) <= gap_seconds
    between = rows.where("last is not null").select(F.when(near, F.lag("last").over(client)).alias("src"),
                                                    F.col("request").alias("dst"))
    within = rows.where("last is null").select(F.col("previous").alias("src"), F.col("request").alias("dst"))
    steps = between.unionByName(within).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("steps"))
    moved = F.col("src").isNotNull() & (F.col("src") != F.col("dst"))
    # lines that open a visit or repeat a request still make their page known
    return steps.select(F.when(moved, F.col("src")).otherwise(F.col("dst")).alias("src"),
                        F.when(moved, F.col("dst")).alias("dst"), "steps").groupBy("src", "dst").agg(F.sum("steps").alias("steps"))


def related_pages(log: DataFrame, gap_seconds: int = DEFAULT_SESSION_GAP_S, most: int = 10,
                  left_out: Sequence[str] = ("/static/", "/images/")) -> DataFrame:
    """The pages most often seen in the same visits as each page: ``page, rank, related_page, together, similarity``.

    A page is a request without its query string; those that begin with one of
    ``left_out`` are skipped.  ``together`` counts the visits that hold both
    pages, and ``similarity`` is its share of the visits that hold either.  Ties
    go to the smaller page.  Each page of a visit meets each other one once, in
    a join that can split a crawler's long visits over tasks; pairs are counted
    before they are shuffled, so their number is bounded by the pages of the
    site, not by its visits.
    """
    members = session_members(_shared(request_seconds(log)), gap_seconds)
    views = members.select("remote_addr", "start", F.substring_index("request", "?", 1).alias("page"))
    for prefix in left_out:
        views = views.where(~F.col("page").startswith(prefix))
    seen = _shared(views.distinct())
    visits = seen.groupBy("page").agg(F.count(F.lit(1)).alias("visits"))
    pairs = seen.withColumnRenamed("page", "a").join(seen.withColumnRenamed("page", "b"), ["remote_addr", "start"]).where("a < b")
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    for side in "ab":
        together = together.join(visits.select(F.col("page").alias(side), F.col("visits").alias(f"visits_{side}")), side)
    alike = together.select("a", "b", "together", (F.col("together") / (F.col("visits_a") + F.col("visits_b") - F.col("together"))).alias("similarity"))
    both = alike.select(F.explode(F.array(F.struct(F.col("a").alias("page"), F.col("b").alias("related_page")),
                                          F.struct(F.col("b").alias("page"), F.col("a").alias("related_page")))).alias("p"), "together", "similarity")
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page")
    return both.select("p.page", "p.related_page", "together", "similarity").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= most).select("page", "rank", "related_page", "together", "similarity")
