"""Telling people from programs among the clients of an access log.

Each client is described by how it behaves: its rhythm, which files it loads,
where it says it comes from, what it names itself.  A random forest learns from
clients that somebody has reviewed, whose judgement may be wrong now and then.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.sessions import DEFAULT_SESSION_GAP_S
from tideline.operators.traffic import traffic_report
from tideline.operators.weblog import well_formed
from tideline.session import checkpoint_root

PROGRAM, PERSON = "program", "person"
TREES, DEPTH = 100, 7
ASSETS = r"(?i)^/(static|images|assets|css|js)/|\.(css|js|png|jpe?g|gif|svg|ico|webp|woff2?)(\?|$)"


def _share(condition: Column) -> Column:
    """Share of requests for which ``condition`` holds."""
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)) / F.sum("n")


def client_behaviour(log: DataFrame) -> DataFrame:
    """One row of numbers per client address of a parsed log that kept the raw ``line``.

    Well-formed lines count, errors included.  Lines are first counted per
    client, second, request and referrer, so that the busiest client is spread
    over tasks and its series holds at most one row per second.
    """
    rows = well_formed(log)
    agent = F.regexp_extract("line", r'"([^"]*)"[ \r]*$', 1)
    checkpoint_root(log.sparkSession)
    counts = rows.groupBy("remote_addr", F.unix_seconds("ts").alias("epoch"), "request", "http_referer").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("errors"),
        F.count_if(F.startswith(agent, F.lit("Mozilla/"))).alias("browsers"),
        F.min(agent).alias("first_agent"), F.max(agent).alias("last_agent")).checkpoint()

    asset, bare = F.col("request").rlike(ASSETS), F.coalesce(F.col("http_referer").isin('"-"', ""), F.lit(True))
    whole = counts.groupBy("remote_addr").agg(
        F.sum("n").alias("requests"), (F.sum("errors") / F.sum("n")).alias("error_share"),
        (F.sum("browsers") / F.sum("n")).alias("browser_share"), _share(asset).alias("asset_share"),
        _share(bare).alias("no_referrer_share"), _share(~asset & bare).alias("direct_page_share"),
        _share(F.col("request").contains("?")).alias("query_share"),
        _share(F.startswith("request", F.lit("/robots.txt"))).alias("robots_share"),
        (F.min("first_agent") != F.max("last_agent")).cast("int").alias("several_agents"))

    def top_share(column: str) -> DataFrame:
        """How concentrated a client's requests are on one value, and how many values it uses per request."""
        values = counts.groupBy("remote_addr", column).agg(F.sum("n").alias("n"))
        return values.groupBy("remote_addr").agg((F.max("n") / F.sum("n")).alias(f"top_{column}_share"),
                                                 (F.count(F.lit(1)) / F.sum("n")).alias(f"{column}_variety"))

    series = Window.partitionBy("remote_addr").orderBy("epoch")
    seconds = counts.where("epoch is not null").groupBy("remote_addr", "epoch").agg(F.sum("n").alias("n"))
    gap = F.col("epoch") - F.lag("epoch").over(series)
    gaps = seconds.withColumn("gap", gap).withColumn("inside", F.when(F.col("gap") <= DEFAULT_SESSION_GAP_S, F.log("gap")))
    rhythm = gaps.groupBy("remote_addr").agg(
        F.coalesce(F.avg("inside"), F.lit(-1.0)).alias("mean_log_gap"), F.coalesce(F.stddev_pop("inside"), F.lit(-1.0)).alias("spread_log_gap"),
        F.coalesce(F.stddev_pop(F.log("gap")), F.lit(-1.0)).alias("spread_all_gaps"),
        (F.sum("n") / (F.count(F.lit(1)) - F.count("inside"))).alias("requests_per_visit"),
        F.max("n").alias("most_per_second"), F.count_distinct(F.floor(F.pmod("epoch", F.lit(86400)) / 3600)).alias("hours_of_day"))
    return (whole.join(top_share("request"), "remote_addr").join(top_share("http_referer"), "remote_addr")
            .join(rhythm, "remote_addr", "left").fillna(-1).checkpoint())


def learn_kinds(behaviour: DataFrame, reviewed: DataFrame, seed: int = 5) -> PipelineModel:
    """A random forest fitted to the clients of ``behaviour`` that ``reviewed(remote_addr, kind)`` names."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    known = behaviour.join(reviewed.select("remote_addr", (F.col("kind") == PROGRAM).cast("double").alias("label")), "remote_addr")
    traits = [c for c in behaviour.columns if c != "remote_addr"]
    return Pipeline(stages=[
        VectorAssembler(inputCols=traits, outputCol="traits"),
        RandomForestClassifier(featuresCol="traits", numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=3, seed=seed),
    ]).fit(known)


def client_kinds(behaviour: DataFrame, model: PipelineModel) -> DataFrame:
    """``remote_addr, kind, program_chance`` and the behaviour of every client."""
    from pyspark.ml.functions import vector_to_array

    chance = vector_to_array("probability")[1]
    traits = [c for c in behaviour.columns if c != "remote_addr"]
    return model.transform(behaviour).select(
        "remote_addr", F.when(chance >= 0.5, PROGRAM).otherwise(PERSON).alias("kind"), chance.alias("program_chance"), *traits)


def programs(kinds: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``remote_addr`` of every program: what a review says, and without one the learned kind."""
    known = reviewed.select("remote_addr", F.col("kind").alias("reviewed"))
    return kinds.join(known, "remote_addr", "left").where(F.coalesce("reviewed", "kind") == PROGRAM).select("remote_addr")


def people_report(log: DataFrame, pages: DataFrame, programs: DataFrame) -> DataFrame:
    """The traffic report for people alone and for all: ``metric, key, value, value_all``.

    The log is read once: every metric adds up over disjoint groups of clients,
    so it is taken apart for people and programs and added up again.
    """
    marked = log.join(programs.select("remote_addr", F.lit(True).alias("program")), "remote_addr", "left")
    report = traffic_report(marked.withColumn("program", F.col("program").isNotNull()), pages, by=("program",))
    return report.groupBy("metric", "key").agg(
        F.sum(F.when(F.col("program"), 0).otherwise(F.col("value"))).alias("value"), F.sum("value").alias("value_all"))
