"""Iterated DataFrame joins over graphs: connected components and node importance.

Connected components use label propagation.  Every node starts with its own id as label.  Each round a node takes the
smallest label among itself and its neighbours, then jumps to the label of
its label (pointer jumping), which shortens long chains to a few rounds.
Labels only ever decrease and always name a node of the same component, so
the fixed point is the smallest id of each component, whatever the order,
partitioning or number of rounds.  Each round's labels are checkpointed to
the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, component_size`` for node ids ``nodes.id`` and edges ``src, dst``.

    Edges are undirected; edges touching unknown nodes add those nodes.
    Labels only fall, so the rounds end however long a chain is.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    e = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    ids = nodes.select("id").unionByName(e.select(F.col("src").alias("id"))).distinct()
    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    changed = 1
    while changed:
        spread = e.join(labels, e["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        low = labels.unionByName(spread).groupBy("id").agg(F.min("label").alias("label"))
        parent = low.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
        jumped = low.join(parent, low["label"] == parent["pid"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label"))
        nxt = jumped.checkpoint()
        changed = nxt.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).count()
        labels = nxt
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("component"), "component_size")


def node_importance(edges: DataFrame, follow: float = 0.85, error: float = 1e-9) -> DataFrame:
    """Long-run share of a walker's moves that end at each node: ``id, importance, steps_in, steps_out``.

    ``edges`` has ``src, dst, steps``; a row without ``dst`` only names a node.
    With probability ``follow`` the walker takes one of the steps out of its
    node, else, and always from a node without any, it jumps to any node.

    A node's share is the same base for all plus what flows in over edges, so a
    round moves flows along edges and needs no row for the other nodes.  Rounds
    go on until the shares are within ``error`` of the fixed point, summed over
    all nodes: the last change times ``follow / (1 - follow)`` bounds that.
    """
    checkpoint_root(edges.sparkSession)
    real = F.col("dst").isNotNull()
    names = edges.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.when(real, F.col("steps")).alias("out"), F.lit(0).alias("in")),
                                           F.struct(F.col("dst").alias("id"), F.lit(0).alias("out"), F.col("steps").alias("in")))).alias("e"))
    nodes = names.where("e.id is not null").groupBy("e.id").agg(
        F.coalesce(F.sum("e.in"), F.lit(0)).cast("bigint").alias("steps_in"),
        F.coalesce(F.sum("e.out"), F.lit(0)).cast("bigint").alias("steps_out"))
    # numbers stand for the nodes during the rounds, as names may be long
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    count = nodes.count()
    source = nodes.select(F.col("id").alias("src"), F.col("node").alias("from"), "steps_out")
    target = nodes.select(F.col("id").alias("dst"), F.col("node").alias("to"))
    links = edges.where(real).join(source, "src").join(target, "dst").select(
        "from", "to", (F.col("steps") / F.col("steps_out")).alias("share")).checkpoint()

    flows = links.select(F.col("to").alias("node"), F.lit(0.0).alias("flow")).distinct().checkpoint()
    base, change = 1.0 / max(1, count), error + 1.0
    while change > error:
        held = flows.select(F.col("node").alias("from"), "flow")
        arriving = F.col("share") * (base + follow * F.coalesce("flow", F.lit(0.0)))
        moved = links.join(held, "from", "left").groupBy(F.col("to").alias("node")).agg(F.sum(arriving).alias("new"))
        step = moved.join(flows, "node").checkpoint()
        total, shift = step.agg(F.coalesce(F.sum("new"), F.lit(0.0)), F.coalesce(F.sum(F.abs(F.col("new") - F.col("flow"))), F.lit(0.0))).first()
        new_base = (1.0 - follow * total) / max(1, count)
        change = (count * abs(new_base - base) + follow * shift) * follow / (1.0 - follow)
        base, flows = new_base, step.select("node", F.col("new").alias("flow"))
    return nodes.join(flows, "node", "left").select(
        "id", (base + follow * F.coalesce("flow", F.lit(0.0))).alias("importance"), "steps_in", "steps_out")
