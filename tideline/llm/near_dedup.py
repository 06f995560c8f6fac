"""Near-duplicates by MinHash with tensored banding, confirmed on full shingle sets.

Each text gets two small collections of keys, each key made of a few minhashes.
Every pair of a left and a right key is one banding table, so twenty keys stand
for a hundred tables.  Texts that share a table entry are candidates; they meet
around the most typical text of the entry, in groups of bounded size, where
their full sets are compared.  Only links leave a group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, free_prefix, pieces, saved, utf8
from tideline.llm.filters import bitmaps, id_cell, probed
from tideline.llm.shingles import mixed, shingle_sets
from tideline.operators.graph import connected_components

SIMILARITY = 75      # per cent of the union that two sets must share
KEYS = 10            # keys in each of the two collections: KEYS ** 2 tables
KEY_HASHES = 2       # minhashes in one key
GROUP_TEXTS = 1000   # texts, and shingles, compared with each other in one task
GROUP_SHINGLES = 1_500_000

# At the limit of 75 % a pair misses all keys of a collection with chance
# (1 - 0.75 ** 2) ** 10 = 0.03 %, so about 0.05 % of such pairs are not compared.
_random = np.random.default_rng(75)
_FLIPS = _random.integers(0, 2**63, 2 * KEYS * KEY_HASHES, np.uint64)
_FACTORS = _random.integers(0, 2**63, 2 * KEYS * KEY_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"


def _keys(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The keys of each set, one row per set: first the left ones, then the right ones."""
    keys = np.empty((2 * KEYS, len(starts)), np.uint64)
    for key in range(2 * KEYS):
        value = np.full(len(starts), key, np.uint64)
        for turn in range(key * KEY_HASHES, (key + 1) * KEY_HASHES):
            lowest = np.minimum.reduceat((sets ^ _FLIPS[turn]) * _FACTORS[turn], starts)
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + lowest)
        keys[key] = value
    return keys.T.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint and banding keys of every text; null and blank texts have no keys."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets, first = shingle_sets(*utf8(batch.column("text")))
            sizes = np.diff(first)
            full = sizes > 0
            prints = np.zeros((2, len(sizes)), np.int64)
            keys = np.zeros((0, 2 * KEYS), np.int64)
            if full.any():
                starts = first[:-1][full]
                prints[0, full] = np.add.reduceat(mixed(sets), starts).view(np.int64)
                prints[1, full] = np.bitwise_xor.reduceat(sets * _FACTORS[0], starts).view(np.int64)
                keys = _keys(sets, starts)
            ends = pa.array(np.concatenate(([0], np.cumsum(full) * KEYS)), pa.int32())
            left, right = (pa.ListArray.from_arrays(ends, pa.array(side.ravel()))
                           for side in (keys[:, :KEYS], keys[:, KEYS:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(prints[0]), pa.array(prints[1]), left, right],
                ["doc_id", "n_shingles", "set_a", "set_b", "left", "right"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SKETCH)


def _groups(texts: DataFrame) -> DataFrame:
    """``pivot, member``: candidates that share a table entry meet at its most typical text.

    ``texts`` has one row for each different set.  Keys that no other text has
    are dropped before left and right keys are paired.
    """
    keys = texts.select("doc_id", F.posexplode(F.concat("left", "right")).alias("place", "key"))
    common = keys.groupBy(F.col("key").alias("common")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(common, F.col("key") == F.col("common")).groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("place") < KEYS, F.col("key"))).alias("left"),
        F.collect_list(F.when(F.col("place") >= KEYS, F.col("key"))).alias("right"), F.sum("n").alias("typical"))
    entries = saved(shared.select("doc_id", "typical", F.explode("left").alias("key"), "right").select(
        "doc_id", "typical", F.explode(F.transform("right", lambda r: F.xxhash64("key", r))).alias("entry")), "entries")
    pivots = entries.groupBy(F.col("entry").alias("of")).agg(
        F.max(F.struct("typical", (-F.col("doc_id")).alias("order"))).alias("best"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = entries.join(pivots, F.col("entry") == F.col("of")).select(
        (-F.col("best.order")).alias("pivot"), F.col("doc_id").alias("member"))
    return met.distinct()


def linked(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number each set of a group by the first set that links connect it to.

    The first set is compared with all others.  After that only sets that are
    not connected to it need a search of their own: a link that joins two
    parts of the group has an end outside the first set's part.
    """
    sizes = np.diff(first)
    count = len(sizes)
    _, shingle = np.unique(sets, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = np.repeat(np.arange(count), sizes)[order]
    begin = np.searchsorted(shingle[order], np.arange(int(shingle.max(initial=-1)) + 2))
    root = np.arange(count)
    for one in range(count):
        if one and root[one] == root[0]:
            continue
        mine = shingle[first[one]:first[one + 1]]
        lengths = begin[mine + 1] - begin[mine]
        shift = np.repeat(begin[mine] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(holders[shift + np.arange(len(shift))], minlength=count)
        near = root[(100 * both >= SIMILARITY * (sizes[one] + sizes - both)) & (both > 0)]
        if len(near) > 1:
            root[np.isin(root, near)] = near.min()
    return root


def _links(rows: DataFrame, docs: DataFrame, keys: list[str]) -> DataFrame:
    """Links within each group of ``rows(pivot, member, ...)``: ``src, dst``, fewer than one per member."""
    texts = docs.select(F.col("doc_id").cast("long").alias("text_id"), "text")
    wanted = bitmaps(rows.select(id_cell(F.col("member")).alias("cell")))
    texts = probed(texts, id_cell(F.col("text_id")), wanted, "wanted").where("wanted")
    # the few texts left are shuffled at any size, so the plan does not change as the input grows
    full = rows.join(texts.hint("merge"), F.col("member") == F.col("text_id")).select(*keys, "member", "text")

    def run(group: pa.Table) -> pa.Table:
        members = group.column("member").to_numpy()
        first = np.argsort(members != group.column("pivot")[0].as_py(), kind="stable")
        group = group.take(pa.array(first)).combine_chunks()
        members = members[first]
        root = linked(*shingle_sets(*utf8(group.column("text").chunk(0))))
        moved = root != np.arange(len(root))
        return pa.table({"src": members[moved], "dst": members[root[moved]]})

    return full.groupBy(*keys).applyInArrow(run, "src long, dst long")


def _confirmed(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """All links between texts that meet at a pivot, as ``src, dst`` edges that connect the same texts.

    A large group is cut into parts that each hold the pivot.  What is not
    connected to the pivot after that is compared with every part.
    """
    size = groups.groupBy(F.col("pivot").alias("of")).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / GROUP_TEXTS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES))
        .cast("int").alias("parts"))
    cut = groups.join(size, F.col("pivot") == F.col("of")).select("pivot", "member", "parts")
    own = cut.where("member != pivot").select(
        "pivot", "member", "parts", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int").alias("part"))
    pivots = cut.where("member = pivot").select(
        "pivot", "member", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    cut = saved(own.unionByName(pivots), "groups")
    links = saved(_links(cut, docs, ["pivot", "part"]), "links")

    large = cut.where("parts > 1")
    if large.isEmpty():
        return links
    labels = saved(_components(links), "labels")
    label = labels.select(F.col("id").alias("label_id"), "component")
    named = large.join(label, F.col("member") == F.col("label_id"), "left").select(
        "pivot", "member", "parts", "part", F.coalesce("component", "member").alias("component"))
    centre = named.where("member = pivot and part = 0").select(F.col("pivot").alias("of"),
                                                               F.col("component").alias("centre"))
    apart = named.join(centre, F.col("pivot") == F.col("of")).where("component != centre")
    blocks = apart.groupBy(F.col("pivot").alias("of")).agg(
        F.ceil(F.count(F.lit(1)) / GROUP_TEXTS).cast("int").alias("blocks"))
    searching = apart.select("pivot", "member", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        blocks, F.col("pivot") == F.col("of")).select(
        "pivot", "part", F.pmod(F.xxhash64(F.lit(1), "member"), F.col("blocks")).cast("int").alias("block"), "member")
    searched = large.join(blocks, F.col("pivot") == F.col("of")).select(
        "pivot", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "member")
    again = searching.unionByName(searched).distinct()
    return links.unionByName(saved(_links(again, docs, ["pivot", "part", "block"]), "links"))


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("src").alias("id")), links).select("id", "component")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates that each text of ``docs(doc_id, text)`` belongs to.

    Two texts are linked when their sets of five-word shingles share at least
    ``SIMILARITY`` per cent of their union; groups are what links connect.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept``, true for that
    one.  A text of fewer than five words is one shingle; null and blank texts
    have none and stay alone.  Rows that repeat an id count as one document.
    """
    rows = saved(sketches(docs), "sketches")
    some = rows.where("n_shingles > 0 and doc_id is not null")
    same = saved(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets")
    texts = some.join(same.select(F.col("first_id").alias("of")), F.col("doc_id") == F.col("of"), "left_semi")
    texts = saved(texts.dropDuplicates(["doc_id"]), "texts")
    sizes = texts.select(F.col("doc_id").alias("size_id"), "n_shingles")
    groups = _groups(texts).join(sizes, F.col("member") == F.col("size_id")).drop("size_id")
    found = _components(_confirmed(groups, docs)).select(F.col("id").alias("linked_id"), "component")
    named = same.join(found, F.col("first_id") == F.col("linked_id"), "left").select(
        F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.coalesce("component", "first_id").alias("component"))
    own = (F.col("n_shingles") > 0) & (F.col("set_a") == F.col("a")) & (F.col("set_b") == F.col("b"))
    component = F.coalesce("component", "doc_id")
    return rows.join(named, own, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    Most rows pass straight through; only those that a filter of the dropped
    ids lets suspect are shuffled to look their id up.
    """
    prefix = free_prefix(docs)
    dropped_id, suspect = f"{prefix}dropped_id", f"{prefix}suspect"
    dropped = saved(near_duplicates(docs).where("not kept").select(F.col("doc_id").alias(dropped_id)), "dropped")
    cells = bitmaps(dropped.select(id_cell(F.col(dropped_id)).alias("cell")))
    rows = probed(docs, id_cell(F.col("doc_id")), cells, suspect)
    cleared = rows.where(F.col(suspect)).join(
        dropped.hint("merge"), F.col("doc_id").cast("long") == F.col(dropped_id), "left_anti")
    return rows.where(~F.col(suspect)).unionByName(cleared).drop(suspect)
