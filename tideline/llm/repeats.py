"""Repeated passages by suffix arrays.

A passage is a string of ``PASSAGE`` bytes.  Each has one anchor, the lowest
hashed gram inside it, so equal passages always have equal anchors.  Anchors
seen once anywhere rule out most of the corpus.  The stretches around the others
are dealt to tasks by anchor, which cut them into shards, build a suffix array
of each, and look later shards up in earlier ones by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, pieces, saved, utf8
from tideline.llm.filters import BITS_PER_BITMAP, bitmaps, id_cell, probed
from tideline.llm.shingles import gram_hashes

PASSAGE = 100
GRAM = 32
ANCHOR_BITS = 28         # the table of repeated anchors is 32 MiB at most
SHARD_BYTES = 1 << 20
_PLACE_BITS = np.uint64(28)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, row, and first and last passage start (in the row) of every run with one anchor."""
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - PASSAGE + 1, 0)
    rows = np.repeat(np.arange(len(sizes)), counts)
    if not len(rows):
        return np.zeros(0, np.uint64), rows, rows, rows
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    grams = gram_hashes(data, GRAM)
    # hash above, place below: the minimum is the leftmost of the lowest
    lowest = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width, reach = PASSAGE - GRAM + 1, 1
    while 2 * reach <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < width:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    at = (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (rows[1:] != rows[:-1]))))
    last = np.concatenate((new[1:], [len(at)])) - 1
    row = rows[new]
    return grams[at[new]], row, starts[new] - offsets[row], starts[last] - offsets[row]


def _cell(grams: np.ndarray) -> np.ndarray:
    """Cell of each anchor, from its low bits: anchors are alike in the high ones, which choose them."""
    return (grams & np.uint64((1 << ANCHOR_BITS) - 1)).astype(np.int64)


def _repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bit table of the cells that more than one anchor falls on; its size is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_cell(anchors(*utf8(batch.column("text")))[0]))], ["cell"])

    cells = docs.select("text").mapInArrow(run, "cell long")
    table = np.zeros((1 << ANCHOR_BITS) // 8, np.uint8)
    for row in bitmaps(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")).toLocalIterator():
        begin = row["bucket"] * BITS_PER_BITMAP // 8
        table[begin:begin + BITS_PER_BITMAP // 8] = np.frombuffer(row["bitmap"], np.uint8)
    return table


def _suspects(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Stretches around anchors that may repeat: all passages from ``start`` to ``stop`` lie in ``stretch``."""
    names = ["doc_id", "anchor", "context", "start", "stop", "stretch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, offsets = utf8(batch.column("text"))
            grams, row, start, stop = anchors(data, offsets)
            cell = _cell(grams)
            keep = (table[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
            grams, row, start, stop = grams[keep], row[keep], start[keep], stop[keep]
            raw, base = data.tobytes(), offsets[row]
            cut = [raw[a:b] for a, b in zip((base + start).tolist(), (base + stop + PASSAGE).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(grams.view(np.int64)),
                 pa.array([hashlib.md5(c, usedforsecurity=False).digest() for c in cut], pa.binary()),
                 pa.array(start), pa.array(stop), pa.array(cut, pa.binary())], names)

    return docs.mapInArrow(run, "doc_id long, anchor long, context binary, start long, stop long, stretch binary")


def suffix_ranks(text: np.ndarray, length: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in the order of their first ``length`` bytes, and the rank of each.

    Larsson-Sadakane refinement: suffixes sorted by some bytes are sorted by
    twice as many with the ranks of their second halves, and only groups that
    are still tied are touched.  Suffixes with equal rank share ``length`` bytes.
    """
    size = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + size]
    order = np.argsort(key)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        head = rank[order]
        tied = np.flatnonzero((head == np.concatenate((head[1:], [-1]))) | (head == np.concatenate(([-1], head[:-1]))))
        if not len(tied):
            break
        suffixes = order[tied]
        # group and second rank in one number, which sorts much faster than two
        pair = head[tied] * (size + 1) + rank[np.minimum(suffixes + step, size)] + 1
        by = np.argsort(pair)
        order[tied] = suffixes[by]
        pair = pair[by]
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        rank[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        depth += step
    return order, rank[:size]


class _Shards:
    """Finds passages that occurred before, over stretches that come by anchor and then by place in the corpus."""

    def __init__(self) -> None:
        self.anchor: int | None = None
        self.before: list[np.ndarray] = []  # sorted passages of the last anchor in earlier shards

    def repeated(self, anchor: np.ndarray, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Stretch number and start in it of every passage that occurred before."""
        text = np.frombuffer(b"".join(stretches), np.uint8)
        sizes = np.array([len(s) for s in stretches])
        ends = np.cumsum(sizes)
        counts = sizes - PASSAGE + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = inside + (ends - sizes)[owner]
        _, rank = suffix_ranks(text)
        rank = rank[place]
        first = np.zeros(len(text), np.int64)
        first[rank[::-1]] = np.arange(len(place))[::-1]  # of equal ranks the last one written stays: the first occurrence
        again = first[rank] != np.arange(len(place))
        if self.before and anchor[0] == self.anchor:
            old = np.flatnonzero((anchor[owner] == self.anchor) & ~again)
            passages = self._passages(text, place[old])
            for shard in self.before:
                near = np.minimum(np.searchsorted(shard, passages), len(shard) - 1)
                again[old[shard[near] == passages]] = True
        if anchor[-1] != self.anchor:
            self.anchor, self.before = int(anchor[-1]), []
        fresh = np.flatnonzero((anchor[owner] == self.anchor) & ~again)
        if len(fresh):
            self.before.append(np.sort(self._passages(text, place[fresh])))
        return owner[again], inside[again]

    @staticmethod
    def _passages(text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Passages as fixed-width strings; a last byte keeps zeros at their end."""
        out = np.ones((len(place), PASSAGE + 1), np.uint8)
        out[:, :PASSAGE] = text[place[:, None] + np.arange(PASSAGE)]
        return out.view(f"S{PASSAGE + 1}").ravel()


def _runs(owner: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts joined: stretch, first and last start."""
    new = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1] + 1))))
    return owner[new], inside[new], inside[np.concatenate((new[1:], [len(owner)])) - 1]


def _repeats(suspects: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: starts of passages that also start earlier in the corpus."""
    place = F.struct("doc_id", "start")
    seen = suspects.groupBy(F.col("context").alias("of")).agg(
        F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # of equal stretches all but the earliest repeat as a whole
    whole = suspects.select("context", "doc_id", "start", "stop").join(seen, F.col("context") == F.col("of")).where(
        place != F.col("earliest")).select("doc_id", "start", "stop")
    # an anchor whose stretches are all equal has nothing else to compare: only the others' bytes are shuffled
    kind = F.xxhash64("context")
    several = suspects.groupBy("anchor").agg(F.min(kind).alias("low"), F.max(kind).alias("high")).where("low < high")
    mixed = probed(suspects, id_cell(F.col("anchor")), bitmaps(several.select(id_cell(F.col("anchor")).alias("cell"))),
                   "differs").where("differs")
    first = mixed.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start", "stretch")).alias("s"))
    first = first.select("anchor", "s.*").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = _Shards()
        for batch in joined(batches):
            anchor = batch.column("anchor").to_numpy()
            owner, inside = shards.repeated(anchor, batch.column("stretch").to_pylist())
            if len(owner):
                owner, start, stop = _runs(owner, inside)
                base = batch.column("start").to_numpy()[owner]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), pa.array(base + start),
                                                  pa.array(base + stop)], ["doc_id", "start", "stop"])

    return whole.unionByName(first.mapInArrow(run, "doc_id long, start long, stop long"))


def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Record batches put together to shards of about ``SHARD_BYTES``."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` without the bytes of passages that occur earlier.

    Earlier means in a document with a smaller id, or further to the front of
    the same one; passages are judged on the input and never cross documents.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the
    byte ranges taken out, end exclusive) and ``kept`` (the bytes left).  Null
    is an empty text.  Rows that repeat an id count as the same document.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    suspects = saved(_suspects(docs, _repeated_anchors(docs)), "suspects")
    found = _repeats(suspects).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_set(F.struct("start", "stop")).alias("starts"))
    found = saved(found, "repeats")
    rows = probed(docs, id_cell(F.col("doc_id")), bitmaps(found.select(id_cell(F.col("of")).alias("cell"))), "touched")
    touched = rows.where("touched").join(found.hint("merge"), F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", "text", "starts")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                raw = (text or "").encode()
                spans: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in starts or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop + PASSAGE)
                    else:
                        spans.append([start, stop + PASSAGE])
                edges = [0, *[e for s in spans for e in s], len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    layout = "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"
    raw = F.coalesce("text", F.lit("")).cast("binary")
    clean = rows.where("not touched").select(
        "doc_id", F.octet_length(raw).cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start: bigint, end: bigint>>").alias("removed"), raw.alias("kept"))
    return clean.unionByName(touched.mapInArrow(run, layout))
