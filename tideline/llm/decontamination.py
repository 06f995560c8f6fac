"""Benchmark decontamination by Wu-Manber multi-pattern search.

Benchmark items are cut into windows of consecutive words.  A shift table over
blocks of characters tells how far the search may jump at each place; where it
may not, hashes of the end and start of the stretch select the few windows to
compare with directly.  Many places of a text are searched at once with numpy.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.batches import bound_batches, free_prefix, pieces, utf8

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20  # benchmark text searched for in one pass over the documents
LANES = 8192
BREAK = 255             # never a byte of UTF-8; stands between documents

# Word bytes keep their value (A-Z in lower case), all others become a blank.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def folded_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in lower case: runs of ASCII letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split(b" ") if text else []


def _packed(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes of ``text`` from each place in ``at`` as one number."""
    out = text[at].astype(np.uint64)
    for i in range(1, size):
        out = (out << np.uint64(8)) | text[at + i]
    return out


class PatternGroup:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: list[tuple[bytes, int]]):
        self.stretch = min(len(p) for p, _ in patterns)  # characters of each pattern that the tables cover
        # the block length that keeps chance hits rare, counting about 3 bits per character of text
        wanted = math.ceil(math.log(2 * self.stretch * len(patterns), 8))
        self.block = max(1, min(8, self.stretch, wanted))
        self.head = min(8, self.stretch)
        self.bits = min(24, max(12, (len(patterns) * self.stretch).bit_length() + 2))
        heads = np.frombuffer(b"".join(p[:self.stretch] for p, _ in patterns), np.uint8)
        rows = np.arange(len(patterns)) * self.stretch
        self.shift = np.full(1 << self.bits, self.stretch - self.block + 1, np.int64)
        for at in range(self.stretch - self.block + 1):
            cells = self.cell(_packed(heads, rows + at, self.block))
            self.shift[cells] = np.minimum(self.shift[cells], self.stretch - self.block - at)
        keys = self.key(heads, rows)
        self.keys = np.unique(keys)
        self.buckets = defaultdict(list)
        for key, pattern in zip(keys.tolist(), patterns, strict=True):
            self.buckets[key].append(pattern)

    def cell(self, block: np.ndarray) -> np.ndarray:
        return (block * _MIX) >> np.uint64(64 - self.bits)

    def key(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the last block and the first characters of the stretch at each place."""
        end = _packed(text, at + self.stretch - self.block, self.block) * _MIX
        return (end ^ (end >> np.uint64(29))) + _packed(text, at, self.head)

    def search(self, text: np.ndarray, raw: bytes) -> Iterator[tuple[int, int, int]]:
        """``(start, end, pattern id)`` of every occurrence in ``text``."""
        places = len(text) - self.stretch + 1
        if places <= 0:
            return
        edges = np.linspace(0, places, min(LANES, places) + 1).astype(np.int64)
        at, stop = edges[:-1], edges[1:]
        found = []
        while len(at):
            step = self.shift[self.cell(_packed(text, at + self.stretch - self.block, self.block))]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        places = np.concatenate(found)
        keys = self.key(text, places)
        nearest = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = self.keys[nearest] == keys
        for start, key in zip(places[same].tolist(), keys[same].tolist(), strict=True):
            for pattern, number in self.buckets[key]:
                if raw.startswith(pattern, start):
                    yield start, start + len(pattern), number


@dataclass
class WindowIndex:
    """Search tables for the windows of benchmark items, and the items of each window."""

    groups: list[PatternGroup]
    owners: list[np.ndarray]
    item_ids: list[str | None]

    @classmethod
    def build(cls, items: list[tuple[object, str | None]], window: int = WINDOW_WORDS) -> WindowIndex:
        """Windows of ``(item_id, text)`` pairs; an item of fewer words is one window."""
        owners: dict[bytes, set[int]] = defaultdict(set)
        for number, (_, text) in enumerate(items):
            words = [w for w in folded_words(text) if w]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" " + b" ".join(words[i:i + window]) + b" "].add(number)
        classes = defaultdict(list)
        for number, pattern in enumerate(owners):
            # one short pattern would shorten the jumps for all, so short ones are searched apart
            classes[min(6, len(pattern).bit_length())].append((pattern, number))
        ids = [None if i is None else str(i) for i, _ in items]
        return cls([PatternGroup(p) for p in classes.values()], [np.array(sorted(o)) for o in owners.values()], ids)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each document of a batch: words, hit ``[start, end)`` word spans, and items with windows in it."""
        raw = data.tobytes()
        text = b"".join(b" " + raw[a:b] + b" \xff" for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(),
                                                                    strict=True)).translate(_FOLD)
        squeezed = np.frombuffer(text, np.uint8)
        blank = squeezed == 32
        squeezed = squeezed[~(blank & np.concatenate(([False], blank[:-1])))]
        raw = squeezed.tobytes()
        blanks = np.flatnonzero(squeezed == 32)
        ends = np.flatnonzero(squeezed == BREAK)
        first = np.searchsorted(blanks, np.concatenate(([0], ends[:-1])))
        last = np.searchsorted(blanks, ends)
        spans: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[int]] = defaultdict(set)
        for group in self.groups:
            for start, end, number in group.search(squeezed, raw):
                doc = int(np.searchsorted(ends, start))
                word = int(np.searchsorted(blanks, start)) - int(first[doc])
                spans[doc].append((word, word + raw.count(b" ", start, end) - 1))
                items[doc].update(self.owners[number].tolist())
        found = []
        for doc, words in enumerate((last - first - 1).tolist()):
            names = {self.item_ids[i] for i in items.get(doc, ())} - {None}
            found.append((words, merged(spans.get(doc, [])), sorted(names)))
        return found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining ``[start, end)`` spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """Items of the benchmark in blocks of about ``BLOCK_BYTES``; at least one block."""
    items = benchmark.select("item_id", "text").distinct()
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for block in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).collect()]


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                      T.StructField("end", T.IntegerType())]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _with_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``docs`` with the words, hit spans and items of each text as last columns; one pass per block of the benchmark."""
    bound_batches(docs.sparkSession)
    names = docs.columns
    hits = [free_prefix(docs) + name for name in _HITS.names]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema] +
                          [T.StructField(name, f.dataType, True) for name, f in zip(hits, _HITS, strict=True)])
    rows = docs
    for items in _blocks(benchmark):
        index = WindowIndex.build(items, window)

        def run(batches: Iterator[pa.RecordBatch], index: WindowIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                found = index.scan(*utf8(batch.column("text")))
                if hits[2] in batch.schema.names:  # add to what earlier blocks found
                    spans = [[(s["start"], s["end"]) for s in old] for old in batch.column(hits[1]).to_pylist()]
                    found = [(n, merged(now + old), sorted({*have, *also})) for (n, now, have), old, also
                             in zip(found, spans, batch.column(hits[2]).to_pylist(), strict=True)]
                spans = pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _ in found], pa.list_(_SPAN))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in names], pa.array([n for n, _, _ in found], pa.int64()), spans,
                     pa.array([i for _, _, i in found], pa.list_(pa.string()))], [*names, *hits])

        rows = rows.mapInArrow(run, schema)
    return rows


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where the texts of ``docs(doc_id, text)`` repeat windows of ``benchmark(item_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``spans`` (word ranges, end exclusive)
    and ``items`` (ids as strings, sorted).  Null texts have no words.  Items
    without an id count as hits but are not listed.
    """
    rows = _with_hits(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark, window)
    n_words, spans, items = rows.columns[-3:]
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return rows.select("doc_id", F.col(n_words).alias("n_words"), hit.alias("n_hit"),
                       F.col(spans).alias("spans"), F.col(items).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark window, with all their columns, whatever these are called."""
    rows = _with_hits(docs, benchmark, window)
    return rows.where(F.size(rows.columns[-2]) == 0).select(
        *[F.col(f"`{c}`") for c in docs.columns])
