"""Token ids in training order, as binary shards of fixed stride.

Texts are tokenized once and packed into sequences of equal length.  A keyed
Feistel permutation gives every sequence its place in the training order: the
order is random, needs no sort of the corpus, and is the same on every rerun.
Each task then writes whole shards, so a reader can seek to any sequence and go
on from there.
"""

from __future__ import annotations

import base64
import functools
import os
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.batches import bound_batches, pieces, saved

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096
MOST_TASKS = 10_000  # that write shards; each then writes a range of them
END_OF_TEXT = 50256
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
KEY = 0x5EED
ROUNDS = 4

# How the vocabulary's texts were split before byte pairs were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MEMORY = 200_000  # words whose ids a Python worker remembers at a time, about 26 MB


def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _compressed(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _restored(blob: pa.BinaryScalar, size: int) -> pa.Buffer:
    return pa.Codec("zstd").decompress(blob.as_buffer(), size)


class _Unsplittable(Exception):
    """White space before a blank: the blank may belong to the token before it."""


class _WordIds(dict):
    """Ids of words with the blank before them, made when first asked for."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _Unsplittable
        if len(self) >= _MEMORY:
            self.clear()
        ids = self[word] = array("H", self.encoding.encode_ordinary(" " + word)).tobytes()
        return ids


class Tokenizer:
    """Byte-pair token ids of texts, as little-endian 16-bit numbers.

    A token never reaches from a visible character over the blank after it, so
    a text can be encoded word by word, and words repeat.
    """

    def __init__(self, vocabulary: bytes):
        self.encoding = _encoding(vocabulary)
        self.words = _WordIds(self.encoding)

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return array("H", self.encoding.encode_ordinary(first)).tobytes() + b"".join(
                    map(self.words.__getitem__, words))
            except _Unsplittable:
                pass
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


@functools.cache
def tokenizer(vocabulary: bytes) -> Tokenizer:
    """One tokenizer per Python process, so that tasks after the first find its words known."""
    return Tokenizer(vocabulary)


def _vocabulary_bytes(path: str | None) -> bytes:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as file:
        return file.read()


def packed_sequences(docs: DataFrame, vocabulary: bytes, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``part, place, n_tokens, doc_ids, blob``: the texts as sequences of ``tokens`` ids, compressed.

    Each text is followed by an end-of-text id and runs on into the next
    sequence.  Every task fills its sequences from its own rows; only its last
    one may be padded, with end-of-text ids.  Null and empty texts add nothing.
    """
    bound_batches(docs.sparkSession)
    width = 2 * tokens
    end = np.array([END_OF_TEXT], "<u2").tobytes()
    schema = pa.schema([("part", pa.int64()), ("place", pa.int64()), ("n_tokens", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("blob", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = tokenizer(vocabulary).encode, TaskContext.get().partitionId(), 0
        held, ids = bytearray(), []

        def row(data: bytes, filled: int) -> tuple:
            return part, place, filled // 2, list(ids), _compressed(data)

        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if not text:
                    continue
                held += encode(text) + end
                ids.append(doc_id)
                start = 0
                while len(held) - start >= width:
                    rows.append(row(bytes(held[start:start + width]), width))
                    start += width
                    place += 1
                    ids = [doc_id] if len(held) > start else []
                del held[:start]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True) if rows else [()] * 5, schema, strict=True)],
                schema=schema)
        if held:
            last = row(bytes(held) + end * (tokens - len(held) // 2), len(held))
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(last, schema, strict=True)],
                                             schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "part long, place long, n_tokens int, doc_ids array<long>, blob binary")


def permuted(index: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """A keyed permutation of ``0 .. total - 1`` applied to ``index``.

    A Feistel network permutes the next power of four; whatever falls outside
    the range is sent through again until it lands inside (cycle-walking).
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * (2 * turn + 1) + turn) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _target(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def write_shards(docs: DataFrame, folder: str, vocabulary_path: str | None = None, tokens: int = SEQUENCE_TOKENS,
                 shard_sequences: int = SHARD_SEQUENCES, key: int = KEY) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and write the ids to ``folder`` in training order.

    ``folder`` must be reachable by all executors.  Shard ``i`` is the file
    ``shard-<i>.bin`` with the sequences ``i * shard_sequences`` and on, each
    ``tokens`` little-endian 16-bit ids.  Returns one row per sequence:
    ``slot`` (its place in the order), ``shard``, ``byte_offset``, ``n_tokens``
    without padding, and ``doc_ids``, the documents it holds a part of.  All
    shards are complete when this returns, and the result is read from an index
    saved after them.  A task that runs again replaces its files with equal ones.
    An empty table writes no file.
    """
    rows = saved(packed_sequences(docs, _vocabulary_bytes(vocabulary_path), tokens), "sequences")
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row per task that packed texts
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("part").alias("of"), F.coalesce(before, F.lit(0)).alias("first"))
    total = rows.count()
    shards = -(-total // shard_sequences)
    width = 2 * tokens

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, key))

    placed = rows.join(F.broadcast(parts), F.col("part") == F.col("of")).withColumn("slot", slot(F.col("first") + F.col("place")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _target(folder)
        store.create_dir(path, recursive=True)
        attempt, current, out, temporary = uuid.uuid4().hex, None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(temporary, f"{path}/shard-{current:06d}.bin")

        for batch in batches:
            for shard, blob in zip(batch.column("shard").to_pylist(), batch.column("blob"), strict=True):
                if shard != current:
                    finish()
                    current, temporary = shard, f"{path}/.shard-{shard:06d}-{attempt}"
                    out = store.open_output_stream(temporary)
                out.write(_restored(blob, width))
            yield batch.drop_columns(["blob"])
        finish()

    # each task writes a range of whole shards one after the other, in slot order
    tasks = max(1, min(shards, MOST_TASKS))
    return saved(placed.select("slot", "shard", (F.col("slot") % shard_sequences * width).alias("byte_offset"), "n_tokens",
                         "doc_ids", "blob").repartitionById(tasks, F.floor(F.col("shard") * tasks / max(1, shards)).cast("int")
                                                            ).sortWithinPartitions("slot").mapInArrow(
        run, "slot long, shard long, byte_offset long, n_tokens int, doc_ids array<long>"), "shard-index")


def read_sequence(folder: str, slot: int, tokens: int = SEQUENCE_TOKENS,
                  shard_sequences: int = SHARD_SEQUENCES) -> np.ndarray:
    """The token ids at one place of the training order, read by seeking."""
    store, path = _target(folder)
    with store.open_input_file(f"{path}/shard-{slot // shard_sequences:06d}.bin") as file:
        return np.frombuffer(file.read_at(2 * tokens, slot % shard_sequences * 2 * tokens), "<u2")
