"""Web archives (WARC 1.1): one gzip member per record, written and read in sequence.

Equal payloads are stored once: the other records revisit the one that has it.
The reader inflates each member piece by piece, frames the record by its stated
length and checks its digests, so one damaged record costs no other.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.batches import BYTES_PER_PIECE, ROWS_PER_BATCH, bound_batches, saved
from tideline.llm.filters import bitmaps, id_cell, probed

ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
_MEMBER = b"\x1f\x8b\x08"
_BREAK = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([
    ("file", pa.string()), ("byte_offset", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("url", pa.string()), ("refers_to", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()), ("problem", pa.string())])


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a URI or an absolute path names."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _record(row: dict, date: str) -> bytes:
    """One page as a record: a response with its payload, or a revisit without."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": _page_uri(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _BREAK) + deflate.flush()


def _with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with the size and digest of their payload and, for revisits, the page they refer to.

    Only digests are shuffled to find repeated payloads.  After that only pages
    that a filter of the repeated digests lets through move.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest"))
    repeated = saved(rows.where(F.col("size") >= least_bytes).groupBy(F.col("digest").alias("of")).agg(
        F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    cells = bitmaps(repeated.select(id_cell(F.xxhash64("of")).alias("cell")))
    rows = probed(rows, id_cell(F.xxhash64("digest")), cells, "suspect")
    columns = ["page_id", "url", "size", "digest"]
    alone = rows.where("not suspect").select(*columns, "payload", F.lit(None).cast("long").alias("refers_to"))
    other = F.when(~F.equal_null("page_id", "kept"), F.col("kept"))
    met = rows.where("suspect").join(repeated.hint("merge"), F.col("digest") == F.col("of"), "left")
    return alone.unionByName(met.select(*columns, F.when(other.isNull(), F.col("payload")).alias("payload"),
                                        other.alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to ``folder`` as WARC files of about ``archive_bytes``.

    Of pages with equal html of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` is stored as a response and the others revisit it;
    null html is empty, and a page without an id revisits those that have one.
    ``folder`` must be reachable by all executors.  Returns the files written:
    ``file, records``.  Read the archives by this list: a task that was lost
    may leave other files behind.  An empty table writes no file.
    """
    bound_batches(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        out, name, records = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for row in (one for at in range(batch.num_rows) for one in batch.slice(at, 1).to_pylist()):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                out.write(_record(row, date))
                records += 1
                if out.tell() >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return saved(_with_revisits(pages, least_bytes).mapInArrow(run, "file string, records long"), "archives")


def _next_member(file: BinaryIO, raw: bytes, at: int) -> tuple[bytes, int]:
    """Skip damaged bytes up to what looks like the start of a gzip member."""
    raw, at = raw[1:], at + 1
    while (found := raw.find(_MEMBER)) < 0:
        more = file.read(CHUNK)
        if not more:
            return b"", at
        at += max(0, len(raw) - 2)
        raw = raw[-2:] + more
    return raw[found:], at + found


def read_members(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes, str | None]]:
    """Offset, header fields, block and problem of every record of an archive.

    A problem is ``unreadable`` (not a gzip member that begins with a WARC
    header), ``cut short`` or ``wrong length``.  What follows is still read.
    """
    raw, at, lost = file.read(CHUNK), 0, False
    while raw:
        start, member, content, fields, size, problem = at, zlib.decompressobj(wbits=31), bytearray(), {}, None, None
        while not member.eof and problem is None:
            raw = raw or file.read(CHUNK)
            try:
                piece = member.decompress(raw, CHUNK)
            except zlib.error:
                problem = "unreadable"
                raw, at = _next_member(file, raw, at)
                break
            rest = member.unused_data if member.eof else member.unconsumed_tail
            if not (raw or piece or member.eof):
                problem = "cut short"
            at += len(raw) - len(rest)
            raw = rest
            content += piece
            if size is None and (end := content.find(_BREAK)) >= 0:
                first, *lines = content[:end].decode("utf-8", "replace").split("\r\n")
                fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
                stated = fields.get("content-length", "")
                size = int(stated) if first.startswith("WARC/") and stated.isdecimal() else -1
                del content[:end + len(_BREAK)]
            if size is not None:
                del content[max(size, 0) + len(_BREAK) + 1:]  # an overlong record need not be kept to be noticed
        raw = raw or file.read(CHUNK)
        if problem is None and (size is None or size < 0):
            problem = "unreadable"
        if problem is None and (len(content) != size + len(_BREAK) or not content.endswith(_BREAK)):
            problem = "wrong length"
        if problem != "unreadable" or not lost:
            yield start, fields, bytes(content[:max(size or 0, 0)]), problem
        lost = problem == "unreadable"


def _read_record(file: str, offset: int, fields: dict[str, str], block: bytes, problem: str | None) -> tuple:
    """A row of ``RECORD``."""
    kind, payload = fields.get("warc-type"), block
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size, digest = len(block), stated
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(_BREAK)
        size = len(payload)
        if kind == "revisit":  # the payload is elsewhere; its size is in the headers of the answer
            sizes = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            size, payload = int(sizes[0]) if sizes else None, None
    if payload is not None:
        digest = _digest(payload)
    whole = fields.get("warc-block-digest", "").removeprefix("sha1:")
    if problem is None and (stated not in (None, digest) or whole not in ("", _digest(block))):
        problem = "wrong digest"
    return (file, offset, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
            fields.get("warc-date"), size, digest, payload, problem)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``files(file)``, each read by one task from start to end.

    Columns are those of ``RECORD``.  ``payload_digest`` is computed from the
    payload, or for revisits taken from the header; ``payload`` is null for
    revisits, and for all if ``payloads`` is false.  ``problem`` is null for
    sound records, else one of ``read_members`` or ``wrong digest``.
    """
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), RECORD, strict=True)],
                                          schema=RECORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for names in batches for name in names.column("file").to_pylist()):
            store, path = _store(file)
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for record in read_members(stream):
                    row = _read_record(file, *record)
                    rows.append(row if payloads else (*row[:-2], None, row[-1]))
                    held += len(row[-2] or b"") if payloads else 0
                    if held >= BYTES_PER_PIECE or len(rows) >= ROWS_PER_BATCH:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    schema = ("file string, byte_offset long, record_type string, record_id string, url string, refers_to string, "
              "date string, payload_bytes long, payload_digest string, payload binary, problem string")
    return files.select("file").repartitionByRange(max(1, files.count()), "file").mapInArrow(run, schema)


def page_of(uri: str) -> Column:
    """The ``page_id`` that a column with the id of a record written by ``write_archives`` names."""
    return F.regexp_extract(uri, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long")
