"""Web archives: exact round trips, revisits, and archives with damaged records."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tideline.llm.warc import page_of, read_archives, read_members, write_archives

SCHEMA = "page_id long, url string, html string, digest string, size int"


def _digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    # made-up pages: equal, empty, null and long payloads, line breaks in a url, clashing extra columns
    html = ["<p>tide</p>", "<p>tide</p>", "", None, "<p>moor\r\n\r\n</p>", "é" * 700_000, "<p>tide</p>", "<b>quay</b>"]
    rows = [(i, [f"http://a.example/{i}", None, "x\r\nWARC-Type: none"][i % 3], h, "x", 0) for i, h in enumerate(html)]
    return spark.createDataFrame([*rows, (None, "u", "<p>tide</p>", "x", 0), (None, "u", "<i>buoy</i>", "x", 0)],
                                 SCHEMA).repartition(3)


@pytest.mark.parametrize(("least_bytes", "archive_bytes"), [(0, 1 << 30), (5, 1)])
def test_round_trip(spark, pages, tmp_path, least_bytes, archive_bytes):
    files = write_archives(pages, str(tmp_path / "archives"), least_bytes, archive_bytes)
    found = read_archives(files).select(page_of("record_id").alias("page"), page_of("refers_to").alias("to"), "*").collect()
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    assert files.count() == (10 if archive_bytes == 1 else 3)
    assert all(r.problem is None for r in found)
    want = []
    for page, payload in rows:
        same = max((p for p, other in rows if other == payload and p is not None), default=None)
        to = same if len(payload) >= least_bytes and same != page else None
        want.append((page, to, "response" if to is None else "revisit", len(payload), _digest(payload),
                     payload if to is None else None))
    assert sorted(map(repr, want)) == sorted(
        repr((r.page, r.to, r.record_type, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload != b"" else b""))
        for r in found)


def test_no_pages(spark, tmp_path):
    files = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert read_archives(files).collect() == []


def _member(text, size=None):
    return gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(text) if size is None else size, text))


def test_damaged_records():
    # made-up archive with deliberately damaged records between sound ones
    noise = random.Random(12).randbytes(3_000_000)
    parts = [_member(b"one"), _member(b"two", 2), _member(b"three", 9), b"\x1f\x8b\x08 not gzip" + b"\0" * 2_000_000, _member(noise),
             gzip.compress(b"no header"), _member(b"four"), _member(b"five")[:-6]]
    found = [(block, problem) for _, _, block, problem in read_members(io.BytesIO(b"".join(parts)))]
    assert found == [(b"one", None), (b"tw", "wrong length"), (b"three\r\n\r\n", "wrong length"), (b"", "unreadable"), (noise, None),
                     (b"", "unreadable"), (b"four", None), (b"five", "cut short")]


def test_changed_payload_is_noticed(spark, pages, tmp_path):
    folder = tmp_path / "changed"
    files = write_archives(pages.where("page_id = 7"), str(folder)).collect()
    path = folder / files[0].file.rsplit("/", 1)[1]
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"quay", b"keel")))
    assert [r.problem for r in read_archives(spark.createDataFrame(files)).collect()] == ["wrong digest"]
