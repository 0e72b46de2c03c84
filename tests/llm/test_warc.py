"""Archives read back what was written, and damaged ones say what is wrong."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest

from linkrank.llm import warc
from linkrank.session import scratch_path

#: Made-up pages: segmented and empty ones, texts that look like records, clashing column names.
LONG = "<p>é漢\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n</p>" * 900
PAGES = [(1, "http://a/x y", LONG), (2, None, LONG), (3, "http://b\r\nWARC-Type: warcinfo", "short"), (4, "u/WARC/1.1", "short"),
         (5, "u", None), (6, "u", ""), (7, "u", "WARC/1.1\r\n"), (8, "u", "\r\n\r\n"), (None, "u", "nobody's"), (9, "u", "0")]


def _digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture
def pages(spark):
    rows = [(*p, "x", 1, "y") for p in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, type string, n int, digest string")


@pytest.mark.parametrize("split_bytes", ["4096", "128m"])
def test_pages_come_back_from_archives(spark, pages, split_bytes):
    path = scratch_path(spark, "archive")
    warc.write_archives(pages, path, segment_bytes=5_000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        records = warc.read_archives(spark, path).collect()
        found = {r.page_id: r for r in warc.with_revisited(warc.read_archives(spark, path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    texts = {str(i) if i else None: html or "" for i, _, html in PAGES}
    assert len(records) == len(found) == len(PAGES) and {r.problem for r in records} == {None}
    assert {r.payload.decode() for r in records if r.type == "response"} == set(texts.values())
    holder = {"1": "2", "3": "4", "5": "6"}
    for page, text in texts.items():
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(text.encode()), _digest(text))
        assert (found[page].refers_to, found[page].problem) == (holder.get(page), None)
        assert found[page].record_type == ("revisit" if page in holder else "response")


def test_short_payloads_are_not_shared_and_repeated_rows_stay(spark, pages):
    path = scratch_path(spark, "archive")
    warc.write_archives(pages.unionByName(pages), path, min_bytes=6, segment_bytes=5_000)
    found = warc.with_revisited(warc.read_archives(spark, path)).collect()
    assert len(found) == 2 * len(PAGES)
    assert {r.page_id for r in found if r.record_type == "revisit"} == {"1"}


def test_no_record_is_missed_where_read_buffers_meet(spark):
    """Records of all lengths, so that their ends fall on every place of the reader's buffers."""
    pages = spark.range(3_000).selectExpr("id page_id", "'u' url", "concat(id, repeat('x', 61 * id % 997)) html")
    path = scratch_path(spark, "archive")
    warc.write_archives(pages.coalesce(1), path)
    assert warc.read_archives(spark, path).where("problem is null").count() == 3_000


def test_no_pages(spark, pages):
    path = scratch_path(spark, "archive")
    warc.write_archives(pages.where("false"), path)
    assert warc.read_archives(spark, path).count() == 0


def _record(kind: str, name: str, block: bytes, length: int | None = None, **fields) -> bytes:
    head = [f"warc-type: {kind}", f"WARC-Record-ID: <{name}>", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items()),
            f"Content-Length: {len(block) if length is None else length}"]
    return ("WARC/1.0\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up archive: one gzip member a record, bytes that are no UTF-8, segments out of order, three kinds of damage."""
    http = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    body = b"\xff\x00\r\n\r\n\xfe" * 3
    framed = b"5;note=1\r\n" + body[:5] + b"\r\nA\r\n" + body[5:15] + b"\r\n" + b"3\r\n" + body[15:18] + b"\r\n0\r\n\r\n"
    first = (http + framed)[:60], (http + framed)[60:]
    records = [
        _record("warcinfo", "info", b"software: x"),
        _record("continuation", "b2", first[1], WARC_Segment_Origin_ID="<b>", WARC_Segment_Number=2,
                WARC_Segment_Total_Length=len(http + framed)),
        _record("response", "b", first[0], WARC_Segment_Number=1, WARC_Target_URI="http://b"),
        _record("response", "plain", b"HTTP/1.0 200 OK\r\n\r\nplain"),
        _record("response", "broken", http + b"zz\r\nabc\r\n0\r\n\r\n"),
        _record("response", "lost", b"HTTP/1.1 200 OK\r\n\r\nabc", WARC_Segment_Number=1),
        _record("response", "cut", b"HTTP/1.1 200 OK\r\n\r\nabc", length=500)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path), "1.0").collect()}
    assert {k: r.problem for k, r in found.items() if r.problem} == {
        "<broken>": "bad_chunks", "<lost>": "segments_missing", "<cut>": "cut_short"}
    assert {k: bytes(r.payload) for k, r in found.items() if not r.problem} == {
        "<info>": b"software: x", "<b>": body[:18], "<plain>": b"plain"}
    assert found["<b>"].url == "http://b"
