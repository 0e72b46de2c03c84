"""Revision dumps: record assembly, parsing, quarantine and text-file reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkrank.plans import jobs
from linkrank.sources import dump
from linkrank.sources.text import read_text_lines

# An invented dump exercising the awkward cases: a stray MAIN before the
# first header, a record without MAIN, a bare MAIN, two MAIN lines, a
# short header, an indented tag, a REVISIONS look-alike, CRLF endings and a
# comment that mentions the tags.
FILE_A = [
    "MAIN Stray",
    "REVISION 1 10 A 2006-01-01T00:00:00Z u 1",
    "CATEGORY",
    "COMMENT talks about MAIN and REVISION",
    "MAIN B  C\tA B",
    "",
    "REVISION 2 11 B 2006-02-01T00:00:00Z u 1",
    " MAIN Indented",
    "TEXTDATA 1",
    "",
    "REVISION 3 12 C 2006-03-01T00:00:00Z u 1\r",
    "MAIN\r",
    "MAIN X\r",
    "\r",
    "REVISION 4 13 D",
    "MAIN A",
    "REVISIONS 9 9 Z 2006-01-01T00:00:00Z",
    "MAINLY Q",
    "REVISION 5 14 E 2006-02-30T00:00:00Z u 1",
    "MAIN A",
]
FILE_B = [
    "REVISION 6 15 F 1970-01-01T00:00:00Z u 1",
    "MAIN A",
    "REVISION 7 16 G 2006-05-01T00:00:00+02:00 u 1",
    "MAIN A A G H",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("a.txt", i + 1, s) for i, s in enumerate(FILE_A)]
    rows += [("b.txt", i + 1, s) for i, s in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _records(df):
    return sorted((r.source_file, r.line_no, r.header, r.main) for r in df.collect())


def test_records(lines):
    got = _records(dump.revision_records(lines))
    assert got == [
        ("a.txt", 2, "REVISION 1 10 A 2006-01-01T00:00:00Z u 1", "MAIN B  C\tA B"),
        ("a.txt", 7, "REVISION 2 11 B 2006-02-01T00:00:00Z u 1", None),
        ("a.txt", 11, "REVISION 3 12 C 2006-03-01T00:00:00Z u 1", "MAIN"),
        ("a.txt", 15, "REVISION 4 13 D", "MAIN A"),
        ("a.txt", 19, "REVISION 5 14 E 2006-02-30T00:00:00Z u 1", "MAIN A"),
        ("b.txt", 1, "REVISION 6 15 F 1970-01-01T00:00:00Z u 1", "MAIN A"),
        ("b.txt", 3, "REVISION 7 16 G 2006-05-01T00:00:00+02:00 u 1", "MAIN A A G H"),
    ]


@pytest.mark.parametrize("block", [1, 2, 3, 5])
def test_records_do_not_depend_on_blocks(lines, block):
    assert _records(dump.revision_records(lines, block)) == _records(dump.revision_records(lines))


def test_parse(lines):
    got = sorted(tuple(r) for r in dump.parse_revision_dump(lines).collect())
    assert got == [
        ("a.txt", 2, 10, "A", 1136073600000, ["B", "C", "A", "B"]),
        ("a.txt", 11, 12, "C", 1141171200000, []),
        ("a.txt", 19, 14, "E", None, ["A"]),
        ("b.txt", 1, 15, "F", 0, ["A"]),
        ("b.txt", 3, 16, "G", 1146434400000, ["A", "A", "G", "H"]),
    ]


def test_quarantine(lines):
    got = sorted(tuple(r) for r in dump.quarantine_reasons(lines).collect())
    assert got == [("a.txt", 1, "orphan_lines"), ("a.txt", 7, "no_main"),
                   ("a.txt", 11, "extra_main"), ("a.txt", 15, "short_header"),
                   ("a.txt", 19, "bad_timestamp"), ("b.txt", 1, "not_positive")]


def test_text_files_across_splits(spark, lines, scratch):
    """Dump files read as text with tiny splits give the same records."""
    from linkrank.sources.text import write_files_by_name

    write_files_by_name(lines, f"{scratch}/dump")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        assert spark.read.text(f"{scratch}/dump").rdd.getNumPartitions() > 4
        back = read_text_lines(spark, f"{scratch}/dump")
        # Written with LF after each line, a stored trailing CR reads as a CRLF ending.
        want = sorted((r.source_file, r.line_no, r.line.removesuffix("\r"))
                      for r in lines.collect())
        got = sorted((r.source_file, r.line_no, r.line) for r in back.collect())
        assert got == want
        assert _records(dump.revision_records(back)) == _records(dump.revision_records(lines))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_line_endings(spark, scratch):
    path = f"{scratch}/crlf.txt"
    with open(path, "wb") as f:
        f.write(b"one\r\ntwo\rthree\nlast")
    got = [(r.line_no, r.line) for r in read_text_lines(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "one"), (2, "two"), (3, "three"), (4, "last")]


def test_rank_dump_job(spark, lines, scratch):
    with pytest.raises(ValueError):
        jobs.rank_dump(spark, lines, f"{scratch}/x", 0, "2007-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        jobs.rank_dump(spark, lines, f"{scratch}/x", 1, "2007-01-01")
    out = f"{scratch}/ranks"
    ranks = {r.title: r.rank for r in jobs.rank_dump(spark, lines, out, 1,
                                                     "2007-01-01T00:00:00Z").collect()}
    # A -> B, C; C has a bare MAIN; G -> A, H.
    assert ranks == pytest.approx({"A": 0.15 + 0.85 * 0.5, "B": 0.575, "C": 0.575,
                                   "G": 0.15, "H": 0.575})
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text[0].startswith("A\t ")
    with pytest.raises(FileExistsError):
        jobs.rank_dump(spark, lines, out, 1, "2007-01-01T00:00:00Z")
