"""Column functions: strict times, tokenisers, link rules, number parsing."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkrank.functions import (exact_links, format_iso_utc, parse_decimal, parse_int32,
                                parse_iso_ms, space_tokens, substring_links, whitespace_tokens)
from linkrank.functions.tokens import single_whitespace_split

TIMES = [
    ("2008-03-01T13:00:00Z", 1204376400000),
    ("2008-03-01T13:00:00+01:00", 1204372800000),
    ("2008-03-01T13:00:00-05:30", 1204396200000),
    ("1970-01-01T00:00:00Z", 0),
    ("1969-12-31T23:59:59Z", -1000),
    ("2008-03-01", None),
    ("2008-03-01T13:00:00", None),
    ("not-a-date", None),
    ("2008-03-01T13:00:00+0100", None),
    ("2008-03-01T13:00:00.123Z", None),
    ("2008-02-30T00:00:00Z", None),
    ("2008-03-01T13:00:00Zjunk", None),
    ("", None),
    (None, None),
]


def test_parse_iso_ms(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(parse_iso_ms("t")).collect()]
    assert got == [ms for _, ms in TIMES]


def test_format_iso_utc_drops_millis_in_any_zone(spark):
    df = spark.createDataFrame([(1204376400999,), (0,), (-1,)], "ms bigint")
    got = [r[0] for r in df.select(format_iso_utc("ms")).collect()]
    assert got == ["2008-03-01T13:00:00Z", "1970-01-01T00:00:00Z", "1969-12-31T23:59:59Z"]


def test_format_then_parse_truncates_to_second(spark):
    df = spark.createDataFrame([(1204372800123,), (1167609599999,)], "ms bigint")
    back = df.select((F.col("ms") - F.col("ms") % 1000).alias("want"),
                     parse_iso_ms(format_iso_utc("ms")).alias("got")).collect()
    assert all(r.want == r.got for r in back)


WORDS = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("b  ", ["b"]),
    ("", [""]),
    ("   ", []),
    ("A a,", ["A", "a,"]),
    ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
]


def test_space_tokens(spark):
    df = spark.createDataFrame([(w,) for w, _ in WORDS], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [t for _, t in WORDS]


def test_whitespace_tokens(spark):
    rows = [("MAIN  a\tb \r",), ("",), ("   ",), ("a b c",), ("x\x0by\x0cz",)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(whitespace_tokens("line")).collect()]
    assert got == [["MAIN", "a", "b"], [], [], ["a b", "c"], ["x", "y", "z"]]


def test_single_whitespace_split_keeps_positions(spark):
    df = spark.createDataFrame([("REVISION 1  T",), ("REVISION 1 2 T ts  ",)], "h string")
    got = [r[0] for r in df.select(single_whitespace_split("h")).collect()]
    assert got == [["REVISION", "1", "", "T"], ["REVISION", "1", "2", "T", "ts"]]


LINKS = [
    ("T", ["Category", "Cat"], ["Category", "Cat"], ["Category"]),
    ("T", ["Cat", "Category"], ["Cat", "Category"], ["Cat", "Category"]),
    ("T", ["360", "1999"], ["360", "1999"], ["1999"]),
    ("Cats", ["Cats", "Cat"], ["Cat"], ["Cat"]),
    ("T", ["B", "b", "B"], ["B", "b"], ["B", "b"]),
    ("T", ["B", "C"], ["B", "C"], ["B", "C"]),
    ("T", [], [], []),
]


def test_link_rules(spark):
    df = spark.createDataFrame([(t, ls, 1136073600000) for t, ls, _, _ in LINKS],
                               "title string, links array<string>, ts_ms bigint")
    got = df.select(exact_links("links", "title").alias("e"),
                    substring_links("links", "title", "ts_ms").alias("s")).collect()
    assert [r.e for r in got] == [e for _, _, e, _ in LINKS]
    assert [r.s for r in got] == [s for _, _, _, s in LINKS]


def test_substring_rule_without_time(spark):
    df = spark.createDataFrame([("T", ["360", "36"], None)],
                               "title string, links array<string>, ts_ms bigint")
    assert df.select(substring_links("links", "title", "ts_ms")).first()[0] == ["360"]


def test_numbers(spark):
    rows = [("0.575",), ("-1.5e3",), (".5",), ("7",), ("NaN",), ("abc",), ("",), ("1,5",),
            ("1e999",), ("Infinity",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [0.575, -1500.0, 0.5, 7.0, None, None, None, None, None, None]
    ints = spark.createDataFrame([("10",), (" 5",), ("2.5",), ("2147483648",), ("-2",), ("+3",)], "t string")
    assert [r[0] for r in ints.select(parse_int32("t")).collect()] == [10, None, None, None, -2, 3]
