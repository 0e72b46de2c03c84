"""Word counts as ``(word,count)`` text lines, with the word unescaped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_line(word="word", n="n") -> F.Column:
    """``(word,n)``; commas and parentheses inside the word are kept as they are."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(n).cast("string"), F.lit(")"))


def count_lines(counts: DataFrame) -> DataFrame:
    """One ``line`` per word."""
    return counts.select(count_line().alias("line"))


def write_counts(counts: DataFrame, path: str) -> None:
    """Write ``(word,count)`` lines; fails if the folder exists."""
    count_lines(counts).write.mode("errorifexists").text(path)
