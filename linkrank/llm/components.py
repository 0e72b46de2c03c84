"""Connected components of a link table, by alternating stars.

Every step rewires links towards smaller ids, so that after a number of steps
logarithmic in the longest chain each component is one star around its
smallest member.  Each step is a join and a minimum per key, written to the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import written


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a``, ``b``): the smallest id it reaches."""
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links")
    while not _all_stars(stars):
        stars = _rewire(stars.union(stars.select("b", "a")), keep_smaller=False)
        stars = _rewire(stars, keep_smaller=True)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether every id either points at one smaller id or is only pointed at."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    return ends.groupBy("id").agg(F.sum("up").alias("n"), F.min("up").alias("least")).where(
        "n > 1 or (n = 1 and least = 0)").isEmpty()


def _rewire(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Point the neighbours of every ``a`` at the smallest of them all.

    With both directions given, only neighbours larger than ``a`` move (the
    large star); with links pointing downwards, all of them and ``a`` do.
    """
    least = written(links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
    moved = links.join(least, "a")
    if keep_smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return written(moved.where("a != b").distinct(), "stars")
