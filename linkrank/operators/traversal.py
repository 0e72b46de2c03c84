"""Walking and scoring the link graph edge by edge: click distances, hubs and authorities.

Both keep the edges in place, hash-partitioned by the end that the walk starts
from, and move only what changed: the newest pages, or one score per page.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import edge_list
from linkrank.session import checkpoint_dir, checkpointed, scratch_path, shuffle_partitions, written

#: Steps of scores computed in one job; the scores are rescaled and stored after each.
STEPS_PER_JOB = 3


def _edges_by(edges: DataFrame, end: str) -> DataFrame:
    """The edges partitioned and sorted by one end, kept where they are."""
    return (edges.repartition(shuffle_partitions(edges.sparkSession), end).sortWithinPartitions(end)
            .persist(StorageLevel.MEMORY_AND_DISK))


def titles(graph: DataFrame) -> DataFrame:
    """Every page and link target once."""
    return graph.select(F.explode(F.concat(F.array("title"), "links")).alias("title")).distinct()


def click_distances(graph: DataFrame, start: str) -> DataFrame:
    """``title, clicks``: links to follow from page ``start``, for every page and link target.

    ``clicks`` is null where no path leads, and everywhere if ``start`` is in no
    link and has no page.  Each step follows the links of the pages found last,
    and the search ends when it finds no more, however long the paths are.  The
    pages of each step are stored as a part of one table, so an executor's loss
    costs one step and the plans do not grow.
    """
    spark = graph.sparkSession
    graph = written(graph.select("title", "links"), "graph")
    edges = _edges_by(edge_list(graph).select("src", "dst"), "src")
    vertices = written(titles(graph), "vertices")
    table = scratch_path(spark, "clicks")
    found = lambda: spark.read.schema("title string, clicks int").parquet(table)
    newest = vertices.where(F.col("title") == start)
    clicks = 0
    while True:
        part = f"{table}/clicks={clicks}"
        newest.select("title").write.parquet(part)
        newest = spark.read.schema("title string").parquet(part)
        if newest.isEmpty():
            break
        ahead = written(edges.join(newest.withColumnRenamed("title", "src"), "src", "left_semi").select(
            F.col("dst").alias("title")).distinct(), "ahead")
        # Only the pages ahead are looked up, so the table found so far is not shuffled for a few of them.
        seen = found().join(ahead, "title", "left_semi").select("title")
        newest = ahead.join(seen, "title", "left_anti")
        clicks += 1
    edges.unpersist()
    return vertices.join(found(), "title", "left").select("title", "clicks")


def _rescaled(scores: DataFrame, column: str) -> DataFrame:
    """Scores divided by the root of the sum of their squares, stored."""
    scores = checkpointed(scores)
    norm = scores.agg(F.sqrt(F.sum(F.col(column) * F.col(column))).alias("norm")).first()["norm"]
    return scores.withColumn(column, F.col(column) / F.lit(norm or 1.0))


def hubs_and_authorities(graph: DataFrame, steps: int = 20) -> DataFrame:
    """``title, hub, authority`` of every page and link target after ``steps`` steps.

    A step sets each page's authority to the sum of the hub scores of the pages
    linking to it, then its hub score to the sum of the authorities it links to.
    Hub scores start at 1; the squares of each column add up to 1.  Scaling all
    scores of a kind changes no later ratio, so it is done once a job, which
    keeps the numbers in range.  Pages without out-links have hub 0, those
    without in-links authority 0.
    """
    checkpoint_dir(graph.sparkSession)
    graph = written(graph.select("title", "links"), "graph")
    edges = edge_list(graph).select("src", "dst")
    by_src, by_dst = _edges_by(edges, "src"), _edges_by(edges, "dst")
    by_src.count(), by_dst.count()  # partitioning is known once they are stored
    hubs = by_src.select("src").distinct().withColumn("hub", F.lit(1.0))
    authorities = None
    for step in range(1, steps + 1):
        authorities = by_src.join(hubs, "src").groupBy("dst").agg(F.sum("hub").alias("authority"))
        if step == steps:
            authorities = _rescaled(authorities, "authority")
        hubs = by_dst.join(authorities, "dst").groupBy("src").agg(F.sum("authority").alias("hub"))
        if step == steps or step % STEPS_PER_JOB == 0:
            hubs = _rescaled(hubs, "hub")
    scores = (titles(graph).join(hubs.withColumnRenamed("src", "title"), "title", "left")
              .join(authorities.withColumnRenamed("dst", "title"), "title", "left"))
    scores = checkpointed(scores.select("title", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("hub", "authority")]))
    by_src.unpersist(), by_dst.unpersist()
    return scores
