"""Page rank by topic: how much rank the pages of each category hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import exact_links
from linkrank.operators import ranking
from linkrank.operators.feed import before_cutoff, snapshot_candidates
from linkrank.session import written


def category_ranks(revisions: DataFrame, cutoff_ms: int, iterations: int) -> DataFrame:
    """``category, n_pages, total_rank`` at a cutoff.

    ``revisions`` is ``title, rev_id, ts_ms, links, categories``.  The current
    revision of a page is its latest one; ties go to the greatest ``rev_id``,
    then links, then categories.  A page counts in full in each of its
    categories, once each.  Pages without categories take part in the ranking
    but count nowhere.
    """
    best = F.max(F.struct("ts_ms", "rev_id", "links", "categories")).alias("best")
    current = before_cutoff(snapshot_candidates(revisions), cutoff_ms).groupBy("title").agg(best).select(
        "title", exact_links("best.links", "title").alias("links"), F.array_distinct("best.categories").alias("categories"))
    current = written(current, "categorised-pages")
    ranks = ranking.pagerank(current.select("title", "links"), iterations)
    return (current.select("title", F.explode("categories").alias("category")).join(ranks, "title")
            .groupBy("category").agg(F.count("*").alias("n_pages"), F.sum("rank").alias("total_rank")))
