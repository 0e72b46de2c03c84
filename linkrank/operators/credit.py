"""Who added the links that stand at a cutoff, and how much rank they pass on.

A standing link was added by the first revision of the unbroken run of its
page's revisions that all have it.  Each revision starts runs for the links that
the one before did not have, so the last start of a standing link is the one
looked for: a maximum per link, with no window over a link's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.links import exact_links
from linkrank.operators.feed import before_cutoff
from linkrank.operators.graph import counted_revisions, edge_list
from linkrank.operators.sequence import with_neighbours


def link_starts(revisions: DataFrame, cutoff_ms: int) -> DataFrame:
    """``src, dst, ts_ms, editor``: revisions before the cutoff that link to ``dst`` where the previous one did not.

    Of a page's revisions at one time, the one with the greatest ``rev_id``,
    then links, then editor counts.
    """
    revs = with_neighbours(counted_revisions(before_cutoff(revisions, cutoff_ms), "editor"), "title", ["ts_ms"],
                           ["link_set"], nxt=False)
    before = F.coalesce("prev.link_set", F.array().cast("array<string>"))
    return revs.select(F.col("title").alias("src"), F.explode(F.array_except("link_set", before)).alias("dst"), "ts_ms",
                       "editor")


def link_credit(revisions: DataFrame, graph: DataFrame, ranks: DataFrame, cutoff_ms: int) -> DataFrame:
    """``editor, n_links, rank_passed`` for every editor who added a link standing at the cutoff.

    ``graph`` is the cleaned graph at the cutoff and ``ranks`` its ranks; a link
    passes its page's rank divided by the page's links.  Editors without a name
    share one row with a null ``editor``.
    """
    shares = graph.join(ranks, "title").select(
        F.col("title").alias("src"), F.explode("links").alias("dst"), (F.col("rank") / F.size("links")).alias("share"))
    links = link_starts(revisions, cutoff_ms).unionByName(shares, allowMissingColumns=True).groupBy("src", "dst").agg(
        F.max(F.when(F.col("ts_ms").isNotNull(), F.struct("ts_ms", "editor"))).alias("start"),
        F.max("share").alias("share")).where("share is not null")
    return links.groupBy("start.editor").agg(F.count("*").alias("n_links"), F.sum("share").alias("rank_passed"))
