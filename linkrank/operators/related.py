"""Pages that are linked alongside each other, as see-also suggestions.

Two targets are related by every page that links to both.  A page with ``d``
links relates ``d * d`` pairs, far more than can be moved between tasks.  So
``related_pages`` moves lists, not pairs: targets are numbered and dealt into
``GROUPS`` groups, and each group receives every list that has a link into it,
once.  A link is thus moved ``GROUPS`` times at most, however long its list.
Pairs exist only inside a task, which counts one target after another
and keeps the best.  The lists of a group that receives very many links, as when
all pages link to one of its targets, are cut into parts for tasks of their own.

``common_links`` counts all pairs and returns each of them.  Lists are cut into blocks of
``BLOCK_LINKS`` links there, and each pair of blocks is a row of its own; those of long
lists are dealt out over all tasks.  A pair is counted once, in the order of its
titles, and the counts are summed up before they are shuffled.

No list is shortened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import shuffle_partitions, written

#: Links of a list that are paired with each other in one row.
BLOCK_LINKS = 100
#: Groups of link targets that are counted together.
GROUPS = 64
#: Links that one task holds, and pairs that it counts at a time.
HELD_LINKS, COUNTED_PAIRS = 1 << 24, 1 << 22


def common_links(graph: DataFrame, block: int = BLOCK_LINKS) -> DataFrame:
    """``page_a, page_b, n_common``: pages linking to both, for pairs with ``page_a < page_b``.

    ``graph`` is ``title, links`` with cleaned links; pairs without a common
    page have no row.
    """
    lists = graph.select("title", F.array_sort("links").alias("links")).where(F.size("links") > 1)
    part = lambda i: F.slice("links", i * block + 1, F.lit(block))
    last = F.floor((F.size("links") - 1) / block).cast("int")
    long = (lists.where(F.size("links") > block)
            .withColumn("i", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("j", F.explode(F.sequence(F.col("i"), last)))
            .select("title", "i", "j", part(F.col("i")).alias("left"), part(F.col("j")).alias("right"))
            .repartition("title", "i", "j").select("left", "right"))
    blocks = lists.where(F.size("links") <= block).select(
        F.col("links").alias("left"), F.col("links").alias("right")).unionByName(long)
    pairs = blocks.select(F.explode("left").alias("page_a"), "right").select(
        "page_a", F.explode("right").alias("page_b")).where("page_a < page_b")
    return pairs.groupBy("page_a", "page_b").agg(F.count("*").alias("n_common"))


def _numbered(titles: DataFrame) -> DataFrame:
    """``title, id``: different titles, numbered from 0 in their order."""
    rows = written(titles.distinct().orderBy("title").select("title", F.monotonically_increasing_id().alias("at")), "titles")
    # The upper bits of ``at`` name the part of the order, the lower 33 the place in it.
    rows = rows.select("title", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("place"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(first), "part").select("title", (F.col("first") + F.col("place")).cast("int").alias("id"))


def _best(pairs: np.ndarray, counts: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` most frequent partners of each target, from different ``target << 32 | partner``."""
    target, partner = pairs >> 32, pairs & 0xFFFFFFFF
    order = np.lexsort((partner, -counts, target))
    target = target[order]
    order = order[np.arange(len(order)) - np.searchsorted(target, target) < k]
    return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (pairs >> 32, partner, counts)],
                                      names=["id", "related_id", "n_common"])


def _counted(lists: pa.Table, k: int, at_once: int) -> pa.Table:
    """The best partners of the ``targets`` among the ``links`` of the same lists."""
    targets, links = (lists[c].combine_chunks() for c in ("targets", "links"))
    target, link = (x.flatten().to_numpy().astype(np.int64) for x in (targets, links))
    size = links.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    row = np.repeat(np.arange(len(size)), targets.value_lengths().to_numpy())
    order = np.argsort(target, kind="stable")
    target, row = target[order], row[order]
    cuts = np.flatnonzero(np.diff(np.cumsum(size[row]) // at_once, prepend=0))
    found, open_pairs, open_counts = [], np.empty(0, np.int64), np.empty(0, np.int64)
    for low, high in zip([0, *cuts], [*cuts, len(target)]):
        n = size[row[low:high]]
        at = np.arange(n.sum()) + np.repeat(start[row[low:high]] - (np.cumsum(n) - n), n)
        left, right = np.repeat(target[low:high], n), link[at]
        pairs, counts = np.unique((left << 32 | right)[left != right], return_counts=True)
        pairs, which = np.unique(np.concatenate([open_pairs, pairs]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([open_counts, counts]), len(pairs)).astype(np.int64)
        # The last target may go on in the next stretch.
        done = len(pairs) if high == len(target) else np.searchsorted(pairs, target[high] << 32)
        found.append(_best(pairs[:done], counts[:done], k))
        open_pairs, open_counts = pairs[done:], counts[done:]
    return pa.Table.from_batches(found)


def related_pages(graph: DataFrame, k: int = 10, held: int = HELD_LINKS, at_once: int = COUNTED_PAIRS) -> DataFrame:
    """``title, place, related, n_common``: the ``k`` pages most often linked together with each.

    ``graph`` is ``title, links`` with cleaned links.  Ties go to the smaller title.
    A task holds about ``held`` links and counts ``at_once`` pairs at a time.
    """
    pages = written(graph.where(F.size("links") > 1).select(F.monotonically_increasing_id().alias("page"), "links"), "lists")
    links = pages.select("page", F.explode("links").alias("title"))
    titles = written(_numbered(links.select("title").where("title is not null")), "numbered-titles")
    lists = written(links.join(titles, "title").groupBy("page").agg(F.collect_list("id").alias("links")), "numbered-lists")

    group = lambda link: F.pmod(link, F.lit(GROUPS))
    sent = lists.select("links", F.explode(F.array_distinct(F.transform("links", group))).alias("group"))
    parts = written(sent.groupBy("group").agg(F.ceil(F.sum(F.size("links")) / held).cast("int").alias("parts")), "parts")
    part = lambda link: F.pmod(F.floor(link / GROUPS), F.col("parts")) == F.col("part")
    sent = (sent.join(F.broadcast(parts), "group").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("group", "part", F.filter("links", lambda link: group(link) == F.col("group")).alias("targets"),
                    F.when(F.col("parts") == 1, F.col("links")).otherwise(F.filter("links", part)).alias("links"))
            .where(F.size("links") > 0))
    # Few bytes make much work here, so the number of tasks is given and Spark does not merge them.
    tasks = max(GROUPS, shuffle_partitions(graph.sparkSession))
    found = sent.repartition(tasks, "group", "part").groupBy("group", "part").applyInArrow(
        lambda lists: _counted(lists, k, at_once), "id bigint, related_id bigint, n_common bigint")

    best = Window.partitionBy("id").orderBy(F.desc("n_common"), F.asc("related_id"))
    found = written(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k), "related")
    other = titles.select(F.col("id").alias("related_id"), F.col("title").alias("related"))
    return found.join(titles, "id").join(other, "related_id").select("title", "place", "related", "n_common")
