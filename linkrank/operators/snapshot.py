"""As-of snapshots: each page's current revision at one or many cutoffs.

The current revision of a title at cutoff ``c`` is, among its revisions with
``0 < ts_ms < c`` and a link line, the one with the greatest ``ts_ms``, then
``rev_id`` (NULL lowest), then ``links`` compared element by element.  This
is an arg-max, so it is computed as a grouped ``max`` over a struct: Spark
aggregates partially before the shuffle, and a page that holds a large share
of all revisions sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.feed import snapshot_candidates, valid_time


def _best():
    return F.max(F.struct("ts_ms", "rev_id", "links")).alias("best")


def _unpack(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, F.col("best.rev_id").alias("rev_id"),
                     F.col("best.ts_ms").alias("ts_ms"), F.col("best.links").alias("links"))


def latest_revision(revisions: DataFrame, cutoff_ms: int | None = None) -> DataFrame:
    """``title, rev_id, ts_ms, links`` of each title's current revision.

    ``revisions`` needs ``title, rev_id, ts_ms, links``.  With no cutoff the
    whole history counts.  Rows at or after the cutoff change nothing.
    """
    cand = snapshot_candidates(revisions)
    if cutoff_ms is not None:
        cand = cand.where(F.col("ts_ms") < F.lit(cutoff_ms))
    return _unpack(cand.groupBy("title").agg(_best()), "title")


def latest_revision_many(revisions: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Current revisions at several cutoffs at once: ``cut, title, rev_id, ts_ms, links``.

    ``cut`` is the index of the cutoff in ascending order.  One grouping by
    title finds the latest revision between each two consecutive cutoffs.
    The current one at a cutoff is the greatest of those up to it, which are
    all in the title's row, so no revision moves a second time.
    """
    cuts = sorted(set(int(c) for c in cutoffs))
    m = len(cuts)
    cut_array = F.array(*[F.lit(c) for c in cuts])
    first_cut = F.size(F.filter(cut_array, lambda c: c <= F.col("ts_ms")))
    cand = snapshot_candidates(revisions).withColumn("first_cut", first_cut).where(
        F.col("first_cut") < m)
    candidate = F.struct("ts_ms", "rev_id", "links")
    spans = cand.groupBy("title").agg(*[F.max(F.when(F.col("first_cut") == i, candidate)).alias(f"span{i}")
                                        for i in range(m)])
    upto = lambda i: F.greatest(*[f"span{j}" for j in range(i + 1)]) if i else F.col("span0")
    best = spans.select("title", F.inline(F.array(*[F.struct(F.lit(i).alias("cut"), upto(i).alias("best"))
                                                    for i in range(m)]))).where(F.col("best").isNotNull())
    return (_unpack(best, "cut", "title")
            .withColumn("cutoff_ms", F.element_at(cut_array, F.col("cut") + 1)))


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into a current-revision table.

    ``batch`` needs ``title, rev_id, ts_ms, links``; only candidates (valid
    time, link line) take part.  The merge is an arg-max, so merging late
    rows, repeated rows or the same batch twice never moves a page back.
    """
    cand = snapshot_candidates(batch).select("title", "rev_id", "ts_ms", "links")
    both = cand if current is None else current.select(
        "title", "rev_id", "ts_ms", "links").unionByName(cand)
    return latest_revision(both)
