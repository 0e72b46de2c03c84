"""The revision feed: parsed edit times, redeliveries and cutoff filters.

Feed rows are ``rev_id, article_id, title, ts_text, editor, editor_id,
minor, links, comment, ingested_at``.  ``links`` is NULL for a revision
without a link line and empty for a bare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.timestamps import parse_iso_ms

FEED_COLUMNS = ["rev_id", "article_id", "title", "ts_text", "editor", "editor_id",
                "minor", "links", "comment", "ingested_at"]


def with_ts_ms(revisions: DataFrame) -> DataFrame:
    """Add ``ts_ms``: ``ts_text`` parsed strictly to epoch ms, else NULL."""
    return revisions.withColumn("ts_ms", parse_iso_ms(F.col("ts_text")))


def valid_time(ts_ms="ts_ms") -> F.Column:
    """A parsed time after the epoch (NULL, zero and negative fail)."""
    return F.col(ts_ms) > 0


def before_cutoff(revisions: DataFrame, cutoff_ms: int) -> DataFrame:
    """Revisions with ``0 < ts_ms < cutoff_ms`` (both bounds strict)."""
    return revisions.where(valid_time() & (F.col("ts_ms") < F.lit(cutoff_ms)))


def snapshot_candidates(revisions: DataFrame) -> DataFrame:
    """Rows that may become a page's current revision: valid time and a link line."""
    return revisions.where(valid_time() & F.col("links").isNotNull())


def dedup_feed(revisions: DataFrame) -> DataFrame:
    """One row per ``rev_id``: its first delivery.

    The earliest ``ingested_at`` wins; among rows tied on it the greatest
    ``(title, ts_text, links)`` wins, NULL links lowest.  Redeliveries of one
    revision are few, so the grouping by ``rev_id`` is never skewed.
    Running it on its own output changes nothing.
    """
    order = F.struct(
        (-F.unix_micros(F.col("ingested_at"))).alias("first_delivery"),
        "title", "ts_text", "links",
        "article_id", "editor", "editor_id", "minor", "comment", "ingested_at")
    best = revisions.groupBy("rev_id").agg(F.max(order).alias("r"))
    return best.select("rev_id", *[F.col(f"r.{c}").alias(c) for c in FEED_COLUMNS if c != "rev_id"])


def one_row_per_revision(revisions: DataFrame) -> DataFrame:
    """Collapse redelivered rows: the latest ``ingested_at``, then greatest links."""
    order = F.struct(F.col("ingested_at"), F.col("links"), F.col("title"), F.col("ts_ms"))
    best = revisions.groupBy("rev_id").agg(F.max(order).alias("r"))
    return best.select("rev_id", F.col("r.title").alias("title"),
                       F.col("r.ts_ms").alias("ts_ms"), F.col("r.links").alias("links"))
