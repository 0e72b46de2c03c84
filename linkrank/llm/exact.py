"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch is first reduced
to one row per distinct digest, so the largest group of copies costs one row
per map task.  Its digests are then anti-joined with the index, which needs
no shuffle of the index, and the new ones are appended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.frames import ascii_lower, texts, written
from linkrank.session import shuffle_partitions


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row`` (tells repeated rows apart) and the digest of the normalised text."""
    return texts(docs).select("doc_id", F.monotonically_increasing_id().alias("row"),
                              F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))


def add_batch(spark: SparkSession, docs: DataFrame, index: str, buckets: int | None = None,
              batch: str | None = None) -> DataFrame:
    """Deduplicate a batch against the index table and itself, then append its new texts.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts new to the index, the row with the largest
    ``doc_id`` stays (a null id loses; of repeated rows one stays).  Texts the
    index already holds keep their earlier document.  ``buckets`` counts only
    when the table is created.  A job that may be run again after a stop names its
    ``batch``: texts that an earlier run of the same batch added count as new.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``
    (rows of this batch with the text), ``kept``, ``text_sha256``.  An empty
    batch gives no rows.
    """
    rows = written(digests(docs), "digests")
    groups = rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"),
                                             F.count("*").alias("group_size"))
    buckets = buckets or shuffle_partitions(spark)
    batch = batch or uuid.uuid4().hex
    entries = groups.select("text_sha256", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch"))

    def append(new: DataFrame) -> None:
        (new.write.mode("append").bucketBy(buckets, "text_sha256").sortBy("text_sha256")
         .saveAsTable(index))

    if not spark.catalog.tableExists(index):
        append(entries.where(F.lit(False)))
    append(entries.repartition(buckets, "text_sha256")
           .join(spark.table(index).hint("merge"), "text_sha256", "left_anti"))
    known = groups.join(spark.table(index), "text_sha256").select(
        "text_sha256", "group_size", "keep_id",
        F.when(F.col("batch") == batch, F.col("last.row")).alias("keep_row"))
    return rows.join(written(known, "groups"), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("keep_row")).alias("kept"),
        "text_sha256")
