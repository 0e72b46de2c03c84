"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns the packing.  ``run``
applies them in order, each over what the one before it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import exact, near_copies, quality, queries, repeats
from linkrank.llm.frames import ascii_lower, written
from linkrank.sources.tables import read_table


#: A passage is cut if so many bytes of it occur elsewhere: some 50 short words.
PASSAGE_BYTES = 240


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    described = written(quality.describe(docs), "described")
    model = quality.train(described, read_table(spark, folder, "labels"))
    rejected = written(quality.score(described, model).where("predicted = 0").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, letter case aside; of repeated rows, one.  A null text counts as empty."""
    row = lambda digest: F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), digest).alias("row_key")
    kept = exact.add_batch(spark, docs, f"text_digests_{uuid.uuid4().hex}").where("kept")
    kept = written(kept.select(row(F.col("text_sha256"))), "kept")
    rows = docs.select(F.struct("*").alias("doc"), row(F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)))
    # One key for the join and for repeated rows, so that the texts are shuffled once.
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = written(near_copies.near_copies(docs).where("not kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in several places.

    Every document stays, with the text that is left; null texts stay null.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.col("text").isNull().alias("no_text"), F.struct(*others, F.lit(0)).alias("other")).alias("rest"))
    cut = repeats.remove_repeats(packed, "rest", length=PASSAGE_BYTES, split_characters=False)
    text = F.when(~F.col("rest.no_text"), F.col("kept").cast("string"))
    cut = cut.select("doc_id", text.alias("text"), "rest")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cut.select(*[new.get(c, F.col("rest.other")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", good_quality),
    ("exact_dedup", one_of_equal_texts),
    ("minhash_near_dedup", one_of_near_copies),
    ("suffix_array_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
