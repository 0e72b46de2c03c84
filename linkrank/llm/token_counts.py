"""Token counts through a cache keyed by content and tokenizer.

The cache is a folder of Parquet files, one partition per tokenizer version
(the digest of its vocabulary file).  Texts are reduced to distinct digests,
looked up there, and only misses are encoded, once each, and appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.byte_bpe import encoder
from linkrank.llm.frames import by_batch, texts, written

SCHEMA = "digest binary, n_tokens bigint"


def token_counts(spark: SparkSession, docs: DataFrame, vocabulary: str, cache: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text.

    ``vocabulary`` is the JSON text of a ``tokenizers`` file, ``cache`` a
    folder on shared storage that this and later calls read and extend.  No
    begin, end or added tokens are counted; null counts as an empty text of
    zero tokens.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_tokens``, ``over_limit`` (more than ``limit`` tokens).
    """
    version = hashlib.sha256(vocabulary.encode()).hexdigest()[:16]
    folder = f"{cache.rstrip('/')}/version={version}"
    shipped = spark.sparkContext.broadcast(vocabulary)
    spark.createDataFrame([], SCHEMA).write.mode("append").parquet(folder)

    def stored() -> DataFrame:
        return spark.read.schema(SCHEMA).parquet(folder)

    def encoded():
        count = encoder(shipped.value).count
        return lambda batch: {"digest": batch["digest"], "n_tokens": [count(t) for t in batch["text"].to_pylist()]}

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = written(texts(docs).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), digest),
                   "digests")
    distinct = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    misses = written(distinct.join(stored(), "digest", "left_anti"), "misses")
    found = texts(docs).select("doc_id", "text", digest).join(
        misses.select("first_id", F.col("digest").alias("missed")),
        F.equal_null("doc_id", "first_id") & (F.col("digest") == F.col("missed")), "left_semi")
    by_batch(found.select("digest", "text"), encoded, SCHEMA).write.mode("append").parquet(folder)
    counts = written(distinct.join(stored(), "digest").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")),
                     "counts")
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
