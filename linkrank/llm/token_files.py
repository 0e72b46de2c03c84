"""Token ids as Parquet files that can be read in part.

Each row holds a document's id list, dictionary-encoded, beside its id, its
length and its offset within the file's part.  Row groups and pages are small
and the files carry page indexes, so readers fetch lengths without ids, or one
range of documents without the rest.  Parts and rows ascend by ``doc_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.byte_bpe import encoder
from linkrank.llm.frames import by_batch, texts
from linkrank.session import shuffle_partitions

#: Writer settings: dictionary pages hold a vocabulary of 50,000 ids; small row groups and pages.
FORMAT = {"compression": "zstd", "parquet.enable.dictionary": "true", "parquet.dictionary.page.size": 1 << 20,
          "parquet.block.size": 32 << 20, "parquet.page.size": 256 << 10, "parquet.page.row.count.limit": 5_000}


def write_tokens(spark: SparkSession, docs: DataFrame, vocabulary: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id``, and write the ids to ``path``.

    Null counts as empty, so its document holds the end id alone.  Rows with a
    null ``doc_id`` come first; repeated ids keep all their rows.
    """
    shipped = spark.sparkContext.broadcast(vocabulary)

    def make():
        ids_of, begun = encoder(shipped.value).ids, 0
        end = np.array([end_id], np.int32)

        def step(batch):
            nonlocal begun
            lists = [np.append(ids_of(t), end) for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, lists), np.int64, len(lists))
            ends = begun + np.cumsum(sizes)
            begun = int(ends[-1]) if len(ends) else begun
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            values = np.concatenate(lists) if lists else np.empty(0, np.int32)
            return {"part": batch["part"], "doc_id": batch["doc_id"], "part_start": ends - sizes, "n_tokens": sizes,
                    "ids": pa.ListArray.from_arrays(offsets, values)}
        return step

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = (texts(docs).repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    by_batch(ordered, make, f"part int, doc_id {kind}, part_start bigint, n_tokens bigint, ids array<int>") \
        .write.options(**FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before it.

    Only one row per part is gathered to place the parts one after another.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    ends = F.array_sort(F.collect_list(F.struct("part", "n")))
    placed = parts.agg(ends.alias("p")).select(F.posexplode("p").alias("at", "one"), "p").select(
        F.col("one.part").alias("part"),
        F.aggregate(F.slice("p", F.lit(1), F.col("at")), F.lit(0).cast("bigint"), lambda t, x: t + x["n"])
        .alias("base"))
    return rows.join(F.broadcast(placed), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: crc32 of the ids as little-endian 32-bit integers."""
    def make():
        import zlib

        def step(batch):
            lists = batch["ids"]
            values, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            return {"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"],
                    "ids_crc32": [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]}
        return step

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return by_batch(tokens, make, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
