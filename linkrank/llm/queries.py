"""Corpus queries over a data folder, with production settings.

Each takes ``(spark, folder)``; the folder holds ``documents``, ``labels`` and
``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (byte_bpe, exact, language, near_copies, neighbours, packing, quality, repeats, token_counts,
                          token_files, unigram, warc)
from linkrank.llm.frames import ascii_lower, by_batch, texts, written
from linkrank.session import scratch_path
from linkrank.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: UTF-8 bytes of a training sequence, at most; this sets no limit on its tokens.
SEQUENCE_BYTES = 8_192


def _fold(n: int):
    """A document's fold: crc32 of its id as text, modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = read_table(spark, folder, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score",
                                                 "rejected")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences, one per source and text in each."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents by their UTF-8 length; equal texts, letter case aside, are one cluster."""
    text = F.coalesce("text", F.lit(""))
    return packing.pack(written(docs.select("doc_id", F.octet_length(text).alias("size"), "source",
                                            F.xxhash64(ascii_lower(text)).alias("cluster")), "sizes"), SEQUENCE_BYTES)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, through a count cache."""
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.vocabulary_path(None, BYTE_BPE))
    return token_counts.token_counts(spark, read_table(spark, folder, "documents"), vocabulary,
                                     scratch_path(spark, "token-cache"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece count, crc32 of its piece ids, and whether they decode to its text."""
    pieces = spark.sparkContext.broadcast(tuple(unigram.read_pieces(byte_bpe.vocabulary_path(None, PIECES))))
    return unigram.piece_digests(read_table(spark, folder, "documents"), pieces)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token-id files and read back, with each one's place and checksum."""
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.vocabulary_path(None, BYTE_BPE))
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(spark, read_table(spark, folder, "documents"), vocabulary, path)
    return token_files.checksums(token_files.read_tokens(spark, path))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeats.digests(repeats.remove_repeats(read_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four folds of five."""
    described = written(quality.describe(read_table(spark, folder, "documents")), "described")
    model = quality.train(described, read_table(spark, folder, "labels").where(_fold(5) != 0))
    return quality.score(described, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, by a fresh digest index."""
    return exact.add_batch(spark, read_table(spark, folder, "documents"), f"text_digests_{uuid.uuid4().hex}")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives, with the page that holds its payload."""
    pages, path = read_table(spark, folder, "pages"), scratch_path(spark, "archives")
    warc.write_archives(pages, path)
    found = warc.with_revisited(warc.read_archives(spark, path))
    kind = pages.schema["page_id"].dataType
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
