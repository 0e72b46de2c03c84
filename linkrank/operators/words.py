"""Word counting over text lines.

Tokens come from splitting each line on U+0020 only, as the original word
count did: trailing empty tokens are dropped, an empty line is one ``""``
token and a line of spaces has none.  Counting is a grouped count with
partial aggregation, so very frequent words cost one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import space_tokens

#: Lines of a file whose numbers are gathered in one piece of the word index.
INDEX_BLOCK_LINES = 1 << 16


def tokenize(lines: DataFrame, keep=("line_id",)) -> DataFrame:
    """One row per token: ``*keep, pos, word`` with ``pos`` 1-based."""
    return lines.select(*keep, F.posexplode(space_tokens(F.col("line"))).alias("pos", "word")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` over all lines."""
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def word_count_by(lines: DataFrame, key: str) -> DataFrame:
    """``key, word, n``: counts within each value of ``key``."""
    words = lines.select(key, F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.groupBy(key, "word").agg(F.count("*").alias("n"))


def top_k(df: DataFrame, score: str, name: str, k: int) -> DataFrame:
    """``place, name, score`` of the ``k`` rows with the highest score, ties by name.

    The top rows are found per partition and merged; the at most ``k``
    winners are then numbered inside one sorted array, so no window runs
    over unpartitioned data.
    """
    top = df.orderBy(F.desc(score), F.asc(name)).limit(k)
    ranked = top.agg(F.sort_array(F.collect_list(
        F.struct((-F.col(score)).alias("neg"), F.col(name).alias("key")))).alias("items"))
    return ranked.select(F.posexplode("items").alias("i", "item")).select(
        (F.col("i") + 1).cast("int").alias("place"),
        F.col("item.key").alias(name), (-F.col("item.neg")).alias(score))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``place, word, n`` (ties by byte order)."""
    return top_k(counts, "n", "word", k)


def corpus_summary(lines: DataFrame) -> DataFrame:
    """One row: ``n_lines, n_tokens, n_distinct``.

    Lines, tokens and distinct words come from one two-level aggregation:
    first by word, then over the words.
    """
    toks = lines.select(F.posexplode_outer(space_tokens(F.col("line"))).alias("pos", "word"))
    per_word = toks.groupBy("word").agg(
        F.count("pos").alias("n_tok"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("starts"))
    return per_word.agg(
        F.coalesce(F.sum("starts"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count(F.when(F.col("word").isNotNull(), 1)).cast("bigint").alias("n_distinct"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``n_distinct_est`` from a HyperLogLog++ sketch."""
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_distinct_est"))


def approx_top_words(lines: DataFrame, k: int = 100, items_tracked: int = 20000,
                     min_share: float = 0.0075) -> DataFrame:
    """Frequent words in one pass with a frequent-items sketch: ``word, n_est``.

    The sketch's error is far below 0.1% of all tokens at this size; words
    whose estimate is below ``min_share`` of the tokens are left out, so
    every word above 1% is kept and none below 0.5% is returned.
    """
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("word"))
    sk = words.agg(F.count("*").alias("total"),
                   F.expr(f"approx_top_k(word, {int(k) * 2}, {int(items_tracked)})").alias("top"))
    items = sk.select("total", F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("n_est"), "total")
    kept = items.where(F.col("n_est") >= F.col("total") * F.lit(min_share))
    return kept.orderBy(F.desc("n_est"), F.asc("word")).limit(k).select("word", "n_est")


def word_index(lines: DataFrame) -> DataFrame:
    """``word, source_file, line_nos``: the lines of each file on which a word occurs, ascending.

    A very frequent word is on most lines of a large file.  Its line numbers are
    first gathered and sorted in pieces of ``INDEX_BLOCK_LINES`` lines, by many
    tasks; the pieces are then put in a row, so no long list is sorted.
    """
    words = lines.select("source_file", "line_no", F.explode(F.array_distinct(space_tokens(F.col("line")))).alias("word"))
    pieces = words.groupBy("word", "source_file", F.floor(F.col("line_no") / INDEX_BLOCK_LINES).alias("block")).agg(
        F.array_sort(F.collect_set("line_no")).alias("piece"))
    joined = pieces.groupBy("word", "source_file").agg(F.array_sort(F.collect_list(F.struct("block", "piece"))).alias("p"))
    return joined.select("word", "source_file", F.flatten("p.piece").alias("line_nos"))


def write_word_index(lines: DataFrame, path: str) -> None:
    """Write the word index as a table sorted by word, in a new folder.

    A search for one word then reads only the file parts that can hold it.
    """
    word_index(lines).repartitionByRange("word", "source_file").sortWithinPartitions("word", "source_file").write.parquet(path)


def lines_with(index: DataFrame, word: str) -> DataFrame:
    """``source_file, line_no`` of every line with a word, from a stored index."""
    return index.where(F.col("word") == word).select("source_file", F.explode("line_nos").alias("line_no"))
