"""Plain text files as numbered lines, and line-oriented text output.

Spark's text reader splits files into blocks and reads them in parallel, but
it gives no line numbers.  Records that span several lines (revision dumps)
need each file's line order.  ``read_text_lines`` scans the text once and
keeps what it read: inside one split the rows keep their order and get
consecutive ids, and a small table with one row per split, made from the same
rows, holds each split's first id and the line count of all earlier splits of
its file.  Two scans would not do, as Spark may split the files anew for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import rename_part_files, written


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(source_file, line)``, in one plain scan.

    LF, CRLF and a lone CR end a line and are not part of it; nothing after
    the last terminator forms an extra empty line.  ``source_file`` is the
    file name, or the ``source_file=<name>`` folder a file was written under.
    """
    return _named_lines(spark, path).select("source_file", "line")


def _named_lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.text(path)
    if "source_file" in text.columns:  # a folder's name is text, also when it looks like a number
        text = spark.read.schema("value string, source_file string").text(path)
        name = F.col("source_file")
    else:
        name = F.col("_metadata.file_name")
    return text.select(name.alias("source_file"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.file_block_start").alias("split_start"),
                       F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``scan_text`` does, with ``line_no``, 1-based within each file.

    Files of one name in different folders stay apart: their ``source_file`` is the whole path.
    """
    raw = written(_named_lines(spark, path), "text-lines")
    per_split = raw.groupBy("source_file", "path", "split_start").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq"))
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    namesakes = Window.partitionBy("source_file")
    shared = F.min("path").over(namesakes) != F.max("path").over(namesakes)
    offsets = written(per_split.select(
        F.when(shared, F.col("path")).otherwise(F.col("source_file")).alias("source_file"), "path", "split_start",
        "first_seq", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")), "text-splits")
    return (raw.drop("source_file").join(offsets, ["path", "split_start"])
            .select("source_file",
                    (F.col("offset") + F.col("seq") - F.col("first_seq") + 1)
                    .cast("bigint").alias("line_no"),
                    "line"))


def write_files_by_name(df: DataFrame, path: str, name_col: str = "source_file",
                        order_col: str = "line_no", line_col: str = "line") -> None:
    """Write each group of lines as one text file, ``path/<name_col>=<value>/<value>``.

    Lines are written in ``order_col`` order within each group; the groups
    are spread over tasks by name and ordered within each task.  Names may not
    start with ``_`` or ``.``, which Spark takes for hidden files.
    """
    (df.repartition(name_col)
       .sortWithinPartitions(name_col, order_col)
       .select(name_col, F.col(line_col).alias("value"))
       .write.option("maxRecordsPerFile", 0).mode("errorifexists").partitionBy(name_col).text(path))
    rename_part_files(df.sparkSession, path, name_col)
