"""Setting aside dump records the rank job cannot use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import checkpointed
from linkrank.sources import dump as dump_src


def quarantine_dump(spark: SparkSession, lines: DataFrame, output_path: str | None,
                    block_lines: int = dump_src.DEFAULT_BLOCK_LINES) -> DataFrame:
    """``source_file, line_no, reason`` per unusable record.

    With ``output_path``, the full text of each quarantined record (its
    lines, with the reason) is written there as Parquet.
    """
    reasons = checkpointed(dump_src.quarantine_reasons(lines, block_lines))
    if output_path is not None:
        text = dump_src.record_text(lines, block_lines)
        orphans = reasons.where(F.col("reason") == "orphan_lines").select("source_file")
        bad = reasons.where(F.col("reason") != "orphan_lines").select(
            "source_file", F.col("line_no").alias("record_no"), "reason")
        in_bad = text.join(bad, ["source_file", "record_no"])
        in_orphan = (text.where(F.col("record_no").isNull())
                     .join(orphans, "source_file")
                     .withColumn("reason", F.lit("orphan_lines")))
        (in_bad.select("source_file", "record_no", "line_no", "line", "reason")
         .unionByName(in_orphan.select("source_file", "record_no", "line_no", "line", "reason"))
         .write.mode("errorifexists").parquet(output_path))
    return reasons
