"""Edit activity reports over the revision feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.timestamps import utc_month


def revisions_per_page(revisions: DataFrame) -> DataFrame:
    """Per title: distinct revisions, valid ones, first/last valid time, editors."""
    valid = F.col("ts_ms") > 0
    return revisions.groupBy("title").agg(
        F.countDistinct("rev_id").alias("n_revisions"),
        F.countDistinct(F.when(valid, F.col("rev_id"))).alias("n_valid"),
        F.min(F.when(valid, F.col("ts_ms"))).alias("first_ms"),
        F.max(F.when(valid, F.col("ts_ms"))).alias("last_ms"),
        F.countDistinct("editor").alias("n_editors"))


def monthly_edit_counts(revisions: DataFrame) -> DataFrame:
    """Per UTC month of edit time: distinct revisions, pages and minor revisions."""
    valid = revisions.where(F.col("ts_ms") > 0).withColumn("month", utc_month(F.col("ts_ms")))
    return valid.groupBy("month").agg(
        F.countDistinct("rev_id").alias("n_revisions"),
        F.countDistinct("title").alias("n_pages"),
        F.countDistinct(F.when(F.col("minor"), F.col("rev_id"))).alias("n_minor"))


def timestamp_quality(revisions: DataFrame) -> DataFrame:
    """Rows per parse outcome (``ok``, ``not_positive``, ``malformed``) and their titles."""
    outcome = (F.when(F.col("ts_ms").isNull(), "malformed")
               .when(F.col("ts_ms") > 0, "ok").otherwise("not_positive"))
    return revisions.withColumn("outcome", outcome).groupBy("outcome").agg(
        F.count("*").alias("n_rows"), F.countDistinct("title").alias("n_titles"))
