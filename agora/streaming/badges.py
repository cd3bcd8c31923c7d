"""Streaming badge award counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agora.streaming.sinks import file_stream, latest_by_key, log_changes, run_to_end


def daily_badge_awards(spark: SparkSession, feed: str, schema: StructType, out: str) -> DataFrame:
    """Awards per calendar day of date and class; undated rows dropped, late rows
    counted in their own day.  State is one row per (day, class)."""
    counts = (file_stream(spark, feed, schema).where(F.col("date").isNotNull())
              .groupBy(F.col("date").cast("date").alias("day"), "class_number")
              .agg(F.count(F.lit(1)).alias("awards")))
    table = f"{out}/daily"
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: log_changes(df, table, bid, ["day", "class_number"])), f"{out}/checkpoint")
    return latest_by_key(spark, table, "day DATE, class_number INT, awards BIGINT", ["day", "class_number"])


DAILY_BADGE_AWARDS_SQL = """
SELECT CAST(date AS DATE) AS day, class_number, COUNT(*) AS awards FROM badges WHERE date IS NOT NULL GROUP BY ALL
"""
