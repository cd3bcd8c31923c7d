"""Approximate statistics for inputs too large or too hot to count exactly.

These use Spark's mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles), which aggregate partially on every
partition and merge in a tiny final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import utf16_length


def approx_comment_length_quantiles(comments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of comment length (UTF-16 units).

    Rank error is at most 1 / ``accuracy`` of the row count.
    """
    q = F.percentile_approx(utf16_length(F.col("text")), [0.5, 0.9, 0.99], accuracy)
    return comments.agg(q.alias("q")).select(
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def approx_distinct_commenters_per_post(comments: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct commenters (every user_id value) per post.

    The sketch of a post holds its few commenters as they are and only grows
    to ``2 ** log_buckets`` bytes on a hot post; its relative error is then
    about ``1 / 2 ** (log_buckets / 2)``.
    """
    return comments.groupBy(F.col("post_id").cast("bigint").alias("post_id")).agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id").cast("bigint"), log_buckets)).cast("double"), F.lit(1.0)).alias("commenters"))


def heavy_commenters(comments: DataFrame, share: float = 0.01) -> DataFrame:
    """Users (id >= 1) who wrote at least ``share`` of all comments rows.

    Counts per user are exact (partial aggregation absorbs hot users); the
    total is a scalar subquery evaluated once.
    """
    total = comments.agg(F.count(F.lit(1))).scalar()
    counts = (comments.where(F.col("user_id") >= 1)
              .groupBy(F.col("user_id").cast("bigint").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("comments")))
    return counts.where(F.col("comments") >= F.lit(share) * total)
