"""Post activity over time and score distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.times import seconds_between

PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def posts_per_month(posts: DataFrame) -> DataFrame:
    """New posts per calendar month (first day) and post type; undated posts skipped."""
    return (posts.where(F.col("creation_date").isNotNull())
            .groupBy(F.trunc(F.col("creation_date").cast("date"), "month").alias("month"), "post_type_id")
            .agg(F.count(F.lit(1)).alias("posts")))


POSTS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, post_type_id, COUNT(*) AS posts
FROM posts WHERE creation_date IS NOT NULL GROUP BY ALL
"""


def exact_percentiles(df: DataFrame, group: str, value: str, percentiles=PERCENTILES) -> DataFrame:
    """Exact lower percentiles per group: the smallest value v with
    count(<= v) >= p * n.

    Rows are first reduced to a histogram (one row per group and distinct
    value, by partial aggregation), and running counts are taken over the
    histogram, so no task ever holds a group's raw rows.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    w_run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(group)
    cum = hist.select(group, value, F.sum("c").over(w_run).alias("cum"), F.sum("c").over(w_all).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(p) * F.col("n"), F.col(value))).alias(name) for name, p in percentiles]
    return cum.groupBy(group).agg(F.max("n").cast("bigint").alias("n"), *aggs)


def post_score_quantiles(posts: DataFrame) -> DataFrame:
    q = exact_percentiles(posts, "post_type_id", "score")
    return q.select("post_type_id", F.col("n").alias("posts"), "p50", "p90", "p99")


POST_SCORE_QUANTILES_SQL = """
WITH h AS (SELECT post_type_id, score, COUNT(*) AS c FROM posts GROUP BY ALL),
r AS (SELECT post_type_id, score,
             SUM(c) OVER (PARTITION BY post_type_id ORDER BY score) AS cum,
             SUM(c) OVER (PARTITION BY post_type_id) AS n FROM h)
SELECT post_type_id, CAST(MAX(n) AS BIGINT) AS posts,
       MIN(score) FILTER (WHERE cum >= 0.5 * n) AS p50,
       MIN(score) FILTER (WHERE cum >= 0.9 * n) AS p90,
       MIN(score) FILTER (WHERE cum >= 0.99 * n) AS p99
FROM r GROUP BY post_type_id
"""


def comment_reply_latency(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How fast posts of each type draw a first comment from someone other
    than their author.

    Covers dated posts with a known owner (-1 included).  A reply is a
    comment whose user_id is present and differs from the owner; the first
    reply is the earliest one.  Posts whose first reply is stamped before
    the post (clock or import errors) are counted in
    ``replies_before_post`` and kept out of the timing columns.  Columns:
    post_type_id, posts, replied_posts, replies_before_post,
    avg_reply_seconds, replied_within_hour, replied_within_day.

    Comments are reduced to one row per (post, commenter) with their first
    time before the join, so a hot post or a prolific commenter is combined
    on the map side; the left join keeps posts without replies, and its
    output stays partitioned by post id, so the first reply per post needs
    no further shuffle.
    """
    firsts = (comments.where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull())
              .groupBy("post_id", "user_id").agg(F.min("creation_date").alias("first_at")))
    dated = (posts.where(F.col("creation_date").isNotNull() & F.col("owner_user_id").isNotNull())
             .select(F.col("id").alias("post_id"), "post_type_id", "owner_user_id", "creation_date"))
    other = F.when(F.col("user_id") != F.col("owner_user_id"), F.col("first_at"))
    per_post = (dated.join(firsts, "post_id", "left")
                .groupBy("post_id", "post_type_id", "creation_date")
                .agg(F.min(other).alias("reply_at"))
                .select("post_type_id",
                        seconds_between(F.col("creation_date"), F.col("reply_at")).alias("delay")))
    on_time = F.col("delay") >= 0
    return per_post.groupBy("post_type_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(on_time, 1)).alias("replied_posts"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("replies_before_post"),
        F.avg(F.when(on_time, F.col("delay"))).alias("avg_reply_seconds"),
        F.count(F.when(on_time & (F.col("delay") <= 3600), 1)).alias("replied_within_hour"),
        F.count(F.when(on_time & (F.col("delay") <= 86400), 1)).alias("replied_within_day"))


COMMENT_REPLY_LATENCY_SQL = """
WITH d AS (SELECT id, post_type_id, owner_user_id, creation_date FROM posts
           WHERE creation_date IS NOT NULL AND owner_user_id IS NOT NULL),
r AS (SELECT d.id, MIN(c.creation_date) AS reply_at FROM d JOIN comments c ON c.post_id = d.id
      WHERE c.user_id IS NOT NULL AND c.user_id <> d.owner_user_id AND c.creation_date IS NOT NULL
      GROUP BY d.id),
p AS (SELECT d.post_type_id, epoch(r.reply_at) - epoch(d.creation_date) AS delay
      FROM d LEFT JOIN r ON r.id = d.id)
SELECT post_type_id, COUNT(*) AS posts,
       COUNT(*) FILTER (WHERE delay >= 0) AS replied_posts,
       COUNT(*) FILTER (WHERE delay < 0) AS replies_before_post,
       AVG(delay) FILTER (WHERE delay >= 0) AS avg_reply_seconds,
       COUNT(*) FILTER (WHERE delay >= 0 AND delay <= 3600) AS replied_within_hour,
       COUNT(*) FILTER (WHERE delay >= 0 AND delay <= 86400) AS replied_within_day
FROM p GROUP BY post_type_id
"""


def post_activity_span(posts: DataFrame) -> DataFrame:
    """How long posts of each type stay active: exact p50, p90 and p99 of the
    whole days from creation_date to last_activity_date (floor of elapsed
    seconds / 86400), over posts with both times.

    Uses the histogram percentiles above: one row per (type, day count)
    reaches the window, bounded by the data's time span.
    """
    dated = posts.where(F.col("creation_date").isNotNull() & F.col("last_activity_date").isNotNull())
    days = F.floor(seconds_between(F.col("creation_date"), F.col("last_activity_date")) / 86400)
    q = exact_percentiles(dated.select("post_type_id", days.cast("bigint").alias("days")), "post_type_id", "days")
    return q.select("post_type_id", F.col("n").alias("posts"), F.col("p50").alias("p50_days"),
                    F.col("p90").alias("p90_days"), F.col("p99").alias("p99_days"))


POST_ACTIVITY_SPAN_SQL = """
WITH d AS (SELECT post_type_id,
                  CAST(floor((epoch(last_activity_date) - epoch(creation_date)) / 86400) AS BIGINT) AS days
           FROM posts WHERE creation_date IS NOT NULL AND last_activity_date IS NOT NULL),
h AS (SELECT post_type_id, days, COUNT(*) AS c FROM d GROUP BY ALL),
r AS (SELECT post_type_id, days,
             SUM(c) OVER (PARTITION BY post_type_id ORDER BY days) AS cum,
             SUM(c) OVER (PARTITION BY post_type_id) AS n FROM h)
SELECT post_type_id, CAST(MAX(n) AS BIGINT) AS posts,
       MIN(days) FILTER (WHERE cum >= 0.5 * n) AS p50_days,
       MIN(days) FILTER (WHERE cum >= 0.9 * n) AS p90_days,
       MIN(days) FILTER (WHERE cum >= 0.99 * n) AS p99_days
FROM r GROUP BY post_type_id
"""
