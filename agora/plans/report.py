"""The statistics run: every forum statistic in one report row.

Each base table is scanned exactly once.  Per table, one grouped
aggregation (by owner for posts, by author for comments, by holder for
badges) carries both the grouped figures (top asker, entropy, badge
counts) and partial sums for the global ones (row counts, mean lengths,
extreme posts); a second, tiny aggregation over the groups finishes them.
The four one-row results are stacked and folded into one row, so no join
is needed and a statistic with no value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.text import utf16_length
from agora.operators.stats import ANSWER, QUESTION

REPORT_COLUMNS = (
    "posts_rows", "comments_rows", "users_rows", "badges_rows",
    "avg_answer_length", "avg_question_length", "avg_comment_length",
    "oldest_post_id", "newest_post_id",
    "top_asker_id", "top_asker_posts", "top_answerer_id", "top_answerer_posts",
    "users_with_few_badges", "mean_up_votes", "mean_down_votes", "pearson_r", "entropy_bits",
)


def _posts_summary(posts: DataFrame) -> DataFrame:
    dated = F.col("creation_date").isNotNull()
    ans_len = F.when(F.col("post_type_id") == ANSWER, utf16_length(F.col("body")))
    q_len = F.when(F.col("post_type_id") == QUESTION, utf16_length(F.col("title")))
    key = F.when(dated, F.struct("creation_date", "id"))
    newest_key = F.when(dated, F.struct("creation_date", (-F.col("id")).alias("neg_id")))
    # Lengths first, so that the aggregation never carries a body or a title.
    measured = posts.select("owner_user_id", "post_type_id", "creation_date", "id", ans_len.alias("a"), q_len.alias("q"))
    per_owner = measured.groupBy("owner_user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("post_type_id") == QUESTION, 1)).alias("questions"),
        F.count(F.when(F.col("post_type_id") == ANSWER, 1)).alias("answers"),
        F.sum("a").alias("ans_len"), F.count("a").alias("ans_n"),
        F.sum("q").alias("q_len"), F.count("q").alias("q_n"),
        F.min(key).alias("oldest"),
        F.max(newest_key).alias("newest"),
    )
    ranked = F.col("owner_user_id").isNotNull() & (F.col("owner_user_id") != -1)

    def top(count_col: str) -> Column:
        eligible = ranked & (F.col(count_col) > 0)
        return F.max_by(F.when(eligible, F.struct(F.col("owner_user_id").alias("id"), F.col(count_col).alias("n"))),
                        F.when(eligible, F.struct(F.col(count_col), -F.col("owner_user_id"))))

    s = per_owner.agg(
        F.sum("rows").alias("posts_rows"),
        (F.sum("ans_len") / F.sum("ans_n")).alias("avg_answer_length"),
        (F.sum("q_len") / F.sum("q_n")).alias("avg_question_length"),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
        top("questions").alias("asker"),
        top("answers").alias("answerer"),
    )
    return s.select(
        F.coalesce(F.col("posts_rows"), F.lit(0)).cast("bigint").alias("posts_rows"),
        "avg_answer_length", "avg_question_length",
        F.col("oldest.id").cast("bigint").alias("oldest_post_id"),
        (-F.col("newest.neg_id")).cast("bigint").alias("newest_post_id"),
        F.col("asker.id").cast("bigint").alias("top_asker_id"),
        F.col("asker.n").cast("bigint").alias("top_asker_posts"),
        F.col("answerer.id").cast("bigint").alias("top_answerer_id"),
        F.col("answerer.n").cast("bigint").alias("top_answerer_posts"),
    )


def _comments_summary(comments: DataFrame) -> DataFrame:
    length = utf16_length(F.col("text"))
    per_author = comments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(length).alias("len"), F.count(length).alias("len_n"))
    n = F.col("n").cast("double")
    total = F.sum(n)
    return per_author.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("comments_rows"),
        (F.sum("len") / F.sum("len_n")).alias("avg_comment_length"),
        F.abs(F.log2(total) - F.sum(n * F.log2(n)) / total).alias("entropy_bits"),
    )


def _users_summary(users: DataFrame) -> DataFrame:
    x, y = F.col("up_votes").cast("double"), F.col("down_votes").cast("double")
    m = users.agg(
        F.count(F.lit(1)).alias("users_rows"),
        F.avg(x).alias("mean_up_votes"), F.avg(y).alias("mean_down_votes"),
        F.covar_pop(x, y).alias("cov"), F.stddev_pop(x).alias("sx"), F.stddev_pop(y).alias("sy"),
    )
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return m.select("users_rows", "mean_up_votes", "mean_down_votes", r.alias("pearson_r"))


def _badges_summary(badges: DataFrame, threshold: int = 3) -> DataFrame:
    per_holder = badges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_holder.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("badges_rows"),
        F.count(F.when(F.col("n") < threshold, 1)).alias("users_with_few_badges"),
    )


def forum_statistics(posts: DataFrame, comments: DataFrame, users: DataFrame, badges: DataFrame) -> DataFrame:
    """One report row of all forum statistics; one scan per table."""
    parts = [_posts_summary(posts), _comments_summary(comments), _users_summary(users), _badges_summary(badges)]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in REPORT_COLUMNS])


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report row as Parquet to ``path`` (replacing it) and read it back."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)
