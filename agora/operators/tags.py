"""Tag analytics over questions.

A question's tag names come from ``functions.text.tag_names``: split on
'><', strip '<' and '>', trim, lower-case, drop empties, once per question.
Tags are exploded row-locally (a question carries a handful), then counted
with partial aggregation; per-year top-k uses a window whose rank filter
Spark applies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.arrays import with_computed
from agora.functions.text import tag_names

TAG_NAMES_SQL = ("list_distinct(list_filter(list_transform(string_split(coalesce(tags, ''), '><'), "
                 "lambda t: lower(trim(translate(t, '<>', '')))), lambda t: t <> ''))")


def question_tags(posts: DataFrame, *extra: str) -> DataFrame:
    """One row per (question, tag name), with any extra question columns."""
    q = posts.where(F.col("post_type_id") == 1)
    return q.select("id", *extra, F.explode(tag_names(F.col("tags"))).alias("tag"))


def _question_tags_cte(*extra: str) -> str:
    cols = "".join(f", {c}" for c in extra)
    return (f"WITH qt AS (SELECT id{cols}, unnest({TAG_NAMES_SQL}) AS tag "
            f"FROM posts WHERE post_type_id = 1)\n")


def tag_post_counts(posts: DataFrame) -> DataFrame:
    return question_tags(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("question_count"))


TAG_POST_COUNTS_SQL = _question_tags_cte() + "SELECT tag, COUNT(*) AS question_count FROM qt GROUP BY tag"


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Questions per pair of different tag names (tag_a < tag_b).

    Pairs are formed inside each question's own short tag list, never
    across questions.
    """
    q = with_computed(posts.where(F.col("post_type_id") == 1).select("tags"), "t",
                      F.array_sort(tag_names(F.col("tags"))))
    pairs = q.select(F.explode(F.flatten(F.transform(
        F.col("t"),
        lambda a, i: F.transform(F.slice(F.col("t"), i + 2, F.size(F.col("t"))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("question_count")))


TAG_COOCCURRENCE_SQL = _question_tags_cte() + """
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS question_count
FROM qt a JOIN qt b ON a.id = b.id AND a.tag < b.tag GROUP BY a.tag, b.tag
"""


def top_tags_per_year(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags per calendar year (tie: tag in byte order)."""
    qt = question_tags(posts.where(F.col("creation_date").isNotNull()), "creation_date")
    counts = qt.groupBy(F.year("creation_date").alias("year"), "tag").agg(F.count(F.lit(1)).alias("question_count"))
    w = Window.partitionBy("year").orderBy(F.desc("question_count"), "tag")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", "tag", "question_count"))


TOP_TAGS_PER_YEAR_SQL = _question_tags_cte("creation_date") + """
SELECT year, CAST(rank AS INT) AS rank, tag, question_count FROM (
  SELECT year, tag, question_count,
         row_number() OVER (PARTITION BY year ORDER BY question_count DESC, tag) AS rank
  FROM (SELECT CAST(year(creation_date) AS INT) AS year, tag, COUNT(*) AS question_count
        FROM qt WHERE creation_date IS NOT NULL GROUP BY ALL) c) r
WHERE rank <= 10
"""


def unanswered_questions_per_tag(posts: DataFrame) -> DataFrame:
    qt = question_tags(posts, "answer_count")
    return (qt.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"),
                                  F.count(F.when(F.col("answer_count") == 0, 1)).alias("unanswered"))
            .withColumn("unanswered_share", F.col("unanswered") / F.col("questions")))


UNANSWERED_QUESTIONS_PER_TAG_SQL = _question_tags_cte("answer_count") + """
SELECT tag, COUNT(*) AS questions, COUNT(*) FILTER (WHERE answer_count = 0) AS unanswered,
       COUNT(*) FILTER (WHERE answer_count = 0) / COUNT(*) AS unanswered_share
FROM qt GROUP BY tag
"""


def question_close_rate_per_tag(posts: DataFrame) -> DataFrame:
    qt = question_tags(posts, "close_date")
    return (qt.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"),
                                  F.count("close_date").alias("closed"))
            .withColumn("close_rate", F.col("closed") / F.col("questions")))


QUESTION_CLOSE_RATE_PER_TAG_SQL = _question_tags_cte("close_date") + """
SELECT tag, COUNT(*) AS questions, COUNT(close_date) AS closed, COUNT(close_date) / COUNT(*) AS close_rate
FROM qt GROUP BY tag
"""


def approx_distinct_tags_per_year(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tag names per year (HyperLogLog++, relative error ``rsd``)."""
    qt = question_tags(posts.where(F.col("creation_date").isNotNull()), "creation_date")
    return (qt.groupBy(F.year("creation_date").alias("year"))
            .agg(F.approx_count_distinct("tag", rsd).cast("double").alias("tags")))
