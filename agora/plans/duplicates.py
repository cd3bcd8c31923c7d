"""Merge questions that were posted more than once.

Layout of the output::

    <out>/posts.parquet  post_threads.parquet  comments.parquet   the tables without the merged questions
    <out>/redirects                                               question_id, kept_id
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.operators.text import duplicate_question_links
from agora.tables import table_path


def _redirected(rows: DataFrame, column: str, redirects: DataFrame) -> DataFrame:
    """``rows`` with the kept question wherever ``column`` names a merged one."""
    a, b = rows.alias("a"), redirects.alias("b")
    kept = F.coalesce("b.kept_id", f"a.{column}").cast(rows.schema[column].dataType).alias(column)
    return (a.join(b, F.col(f"a.{column}") == F.col("b.question_id"), "left")
            .select(*[kept if c == column else F.col(f"a.{c}") for c in rows.columns]))


def merge_duplicate_questions(posts: DataFrame, post_threads: DataFrame, comments: DataFrame, out_folder: str,
                              min_similarity: float = 0.8) -> DataFrame:
    """Keep the lowest id of each group of like questions and move the others' answers and comments to it.

    Questions are in one group if a chain of questions joins them, each at
    least ``min_similarity`` like the next.  Returns one row per merged
    question: question_id, kept_id and the numbers of its answers and comments
    that moved.  A second run over the written tables merges nothing, and a
    rerun into the same folder replaces its tables.
    """
    out, spark = out_folder.rstrip("/"), posts.sparkSession
    groups = connected_components(duplicate_question_links(posts, min_similarity))
    (groups.where("id != component").select(F.col("id").cast("long").alias("question_id"), F.col("component").cast("long").alias("kept_id"))
     .write.mode("overwrite").parquet(f"{out}/redirects"))
    redirects = spark.read.parquet(f"{out}/redirects")
    gone = redirects.select("question_id")
    merged = {
        "posts": posts.join(gone, posts["id"] == gone["question_id"], "left_anti"),
        "post_threads": _redirected(post_threads.join(gone, post_threads["post_id"] == gone["question_id"], "left_anti"), "parent_id", redirects),
        "comments": _redirected(comments, "post_id", redirects),
    }
    for name, rows in merged.items():
        rows.write.mode("overwrite").parquet(table_path(out, name))
    replies = post_threads.select("post_id", F.col("parent_id").alias("question_id")).join(gone, "question_id")
    answers = (posts.where("post_type_id = 2").select(F.col("id").alias("post_id")).join(replies, "post_id")
               .groupBy("question_id").agg(F.count(F.lit(1)).alias("answers")))
    remarks = (comments.select(F.col("post_id").alias("question_id")).join(gone, "question_id")
               .groupBy("question_id").agg(F.count(F.lit(1)).alias("comments")))
    return (redirects.join(answers, "question_id", "left").join(remarks, "question_id", "left")
            .select("question_id", "kept_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("answers", "comments")]))
