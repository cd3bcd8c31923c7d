"""Comma-separated edge files: the graph's export format.

Headerless CSV with columns comment_user_id, number_of_comments,
post_user_id.  Writing replaces the folder's content; Spark's output
committer publishes files only when the job commits, so a rerun after a
failure leaves exactly one full copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "comment_user_id BIGINT, number_of_comments BIGINT, post_user_id BIGINT"
EDGE_COLUMNS = ("comment_user_id", "number_of_comments", "post_user_id")


def write_edges_csv(edges: DataFrame, path: str) -> None:
    edges.select(*EDGE_COLUMNS).write.mode("overwrite").option("header", "false").csv(path)


def read_edges_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EDGE_SCHEMA).option("header", "false").option("mode", "FAILFAST").csv(path)
