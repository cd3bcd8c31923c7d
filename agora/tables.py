"""Access to the typed forum tables stored as Parquet.

A tables folder holds ``posts.parquet``, ``comments.parquet``,
``users.parquet``, ``badges.parquet``, ``dump_lines.parquet`` and, for jobs
on answers, ``post_threads.parquet``.  Readers select only the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORUM_TABLES = ("posts", "comments", "users", "badges")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comments")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users")


def badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "badges")


def post_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_threads")


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")
