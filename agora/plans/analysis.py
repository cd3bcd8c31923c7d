"""The whole run on a raw dump: ingest, statistics, rankings and the comment graph.

Output layout, replaced by a rerun::

    <out>/posts.parquet ... badges.parquet, quarantine   as the ingest writes them
    <out>/edges                                          headerless CSV of the comment graph
    <out>/top-commenters  <out>/top-recipients           rankings, the latter with user profiles
    <out>/report                                         one row of figures
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import tables as T
from agora.operators import graph
from agora.plans import ingest, report
from agora.session import cut_lineage
from agora.sources import dump
from agora.sources.edges_csv import write_edges_csv


def last_owners(spark: SparkSession, dump_folder: str) -> DataFrame:
    """id and owner_user_id of each post, from the last good line that names an owner."""
    lines = dump.classify(dump.read_lines_in_place(spark, dump.dump_paths(spark, dump_folder)["posts"]), "posts")
    return (lines.where("reason is null and owner_user_id is not null")
            .groupBy("id").agg(F.max_by("owner_user_id", "place").alias("owner_user_id")))


def top_recipients(edges: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users whose posts drew the most comments; of repeated users lines one gives the profile."""
    ranked = graph.top_comment_recipients(edges, users.select("id").distinct(), n).drop("id")
    return (users.join(F.broadcast(ranked), F.col("post_user_id") == F.col("id"))
            .groupBy("post_user_id", "number_of_comments_sum").agg(F.max(F.struct(*users.columns)).alias("profile"))
            .select("post_user_id", "number_of_comments_sum", "profile.*")
            .orderBy(F.desc("number_of_comments_sum"), "post_user_id").limit(n))


def analyse_dump(spark: SparkSession, dump_folder: str, out_folder: str) -> DataFrame:
    """Ingest a dump folder, write tables, rankings and edges, and return the report row.

    Row counts are those of the dump's data lines, bad ones included; all other
    figures come from the typed rows.
    """
    out = out_folder.rstrip("/")
    lines = cut_lineage(ingest.ingest_dump(spark, dump_folder, out))
    posts, comments, users, badges = (T.read_table(spark, out, t) for t in T.FORUM_TABLES)

    edges = cut_lineage(graph.comment_edges(comments, last_owners(spark, dump_folder)))
    write_edges_csv(edges, f"{out}/edges")
    rankings = {"top-commenters": graph.top_commenters(edges), "top-recipients": top_recipients(edges, users)}
    for name, ranking in rankings.items():
        ranking.write.mode("overwrite").parquet(f"{out}/{name}")

    def first(name: str, key: str):
        ranked = spark.read.parquet(f"{out}/{name}")
        return ranked.agg(F.min_by(key, F.struct(-F.col("number_of_comments_sum"), key)).cast("bigint")).scalar()

    counts = {f"{table}_rows": lines.where(F.col("file_name") == spec.file_name).select("data_lines").scalar()
              for table, spec in dump.DUMP_FILES.items()}
    row = report.forum_statistics(posts, comments, users, badges).withColumns(counts).select(
        *report.REPORT_COLUMNS,
        edges.agg(F.count(F.lit(1))).scalar().alias("edges"),
        edges.agg(F.coalesce(F.sum("number_of_comments"), F.lit(0)).cast("bigint")).scalar().alias("edge_weight"),
        first("top-commenters", "comment_user_id").alias("top_commenter_id"),
        first("top-recipients", "post_user_id").alias("top_recipient_id"))
    return report.publish_report(row, f"{out}/report")
