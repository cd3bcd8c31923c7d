"""Graph export: build the comment edges and save them as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators.graph import comment_edges
from agora.sources.edges_csv import read_edges_csv, write_edges_csv


def export_comment_graph(spark: SparkSession, comments: DataFrame, posts: DataFrame, out_folder: str) -> DataFrame:
    """Write the weighted edges to ``out_folder`` (replacing it); return the read-back."""
    write_edges_csv(comment_edges(comments, posts), out_folder)
    return read_edges_csv(spark, out_folder)


def edges_csv_roundtrip(spark: SparkSession, edges: DataFrame, folder: str, writes: int = 2) -> DataFrame:
    """Write ``edges`` to ``folder`` ``writes`` times, each replacing the last; read back."""
    for _ in range(writes):
        write_edges_csv(edges, folder)
    return read_edges_csv(spark, folder)
