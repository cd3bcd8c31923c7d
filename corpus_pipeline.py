"""From raw documents to packed training tokens, stage by stage.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it, so a stage can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.llm import decontamination, near_duplicates, quality_rules, source_mix, token_shards
from agora.session import scratch_path
from agora.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix takes them."""
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the packed token files."""
    return token_shards.encode_and_read(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, stage.__name__)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
