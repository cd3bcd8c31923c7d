"""Whole ingest job: dump folder -> four typed Parquet tables + quarantine.

Header lines are dropped wherever they appear.  The typed tables lie where
``agora.jobs`` looks for them, so every job runs on an ingested dump.  Layout::

    <out>/posts.parquet  comments.parquet  users.parquet  badges.parquet   typed tables
    <out>/quarantine                                                       file_name, line, reason

A rerun replaces every output folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources import dump
from agora.tables import table_path


def ingest_dump(spark: SparkSession, dump_folder: str, out_folder: str) -> DataFrame:
    """Type every line of the dump, write the tables and quarantine, report counts.

    The five outputs are written side by side.  Bad lines take a second pass
    over the text, which is cheaper than holding a large dump in memory.

    Returns one row per file: file_name, data_lines (non-header lines),
    loaded_rows and quarantined_rows, read from what was written.
    """
    out = out_folder.rstrip("/")
    outputs = {table_path(out, t): rows for t, rows in dump.load_dump(spark, dump_folder).items()}
    outputs[f"{out}/quarantine"] = dump.dump_quarantine(spark, dump_folder)
    with ThreadPoolExecutor(len(outputs)) as pool:
        list(pool.map(lambda o: o[1].write.mode("overwrite").parquet(o[0]), outputs.items()))
    return ingest_report(spark, out)


def ingest_report(spark: SparkSession, out_folder: str) -> DataFrame:
    """Per-file counts of an ingest output folder (four rows, zeros allowed)."""
    out = out_folder.rstrip("/")
    quarantine = spark.read.parquet(f"{out}/quarantine").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("quarantined_rows"))
    frames = [spark.read.parquet(table_path(out, t)).agg(F.count(F.lit(1)).alias("loaded_rows"))
              .select(F.lit(spec.file_name).alias("file_name"), "loaded_rows")
              for t, spec in dump.DUMP_FILES.items()]
    loaded = frames[0]
    for f in frames[1:]:
        loaded = loaded.unionByName(f)
    q = F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("bigint")
    return (loaded.join(quarantine, "file_name", "left")
            .select("file_name", (F.col("loaded_rows") + q).alias("data_lines"), "loaded_rows",
                    q.alias("quarantined_rows")))


def write_quarantine(spark: SparkSession, dump_folder: str, out_folder: str) -> DataFrame:
    """Write every bad line of the dump to ``out_folder`` and return it."""
    dump.dump_quarantine(spark, dump_folder).write.mode("overwrite").parquet(out_folder)
    return spark.read.parquet(out_folder)
