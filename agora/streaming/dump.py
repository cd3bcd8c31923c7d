"""Streaming dump ingest: type dump files as they land in a watched folder.

Files may arrive in any order; each line is typed by the dump file it
belongs to, which is the ``posts.csv``/``comments.csv``/``users.csv``/
``badges.csv`` (optionally ``.gz``) component of its path.  Good lines are
appended to four typed tables and bad lines to a quarantine, one batch
folder per micro-batch, so a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources import dump
from agora.streaming.sinks import append_batch_once, read_batches, run_to_end

_FILE_PATTERN = r"(^|/)(posts|comments|users|badges)\.csv(\.gz)?(/|$)"


def ingest_dump_stream(spark: SparkSession, folder: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Run the ingest over every file that has arrived; return rows per typed table."""
    lines = (spark.readStream.format("text")
             .option("recursiveFileLookup", "true")
             .option("lineSep", "\n")
             .option("maxFilesPerTrigger", files_per_batch)
             .load(folder)
             .select(dump.without_carriage_return("value").alias("line"),
                     F.regexp_extract(F.col("_metadata.file_path"), _FILE_PATTERN, 2).alias("table")))

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = []
        for table in dump.DUMP_FILES:
            part = batch.where(F.col("table") == table)
            append_batch_once(dump.typed(part, table), f"{out}/{table}", batch_id)
            bad.append(dump.quarantined(part, table))
        quarantine = bad[0]
        for q in bad[1:]:
            quarantine = quarantine.unionByName(q)
        append_batch_once(quarantine, f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(load), f"{out}/checkpoint")
    counts = []
    for table, spec in dump.DUMP_FILES.items():
        names = ", ".join(f"{f.name} STRING" for f in spec.fields)
        rows = read_batches(spark, f"{out}/{table}", names)
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
