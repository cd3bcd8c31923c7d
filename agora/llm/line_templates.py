"""Drop lines whose template recurs in many documents.

Lines are sorted into a tree of fixed depth: first by their number of tokens,
then by their leading tokens, with tokens that hold a digit read as variable
fields.  Inside a leaf, lines that are equal but for one part of them share a
template ("Read more stories from * on our site"), and so do equal lines.
Templates found in several documents are boilerplate: all their lines go but
the first one.  Whether lines share a template depends on nothing but them, so
other lines of a leaf never change what is dropped.

Everything here is DataFrame functions, and only hashes are shuffled until the
texts meet the numbers of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.session import stored
from agora.tables import read_table

DEPTH = 3
PARTS = 8
CONSTANT = 0.8


def _templates(tokens: Column, n: Column) -> Column:
    """Hashes of a line's templates: the whole line, and the line without each of PARTS even runs of tokens.

    The leading tokens are part of every template.  A run is left out only if it
    lies behind them and a share of CONSTANT of the line is left.
    """
    edge = [F.floor(n * i / PARTS).cast("int") for i in range(PARTS + 1)]
    without = [F.when((edge[i] >= DEPTH) & (edge[i + 1] > edge[i]) & (edge[i + 1] - edge[i] <= n * (1 - CONSTANT) + 1e-9), F.xxhash64(
        F.lit(i), n, F.slice(tokens, 1, edge[i]), F.slice(tokens, edge[i + 1] + 1, n - edge[i + 1]))) for i in range(PARTS)]
    return F.array_compact(F.array(F.xxhash64(tokens), *without))


def line_table(docs: DataFrame) -> DataFrame:
    """doc_id, number and templates of each line with a token."""
    lines = docs.where("text is not null and doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    line = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*", "<*>")).otherwise(line)
    lines = lines.select("doc_id", "number", masked.alias("masked")).where("masked != ''")
    tokens = lines.select("doc_id", "number", F.explode(F.array(F.split("masked", r"\s+"))).alias("tokens"))
    return tokens.select("doc_id", "number", _templates(F.col("tokens"), F.size("tokens")).alias("templates"))


def recurring_lines(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """doc_id and number of every line to drop.

    Most templates occur once.  They go in a first count of lines, which is
    combined before the shuffle; documents are counted for the others only.
    """
    lines = stored(line_table(docs), "lines").select("doc_id", "number", F.explode("templates").alias("template"))
    shared = (lines.groupBy("template").agg(F.count(F.lit(1)).alias("lines"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where((F.col("lines") >= min_documents) & (F.col("low") < F.col("high"))).select("template"))
    named = stored(lines.join(shared, "template"), "shared-lines")
    templates = (named.groupBy("template", "doc_id").agg(F.min("number").alias("number"))
                 .groupBy("template").agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "number")).alias("first"))
                 .where(F.col("documents") >= min_documents).select("template", "first"))
    return named.join(templates, "template").where(F.struct("doc_id", "number") != F.col("first")).select("doc_id", "number")


def drop_recurring_lines(docs: DataFrame, min_documents: int = 3) -> DataFrame:
    """doc_id, text without the dropped lines, n_lines and n_dropped for every row of ``docs``.

    A template that occurs in ``min_documents`` documents or more keeps its
    first line (smallest doc_id, then line number) and loses all others.
    Lines without a token always stay; a null text stays null with no lines.
    Rows without a doc_id are left whole; rows that share one count as one
    document and lose the same line numbers.
    """
    dropped = (recurring_lines(docs, min_documents).distinct()
               .groupBy("doc_id").agg(F.collect_list("number").alias("dropped")))
    joined = docs.select("doc_id", "text").join(dropped, "doc_id", "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda line, i: ~F.array_contains("dropped", i))
    return (joined.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("left"),
                          F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"))
            .select("doc_id", F.col("left").alias("text"), F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.col("n_dropped").cast("long").alias("n_dropped")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))
