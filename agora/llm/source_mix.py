"""Mix the sources of a corpus to target weights.

Every source gets a word budget.  Which documents fill it is decided by a hash
of the doc_id: the documents below a threshold are in.  The threshold comes
from histograms of words by source and hash bucket; the one bucket in which a
source's budget runs out is split again into finer buckets, until it holds a
single hash.  No document is ever sorted against another, and a larger budget
always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.session import cut_lineage
from agora.tables import read_table

HASH_BITS = 63
LEVEL_BITS = 9
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """A weight for each source, repeating ``cycle`` over the sources by code point, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (rank % len(cycle) + 1).cast("int")).alias("weight"))


def budgets(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """source, source_size and target: ``share`` of all words split by weight, no source above its cap.

    What a capped source can't use goes to the others by weight.  A source is
    capped when the common level (words for each unit of weight) exceeds its
    own ratio of cap to weight, so sorting by that ratio finds the level in one
    pass over the table of sources, which has a row for each source only.
    """
    joined = (sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
              .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight"),
                      (F.col("source_size") * max_repeats).alias("cap")))
    ratio = F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(0.0))
    order = Window.orderBy("ratio", "source")
    everything = Window.partitionBy()
    usable = F.when(F.col("weight") > 0, F.col("cap")).otherwise(F.lit(0.0))
    before = F.coalesce(F.sum(usable).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(everything) * share - before, rest)
    fits = F.col("level") <= F.col("ratio")
    return (joined.withColumn("ratio", ratio).withColumn("level", level)
            .withColumn("common", F.min(F.when(fits, F.struct("ratio", "source", "level"))).over(everything)["level"])
            .select("source", "source_size", F.when(F.col("weight") <= 0, F.lit(0.0)).otherwise(
                F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))).alias("target")))


def _thresholds(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """source and threshold: hashes below it are taken once more than the full repeats.

    ``open`` holds, for each source, the bucket (a hash prefix) in which the
    budget runs out and the words still needed from it.
    """
    open_ = cut_lineage(plan.select("source", F.lit(0).cast("long").alias("prefix"), "need").where("need > 0"))
    done = None
    used = 0
    while True:
        bits = min(LEVEL_BITS, HASH_BITS - used)
        shift = HASH_BITS - used - bits
        inside = sized.join(open_.withColumnRenamed("source", "named"),
                            F.col("source").eqNullSafe(F.col("named")) & (F.shiftright("h", shift + bits) == F.col("prefix")))
        histogram = (inside.groupBy("source", "need", F.shiftright("h", shift).alias("prefix"))
                     .agg(F.sum("size").alias("words"), F.min("h").alias("low"), F.max("h").alias("high")))
        upto = Window.partitionBy("source").orderBy("prefix")
        over = (histogram.withColumn("total", F.sum("words").over(upto)).where("total > need")
                .groupBy("source").agg(F.min_by(F.struct("prefix", "words", "total", "need", "low", "high"), "prefix").alias("b"))
                .select("source", "b.*").withColumn("left", F.col("need") - (F.col("total") - F.col("words"))))
        over = cut_lineage(over)
        used += bits
        single = (F.col("low") == F.col("high")) if used < HASH_BITS else F.lit(True)
        # The last bucket is one hash: it is in if that brings the source closer to its target.
        ended = over.where(single).select(
            "source", F.when(F.col("left") * 2 >= F.col("words"), F.col("high") + 1).otherwise(F.col("low")).alias("threshold"))
        done = ended if done is None else done.unionByName(ended)
        open_ = over.where(~single).select("source", "prefix", F.col("left").alias("need"))
        if open_.isEmpty():
            return done


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """doc_id, source, size, source_size, target and copies for every row of ``docs``.

    ``copies`` says how often the mix takes the document: as often as the
    source's budget holds the whole source, and once more for hashes below the
    source's threshold.  A null text has size 0 and a null source is a source
    of its own.  Rows that share a doc_id are taken alike.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", word_count(docs["text"]).alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("h")))
    sizes = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = cut_lineage(budgets(sizes, weights if weights is not None else cycled_weights(sizes), share, max_repeats)
                       .withColumn("full", full).withColumn("need", F.col("target") - F.col("full") * F.col("source_size")))
    cuts = _thresholds(sized, plan).withColumnRenamed("source", "cut_source")
    plan = (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .select(F.col("source").alias("named"), "source_size", "target", "full", F.coalesce("threshold", F.lit(0)).alias("threshold")))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("named")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("full") + (F.col("h") < F.col("threshold")).cast("long")).alias("copies")))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    plan = (mix(docs, weights, share).where("copies > 0")
            .groupBy(F.col("doc_id").alias("id"), F.col("source").alias("named")).agg(F.max("copies").alias("copies")))
    same = docs["doc_id"].eqNullSafe(plan["id"]) & docs["source"].eqNullSafe(plan["named"])
    return (docs.join(plan, same).select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), plan["copies"])).alias("mix copy"))
            .drop("mix copy"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mix(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
