"""Frequent combinations: tags that go together and orders in which badges are earned."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import tag_names, with_normalized_name
from agora.session import stored

LONGEST_SEQUENCE = 1000
PROJECTED_ITEMS = 32_000_000


def _least(total: int, share: float, number: int) -> int:
    """The smallest whole count that is at least ``number`` and at least ``share`` of ``total``."""
    return max(number, math.ceil(round(total * share, 6)))


def tag_association_rules(posts: DataFrame, min_share: float = 0.0001, min_questions: int = 3) -> DataFrame:
    """given, tag, questions, confidence and lift: how surely a question with all of ``given`` has ``tag`` too.

    Covers every set of two or more tags that enough questions carry.  Sets are
    grown from a prefix tree of the questions' tags, whose branches are dealt
    to tasks, so rare combinations are never counted.
    """
    tagged = stored(posts.where(F.col("post_type_id") == 1).select(tag_names(F.col("tags")).alias("items"))
                    .where(F.size("items") > 0), "question-tags")
    total = tagged.count()
    if not total:
        return posts.sparkSession.createDataFrame([], "given array<string>, tag string, questions long, confidence double, lift double")
    support = (_least(total, min_share, min_questions) - 0.5) / total
    sets = stored(FPGrowth(itemsCol="items", minSupport=support).fit(tagged).freqItemsets
                  .select(F.array_sort("items").alias("items"), "freq"), "tag-sets")
    rules = (sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("tag"))
             .select(F.array_remove("items", F.col("tag")).alias("given"), "tag", F.col("freq").alias("questions")))
    wholes = sets.select(F.col("items").alias("given"), F.col("freq").alias("with_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), F.col("freq").alias("with_tag"))
    confidence = F.col("questions") / F.col("with_given")
    return (rules.join(wholes, "given").join(single, "tag")
            .select("given", "tag", "questions", confidence.alias("confidence"),
                    (confidence / (F.col("with_tag") / F.lit(total))).alias("lift")))


def badge_award_sequences(badges: DataFrame, min_share: float = 0.02, min_users: int = 5) -> DataFrame:
    """badges and users: every order of two or more badges that enough users earned on strictly later dates.

    Other awards may lie between.  Undated awards are left out; repeats, case
    and outer spaces of names play no part.
    """
    dated = with_normalized_name(badges.where(F.col("date").isNotNull()).select("user_id", "date", "name"), "name", "badge")
    days = dated.groupBy("user_id", "date").agg(F.collect_set("badge").alias("names"))
    sequences = stored(days.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("date", "names"))).alias("days"))
                       .select(F.col("days.names").alias("sequence")), "award-sequences")
    total = sequences.count()
    if not total:
        return badges.sparkSession.createDataFrame([], "badges array<string>, users long")
    support = (_least(total, min_share, min_users) - 0.5) / total
    found = PrefixSpan(minSupport=support, maxPatternLength=LONGEST_SEQUENCE, maxLocalProjDBSize=PROJECTED_ITEMS).findFrequentSequentialPatterns(sequences)
    one_by_one = F.forall("sequence", lambda names: F.size(names) == 1)
    return found.where((F.size("sequence") > 1) & one_by_one).select(F.flatten("sequence").alias("badges"), F.col("freq").alias("users"))
