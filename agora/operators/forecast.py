"""Forecast which commenters come back in the coming quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import cut_lineage

#: Past quarters to learn from; a full year evens out the seasons.
LEARN_FROM = 4


def quarterly_activity(comments: DataFrame, posts: DataFrame, badges: DataFrame, until: dt.date) -> DataFrame:
    """What each user (id >= 1) did in each quarter before ``until``.

    Quarters are numbered without gaps.  ``first`` and ``last`` are the days of
    the user's first and last comment in the quarter.
    """
    def dated(rows: DataFrame, user: str, at: str, kind: str) -> DataFrame:
        return (rows.select(F.col(user).cast("long").alias("user_id"), F.col(at).cast("date").alias("day"), F.lit(kind).alias("kind"))
                .where((F.col("user_id") >= 1) & (F.col("day") < F.lit(until))))

    events = (dated(comments, "user_id", "creation_date", "comments").unionByName(dated(posts, "owner_user_id", "creation_date", "posts"))
              .unionByName(dated(badges, "user_id", "date", "badges")))
    commented = F.when(F.col("kind") == "comments", F.col("day"))
    return (events.groupBy("user_id", (F.year("day") * 4 + F.quarter("day")).alias("quarter"))
            .agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("comments", "posts", "badges")],
                 F.min(commented).alias("first"), F.max(commented).alias("last")))


def standing(activity: DataFrame, quarters: list[int]) -> DataFrame:
    """``features`` of everyone who commented before each of ``quarters`` (column ``at``), from earlier quarters only."""
    later = F.filter(F.array(*map(F.lit, quarters)), lambda q: q > F.col("quarter"))
    start = F.make_date(F.floor((F.col("at") - 1) / 4).cast("int"), (F.col("at") - 1) % 4 * 3 + 1, F.lit(1))

    def recent(column: str, n: int) -> Column:
        return F.sum(F.when(F.col("at") - F.col("quarter") <= n, F.col(column)).otherwise(0))

    sums = (activity.withColumn("at", F.explode(later)).groupBy("user_id", "at")
            .agg(F.sum("comments").alias("comments"), recent("comments", 1).alias("comments_quarter"), recent("comments", 4).alias("comments_year"),
                 F.count_if(F.col("comments") > 0).alias("quarters"), F.sum("posts").alias("posts"), recent("posts", 4).alias("posts_year"),
                 F.sum("badges").alias("badges"), F.min("first").alias("first"), F.max("last").alias("last"))
            .where("comments > 0"))
    counts = ("comments", "comments_quarter", "comments_year", "quarters", "posts", "posts_year", "badges")
    age, silence = F.datediff(start, "first"), F.datediff(start, "last")
    return sums.select("user_id", "at", *[F.log1p(F.col(c).cast("double")).alias(c) for c in counts],
                       F.log1p(age.cast("double")).alias("age"), F.log1p(silence.cast("double")).alias("silence"),
                       F.log(F.col("comments") / (age + 30)).alias("rate"), (F.col("quarters") / (age / 91 + 1)).alias("steadiness"))


def return_forecast(comments: DataFrame, posts: DataFrame, badges: DataFrame, until: dt.date) -> DataFrame:
    """``return_probability`` that each past commenter comments in the quarter that begins on ``until``.

    A logistic regression learns from the last LEARN_FROM quarters who came
    back, given what was known when each began.  No row from ``until`` on is
    read, and probabilities are rounded to six places, so that later rows
    change nothing.  Without an earlier quarter to learn from all get 0.5.
    """
    if (until.month - 1) % 3 or until.day != 1:
        raise ValueError(f"{until} does not begin a quarter")
    now = until.year * 4 + (until.month - 1) // 3 + 1
    activity = cut_lineage(quarterly_activity(comments, posts, badges, until))
    came = activity.where("comments > 0").select("user_id", F.col("quarter").alias("at"), F.lit(1.0).alias("came"))
    train = cut_lineage(standing(activity, list(range(now - LEARN_FROM, now))).join(came, ["user_id", "at"], "left")
                        .withColumn("label", F.coalesce("came", F.lit(0.0))).drop("came"))
    asked = standing(activity, [now])
    if train.isEmpty():
        return asked.select("user_id", F.lit(0.5).alias("return_probability"))
    inputs = [c for c in asked.columns if c not in ("user_id", "at")]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=200)]).fit(train)
    return model.transform(asked).select("user_id", F.round(vector_to_array("probability")[1], 6).alias("return_probability"))
