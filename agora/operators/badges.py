"""Badge analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import with_normalized_name


def badge_name_counts(badges: DataFrame) -> DataFrame:
    """Awards and distinct holders per normalised badge name."""
    b = with_normalized_name(badges.select("name", "user_id"), "name", "badge")
    return b.groupBy("badge").agg(F.count(F.lit(1)).alias("awards"),
                                  F.count_distinct("user_id").alias("holders"))


BADGE_NAME_COUNTS_SQL = r"""
SELECT lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS badge,
       COUNT(*) AS awards, COUNT(DISTINCT user_id) AS holders
FROM badges GROUP BY 1
"""


def badge_class_counts_per_user(badges: DataFrame) -> DataFrame:
    """Gold (1), silver (2) and bronze (3) award counts per badge holder."""
    cls = F.col("class_number")
    return badges.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.count(F.when(cls == 1, 1)).alias("gold"),
        F.count(F.when(cls == 2, 1)).alias("silver"),
        F.count(F.when(cls == 3, 1)).alias("bronze"))


BADGE_CLASS_COUNTS_PER_USER_SQL = """
SELECT user_id, COUNT(*) FILTER (WHERE class_number = 1) AS gold,
       COUNT(*) FILTER (WHERE class_number = 2) AS silver,
       COUNT(*) FILTER (WHERE class_number = 3) AS bronze
FROM badges GROUP BY user_id
"""


def first_badge_per_user(badges: DataFrame) -> DataFrame:
    """Earliest dated award per user; a date tie goes to the lowest name in byte order."""
    first = (badges.where(F.col("date").isNotNull())
             .groupBy(F.col("user_id").cast("bigint").alias("user_id"))
             .agg(F.min(F.struct("date", "name")).alias("f")))
    return first.select("user_id", F.col("f.name").alias("name"), F.col("f.date").alias("date"))


FIRST_BADGE_PER_USER_SQL = """
SELECT user_id, arg_min(name, (date, name)) AS name, MIN(date) AS date
FROM badges WHERE date IS NOT NULL GROUP BY user_id
"""


def badge_award_streaks(badges: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days with at least one award, per user.

    Columns: user_id, award_days (distinct days with a dated award),
    longest_streak_days, and longest_streak_start (the earliest start among
    runs of that length).  Undated awards are skipped.

    Awards are first reduced to distinct (user, day) pairs by a partial
    aggregation, so repeated and same-day awards never reach the window; the
    window per user then orders at most one row per calendar day of the data's
    time span, however many awards a busy user collects.  Consecutive days
    share ``day - row_number``, which labels each run (gaps and islands).
    """
    days = (badges.where(F.col("date").isNotNull() & F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("bigint").alias("user_id"), F.col("date").cast("date").alias("day"))
            .distinct())
    order = Window.partitionBy("user_id").orderBy("day")
    runs = (days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(order)))
            .groupBy("user_id", "run")
            .agg(F.count(F.lit(1)).alias("length"), F.min("day").alias("start")))
    best = F.struct(F.col("length"), (-F.unix_date(F.col("start"))).alias("earlier"))
    return runs.groupBy("user_id").agg(
        F.sum("length").cast("bigint").alias("award_days"),
        F.max("length").cast("int").alias("longest_streak_days"),
        F.max_by("start", best).alias("longest_streak_start"))


BADGE_AWARD_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(date AS DATE) AS day FROM badges
           WHERE date IS NOT NULL AND user_id IS NOT NULL),
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run
      FROM d),
s AS (SELECT user_id, run, COUNT(*) AS length, MIN(day) AS start FROM i GROUP BY user_id, run),
m AS (SELECT *, MAX(length) OVER (PARTITION BY user_id) AS longest FROM s)
SELECT user_id, CAST(SUM(length) AS BIGINT) AS award_days, CAST(MAX(length) AS INTEGER) AS longest_streak_days,
       MIN(start) FILTER (WHERE length = longest) AS longest_streak_start
FROM m GROUP BY user_id
"""
