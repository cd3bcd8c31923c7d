"""Per-user profiles, rankings and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame, badges: DataFrame) -> DataFrame:
    """Questions, answers, comments written and received, and badges per user.

    Each source is reduced to per-user counts with partial aggregation; the
    counts are stacked and summed in one aggregation, then attached to users
    in a single join.  Ids that name no user fall away in that join.
    """
    zero = F.lit(0).cast("bigint")

    def counts(df: DataFrame, key: str, **cols) -> DataFrame:
        names = ("questions", "answers", "comments_written", "comments_received", "badges")
        return df.groupBy(F.col(key).alias("user_id")).agg(
            *[(F.sum(cols[n]) if n in cols else F.max(zero)).cast("bigint").alias(n) for n in names])

    by_owner = counts(posts.where(F.col("owner_user_id").isNotNull()), "owner_user_id",
                      questions=F.when(F.col("post_type_id") == 1, 1).otherwise(0),
                      answers=F.when(F.col("post_type_id") == 2, 1).otherwise(0))
    written = counts(comments, "user_id", comments_written=F.lit(1))
    per_post = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("n"))
    owners = posts.where(F.col("owner_user_id").isNotNull()).select(F.col("id").alias("post_id"), "owner_user_id")
    received = counts(per_post.join(owners, "post_id"), "owner_user_id", comments_received=F.col("n"))
    held = counts(badges, "user_id", badges=F.lit(1))
    stacked = by_owner.unionByName(written).unionByName(received).unionByName(held)
    totals = stacked.groupBy("user_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                              ("questions", "answers", "comments_written", "comments_received", "badges")])
    u = users.select(F.col("id").cast("bigint").alias("user_id"))
    filled = [F.coalesce(F.col(c), zero).alias(c) for c in
              ("questions", "answers", "comments_written", "comments_received", "badges")]
    return u.join(totals, "user_id", "left").select("user_id", *filled)


USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT COUNT(*) FROM posts p WHERE p.owner_user_id = u.id AND p.post_type_id = 1) AS questions,
  (SELECT COUNT(*) FROM posts p WHERE p.owner_user_id = u.id AND p.post_type_id = 2) AS answers,
  (SELECT COUNT(*) FROM comments c WHERE c.user_id = u.id) AS comments_written,
  (SELECT COUNT(*) FROM comments c JOIN posts p ON c.post_id = p.id WHERE p.owner_user_id = u.id) AS comments_received,
  (SELECT COUNT(*) FROM badges b WHERE b.user_id = u.id) AS badges
FROM users u
"""


def user_reputation_rank(users: DataFrame, buckets: int = 64) -> DataFrame:
    """Rank = 1 + number of users with strictly higher reputation.

    Users are reduced to a reputation histogram (one row per distinct
    value).  Approximate quantiles cut the histogram into ``buckets``
    ranges; bucket totals are summed over the few buckets above, and the
    running count inside a bucket is a window over that bucket only, so no
    task orders all users or all distinct values.
    """
    hist = users.groupBy("reputation").agg(F.count(F.lit(1)).alias("c"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.agg(F.percentile_approx("reputation", probs, 1000)).scalar()
    # bounds below a value = first position of the value in sorted(bounds + [value]) - 1
    cut = F.array_position(F.sort_array(F.array_append(bounds, F.col("reputation"))), F.col("reputation")) - 1
    ranged = hist.select("reputation", "c", cut.alias("bucket"))
    totals = ranged.groupBy("bucket").agg(F.sum("c").alias("t"))
    above = totals.select("bucket", F.coalesce(F.sum("t").over(
        Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("above"))
    within = Window.partitionBy("bucket").orderBy(F.desc("reputation")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (ranged.join(F.broadcast(above), "bucket")
             .select("reputation", (F.col("above") + F.coalesce(F.sum("c").over(within), F.lit(0)) + 1)
                     .cast("bigint").alias("rank")))
    # Many users share the lowest reputations, so each value is dealt over several tasks.
    salts = 32
    ranks = ranks.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return (users.select(F.col("id").cast("bigint").alias("user_id"), "reputation",
                         F.pmod("id", F.lit(salts)).cast("int").alias("salt"))
            .join(ranks, ["reputation", "salt"], "left")
            .select("user_id", "reputation", "rank"))


USER_REPUTATION_RANK_SQL = """
SELECT id AS user_id, reputation, rank() OVER (ORDER BY reputation DESC) AS rank FROM users
"""


def users_without_badges(users: DataFrame, badges: DataFrame) -> DataFrame:
    holders = badges.select(F.col("user_id").alias("id")).distinct()
    return (users.join(holders, "id", "left_anti")
            .select(F.col("id").cast("bigint").alias("user_id"), "display_name"))


USERS_WITHOUT_BADGES_SQL = """
SELECT id AS user_id, display_name FROM users WHERE id NOT IN (SELECT user_id FROM badges WHERE user_id IS NOT NULL)
"""


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def signup_cohort_activity(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct commenting users per signup month and months since signup.

    Comments are first reduced to distinct (user, month) pairs, so the join
    with users carries at most one row per user and month.
    """
    active = comments.select("user_id", F.trunc(F.col("creation_date").cast("date"), "month").alias("m")).distinct()
    cohorts = users.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), F.trunc(F.col("created_at").cast("date"), "month").alias("cohort_month"))
    joined = active.join(cohorts, "user_id").withColumn(
        "months_since", (_month_index(F.col("m")) - _month_index(F.col("cohort_month"))).cast("int"))
    return (joined.where(F.col("months_since") >= 0)
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("active_users")))


SIGNUP_COHORT_ACTIVITY_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', creation_date) AS DATE) AS m FROM comments),
c AS (SELECT id AS user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM users WHERE created_at IS NOT NULL)
SELECT cohort_month, CAST((year(m) * 12 + month(m)) - (year(cohort_month) * 12 + month(cohort_month)) AS INT) AS months_since,
       COUNT(*) AS active_users
FROM a JOIN c USING (user_id)
WHERE (year(m) * 12 + month(m)) - (year(cohort_month) * 12 + month(cohort_month)) >= 0
GROUP BY ALL
"""


def top_askers_per_year(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` owners with the most questions per year (tie: lower id)."""
    q = posts.where((F.col("post_type_id") == 1) & F.col("creation_date").isNotNull()
                    & F.col("owner_user_id").isNotNull() & (F.col("owner_user_id") != -1))
    counts = q.groupBy(F.year("creation_date").alias("year"), F.col("owner_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("questions"))
    w = Window.partitionBy("year").orderBy(F.desc("questions"), "user_id")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "rank", F.col("user_id").cast("bigint").alias("user_id"), "questions"))


TOP_ASKERS_PER_YEAR_SQL = """
SELECT year, CAST(rank AS INT) AS rank, user_id, questions FROM (
  SELECT year, user_id, questions, row_number() OVER (PARTITION BY year ORDER BY questions DESC, user_id) AS rank
  FROM (SELECT CAST(year(creation_date) AS INT) AS year, owner_user_id AS user_id, COUNT(*) AS questions
        FROM posts WHERE post_type_id = 1 AND creation_date IS NOT NULL AND owner_user_id <> -1 GROUP BY ALL) c) r
WHERE rank <= 3
"""
