"""Data-quality checks: dangling references, repeated rows, duplicate
titles and names, clock errors and stored counters that disagree with data.

Ids are counted per value before any join (partial aggregation), so a hot
id costs one row on the join's probe side, not one per source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.times import seconds_between
from agora.functions.text import with_normalized_name


def _dangling(name: str, source: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    per_id = source.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
    known = target.select(F.col(target_col).alias("ref"))
    missing = per_id.join(known, "ref", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count(F.lit(1)).alias("dangling_ids"),
    ).select(F.lit(name).alias("reference"), "dangling_rows", "dangling_ids")


def dangling_references(posts: DataFrame, comments: DataFrame, users: DataFrame, badges: DataFrame) -> DataFrame:
    """For each of the four references, rows and distinct ids that point nowhere."""
    parts = [
        _dangling("comments.post_id", comments, "post_id", posts, "id"),
        _dangling("comments.user_id", comments, "user_id", users, "id"),
        _dangling("posts.owner_user_id", posts, "owner_user_id", users, "id"),
        _dangling("badges.user_id", badges, "user_id", users, "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dangling_sql(name: str, src: str, col: str, tgt: str) -> str:
    return f"""SELECT '{name}' AS reference, COUNT(*) AS dangling_rows, COUNT(DISTINCT s.{col}) AS dangling_ids
FROM {src} s WHERE s.{col} IS NOT NULL AND s.{col} NOT IN (SELECT id FROM {tgt} WHERE id IS NOT NULL)"""


DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join([
    _dangling_sql("comments.post_id", "comments", "post_id", "posts"),
    _dangling_sql("comments.user_id", "comments", "user_id", "users"),
    _dangling_sql("posts.owner_user_id", "posts", "owner_user_id", "users"),
    _dangling_sql("badges.user_id", "badges", "user_id", "users"),
])


def duplicate_comment_rows(comments: DataFrame) -> DataFrame:
    """Distinct comments rows occurring at least twice, with their copy count."""
    cols = ["post_id", "score", "text", "creation_date", "user_id"]
    return (comments.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_COMMENT_ROWS_SQL = """
SELECT post_id, score, text, creation_date, user_id, COUNT(*) AS copies
FROM comments GROUP BY ALL HAVING COUNT(*) >= 2
"""


def duplicate_question_titles(posts: DataFrame) -> DataFrame:
    """Normalised question titles shared by two or more questions."""
    q = with_normalized_name(posts.where((F.col("post_type_id") == 1) & F.col("title").isNotNull())
                             .select("id", F.col("title").alias("raw")), "raw", "title").select("id", "title")
    return (q.where(F.col("title") != "")
            .groupBy("title")
            .agg(F.count(F.lit(1)).alias("questions"), F.min("id").cast("bigint").alias("first_post_id"))
            .where(F.col("questions") >= 2))


DUPLICATE_QUESTION_TITLES_SQL = r"""
WITH q AS (SELECT id, lower(trim(regexp_replace(nfc_normalize(title), '\s+', ' ', 'g'))) AS title
           FROM posts WHERE post_type_id = 1 AND title IS NOT NULL)
SELECT title, COUNT(*) AS questions, MIN(id) AS first_post_id FROM q WHERE title <> ''
GROUP BY title HAVING COUNT(*) >= 2
"""


def display_name_collisions(users: DataFrame) -> DataFrame:
    """Normalised display names shared by two or more users."""
    u = with_normalized_name(users.select("id", "display_name"), "display_name", "name").select("id", "name")
    return (u.where(F.col("name").isNotNull() & (F.col("name") != ""))
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("users"), F.min("id").cast("bigint").alias("first_user_id"))
            .where(F.col("users") >= 2))


DISPLAY_NAME_COLLISIONS_SQL = r"""
WITH u AS (SELECT id, lower(trim(regexp_replace(nfc_normalize(display_name), '\s+', ' ', 'g'))) AS name FROM users)
SELECT name, COUNT(*) AS users, MIN(id) AS first_user_id FROM u WHERE name <> ''
GROUP BY name HAVING COUNT(*) >= 2
"""


def comments_before_post(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments stamped strictly before their post's (non-null) creation date."""
    p = posts.where(F.col("creation_date").isNotNull()).select(
        F.col("id").alias("post_id"), F.col("creation_date").alias("post_date"))
    c = comments.select("post_id", "user_id", F.col("creation_date").alias("comment_date"))
    return (c.join(p, "post_id")
            .where(F.col("comment_date") < F.col("post_date"))
            .select("post_id", "user_id", "comment_date", "post_date"))


COMMENTS_BEFORE_POST_SQL = """
SELECT c.post_id, c.user_id, c.creation_date AS comment_date, p.creation_date AS post_date
FROM comments c JOIN posts p ON c.post_id = p.id
WHERE p.creation_date IS NOT NULL AND c.creation_date < p.creation_date
"""


def comment_count_mismatch(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts whose stored comment_count differs from the comments present."""
    actual = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("actual"))
    p = posts.select(F.col("id").alias("post_id"), F.col("comment_count").alias("declared"))
    return (p.join(actual, "post_id", "left")
            .select(F.col("post_id").cast("bigint").alias("post_id"), "declared",
                    F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"))
            .where(F.col("declared") != F.col("actual")))


COMMENT_COUNT_MISMATCH_SQL = """
SELECT p.id AS post_id, p.comment_count AS declared, COALESCE(c.n, 0) AS actual
FROM posts p LEFT JOIN (SELECT post_id, COUNT(*) AS n FROM comments GROUP BY post_id) c ON c.post_id = p.id
WHERE p.comment_count <> COALESCE(c.n, 0)
"""


def first_comment_delay(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """For each dated post with comments: first comment time and the delay in seconds."""
    first = comments.groupBy("post_id").agg(F.min("creation_date").alias("first_comment_at"))
    p = posts.where(F.col("creation_date").isNotNull()).select(F.col("id").alias("post_id"), "creation_date")
    return (p.join(first, "post_id")
            .select(F.col("post_id").cast("bigint").alias("post_id"), "first_comment_at",
                    seconds_between(F.col("creation_date"), F.col("first_comment_at"))
                    .cast("bigint").alias("delay_seconds")))


FIRST_COMMENT_DELAY_SQL = """
SELECT p.id AS post_id, c.first_comment_at,
       CAST(epoch(c.first_comment_at) - epoch(p.creation_date) AS BIGINT) AS delay_seconds
FROM posts p JOIN (SELECT post_id, MIN(creation_date) AS first_comment_at FROM comments GROUP BY post_id) c
  ON c.post_id = p.id
WHERE p.creation_date IS NOT NULL
"""
