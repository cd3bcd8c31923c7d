"""The comment graph: who comments on whose posts, and what it ranks.

Edges run from a commenter (comments.user_id >= 1) to the owner of the
commented post (posts.owner_user_id, any non-null value, -1 included),
weighted by the number of matching comment rows.  Self-loops stay.

Scale notes: comments are first counted per (post, commenter) with
map-side partial aggregation, so repeated rows and hot posts collapse
before the join; the join on post id is a shuffle join (posts grows with
the data, so it is never broadcast) and adaptive execution splits a
partition made heavy by a hot post.  Rankings are top-k sorts
(``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_COLUMNS = ("comment_user_id", "number_of_comments", "post_user_id")


def comment_edges(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Directed weighted edges (comment_user_id, number_of_comments, post_user_id)."""
    per_post = (comments.where(F.col("user_id") >= 1)
                .groupBy("post_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    owners = (posts.where(F.col("owner_user_id").isNotNull())
              .select(F.col("id").alias("post_id"), F.col("owner_user_id")))
    return (per_post.join(owners, "post_id")
            .groupBy(F.col("user_id").cast("bigint").alias("comment_user_id"),
                     F.col("owner_user_id").cast("bigint").alias("post_user_id"))
            .agg(F.sum("n").cast("bigint").alias("number_of_comments"))
            .select(*EDGE_COLUMNS))


COMMENT_EDGES_SQL = """
SELECT CAST(c.user_id AS BIGINT) AS comment_user_id, COUNT(*) AS number_of_comments,
       CAST(p.owner_user_id AS BIGINT) AS post_user_id
FROM comments c JOIN posts p ON c.post_id = p.id
WHERE c.user_id >= 1 AND p.owner_user_id IS NOT NULL
GROUP BY c.user_id, p.owner_user_id
"""

EDGES_CTE = f"WITH edges AS ({COMMENT_EDGES_SQL})\n"


def comment_vertices(comments: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices: every commenter (user_id >= 1) with attr = id, every other
    edge destination with attr = -1."""
    commenters = (comments.where(F.col("user_id") >= 1)
                  .select(F.col("user_id").cast("bigint").alias("id"), F.col("user_id").cast("bigint").alias("attr")))
    targets = edges.select(F.col("post_user_id").alias("id"), F.lit(-1).cast("bigint").alias("attr"))
    return commenters.unionByName(targets).groupBy("id").agg(F.max("attr").alias("attr"))


COMMENT_VERTICES_SQL = EDGES_CTE + """
SELECT COALESCE(CAST(c.user_id AS BIGINT), d.post_user_id) AS id, CAST(COALESCE(c.user_id, -1) AS BIGINT) AS attr
FROM (SELECT DISTINCT user_id FROM comments WHERE user_id >= 1) c
FULL JOIN (SELECT DISTINCT post_user_id FROM edges) d ON c.user_id = d.post_user_id
"""


def top_commenters(edges: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest out-weights (tie: lower id)."""
    return (edges.groupBy("comment_user_id")
            .agg(F.sum("number_of_comments").cast("bigint").alias("number_of_comments_sum"))
            .orderBy(F.desc("number_of_comments_sum"), "comment_user_id")
            .limit(n))


TOP_COMMENTERS_SQL = EDGES_CTE + """
SELECT comment_user_id, CAST(SUM(number_of_comments) AS BIGINT) AS number_of_comments_sum
FROM edges GROUP BY comment_user_id ORDER BY number_of_comments_sum DESC, comment_user_id LIMIT 10
"""


def top_comment_recipients(edges: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest in-weights among known users, with their full profile.

    Recipients missing from users drop out before ranking.  Ranking needs
    only user ids: totals are semi-joined with users' id column, so the
    shuffle carries ids and sums, never profiles; the at most ``n`` winners
    are then broadcast into the users scan to fetch their nine columns.
    """
    totals = (edges.groupBy("post_user_id")
              .agg(F.sum("number_of_comments").cast("bigint").alias("number_of_comments_sum")))
    known = users.select(F.col("id").alias("post_user_id"))
    ranked = (totals.join(known, "post_user_id", "left_semi")
              .orderBy(F.desc("number_of_comments_sum"), "post_user_id")
              .limit(n))
    return (F.broadcast(ranked).join(users, F.col("post_user_id") == users["id"], "inner")
            .select("post_user_id", "number_of_comments_sum", *users.columns)
            .orderBy(F.desc("number_of_comments_sum"), "post_user_id").limit(n))


TOP_COMMENT_RECIPIENTS_SQL = EDGES_CTE + """
SELECT t.*, u.*
FROM (SELECT post_user_id, CAST(SUM(number_of_comments) AS BIGINT) AS number_of_comments_sum
      FROM edges GROUP BY post_user_id) t
JOIN users u ON t.post_user_id = u.id ORDER BY number_of_comments_sum DESC, post_user_id LIMIT 10
"""


def user_comment_degrees(edges: DataFrame) -> DataFrame:
    """Weighted and plain in- and out-degree of every edge endpoint.

    Each edge contributes one out-row and one in-row; a single grouped
    aggregation sums them, so a self-loop counts on both sides.
    """
    w = F.col("number_of_comments")
    out_rows = edges.select(F.col("comment_user_id").alias("user_id"), w.alias("ow"), F.lit(1).alias("od"),
                            F.lit(0).cast("bigint").alias("iw"), F.lit(0).alias("id_"))
    in_rows = edges.select(F.col("post_user_id").alias("user_id"), F.lit(0).cast("bigint").alias("ow"),
                           F.lit(0).alias("od"), w.alias("iw"), F.lit(1).alias("id_"))
    return (out_rows.unionByName(in_rows).groupBy("user_id").agg(
        F.sum("ow").cast("bigint").alias("out_weight"),
        F.sum("iw").cast("bigint").alias("in_weight"),
        F.sum("od").cast("bigint").alias("out_degree"),
        F.sum("id_").cast("bigint").alias("in_degree")))


USER_COMMENT_DEGREES_SQL = EDGES_CTE + """
SELECT user_id, CAST(SUM(ow) AS BIGINT) AS out_weight, CAST(SUM(iw) AS BIGINT) AS in_weight,
       CAST(SUM(od) AS BIGINT) AS out_degree, CAST(SUM(idg) AS BIGINT) AS in_degree
FROM (SELECT comment_user_id AS user_id, number_of_comments AS ow, 1 AS od, 0 AS iw, 0 AS idg FROM edges
      UNION ALL SELECT post_user_id, 0, 0, number_of_comments, 1 FROM edges) d
GROUP BY user_id
"""


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs a < b of different users with edges both ways, and both weights.

    The edge table is joined with itself on the reversed key (one row per
    pair at most), which is an equi-join of two shuffles, not a pair
    enumeration.
    """
    fwd = (edges.where(F.col("comment_user_id") < F.col("post_user_id"))
           .select(F.col("comment_user_id").alias("user_a"), F.col("post_user_id").alias("user_b"),
                   F.col("number_of_comments").alias("a_to_b")))
    back = (edges.where(F.col("comment_user_id") > F.col("post_user_id"))
            .select(F.col("post_user_id").alias("user_a"), F.col("comment_user_id").alias("user_b"),
                    F.col("number_of_comments").alias("b_to_a")))
    return fwd.join(back, ["user_a", "user_b"]).select("user_a", "user_b", "a_to_b", "b_to_a")


RECIPROCAL_PAIRS_SQL = EDGES_CTE + """
SELECT e.comment_user_id AS user_a, e.post_user_id AS user_b, e.number_of_comments AS a_to_b,
       r.number_of_comments AS b_to_a
FROM edges e JOIN edges r ON e.comment_user_id = r.post_user_id AND e.post_user_id = r.comment_user_id
WHERE e.comment_user_id < e.post_user_id
"""


def comment_edges_by_year(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Edge weights counted separately per calendar year of the comment."""
    per_post = (comments.where(F.col("user_id") >= 1)
                .groupBy(F.year("creation_date").alias("year"), "post_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    owners = (posts.where(F.col("owner_user_id").isNotNull())
              .select(F.col("id").alias("post_id"), "owner_user_id"))
    return (per_post.join(owners, "post_id")
            .groupBy("year",
                     F.col("user_id").cast("bigint").alias("comment_user_id"),
                     F.col("owner_user_id").cast("bigint").alias("post_user_id"))
            .agg(F.sum("n").cast("bigint").alias("number_of_comments"))
            .select("year", *EDGE_COLUMNS))


COMMENT_EDGES_BY_YEAR_SQL = """
SELECT CAST(year(c.creation_date) AS INT) AS year, CAST(c.user_id AS BIGINT) AS comment_user_id,
       COUNT(*) AS number_of_comments, CAST(p.owner_user_id AS BIGINT) AS post_user_id
FROM comments c JOIN posts p ON c.post_id = p.id
WHERE c.user_id >= 1 AND p.owner_user_id IS NOT NULL
GROUP BY year(c.creation_date), c.user_id, p.owner_user_id
"""


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many users have each in- and out-degree (distinct partners) in the
    comment graph: degree_kind ('in' or 'out'), degree, users."""
    out_deg = edges.groupBy("comment_user_id").agg(F.count(F.lit(1)).alias("degree")).select(
        F.lit("out").alias("degree_kind"), "degree")
    in_deg = edges.groupBy("post_user_id").agg(F.count(F.lit(1)).alias("degree")).select(
        F.lit("in").alias("degree_kind"), "degree")
    return (out_deg.unionByName(in_deg).groupBy("degree_kind", "degree")
            .agg(F.count(F.lit(1)).alias("users")))


DEGREE_DISTRIBUTION_SQL = EDGES_CTE + """
SELECT degree_kind, degree, COUNT(*) AS users FROM (
  SELECT 'out' AS degree_kind, COUNT(*) AS degree FROM edges GROUP BY comment_user_id
  UNION ALL SELECT 'in', COUNT(*) FROM edges GROUP BY post_user_id) d
GROUP BY degree_kind, degree
"""
