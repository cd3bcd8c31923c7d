"""Forum statistics: table sizes, text lengths, extreme posts, top posters,
badge counts, vote correlation and commenter entropy.

Every function takes DataFrames with the typed forum schemas and returns a
lazy DataFrame.  Global statistics are single aggregations (partial
aggregation on each partition, one tiny final merge), so none moves a whole
table through one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import utf16_length

QUESTION = 1
ANSWER = 2


def table_row_counts(posts: DataFrame, comments: DataFrame, users: DataFrame, badges: DataFrame) -> DataFrame:
    """One row per table: its number of rows, repeats and rows with nulls included."""
    frames = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, t in (("posts", posts), ("comments", comments), ("users", users), ("badges", badges))
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'posts' AS table_name, COUNT(*) AS row_count FROM posts
UNION ALL SELECT 'comments', COUNT(*) FROM comments
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'badges', COUNT(*) FROM badges
"""


def avg_text_length(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Mean UTF-16 length of answer bodies, question titles and comment texts.

    Answers use the body (markup included), questions the title.  Null texts
    are skipped and an empty text counts 0.  Both tables are projected to a
    (kind, length) pair and unioned, so one aggregation covers all three
    means without joining.
    """
    post_lengths = posts.select(
        F.when(F.col("post_type_id") == ANSWER, utf16_length(F.col("body"))).alias("answer"),
        F.when(F.col("post_type_id") == QUESTION, utf16_length(F.col("title"))).alias("question"),
        F.lit(None).cast("int").alias("comment"),
    )
    comment_lengths = comments.select(
        F.lit(None).cast("int").alias("answer"),
        F.lit(None).cast("int").alias("question"),
        utf16_length(F.col("text")).alias("comment"),
    )
    return post_lengths.unionByName(comment_lengths).agg(
        F.avg("answer").alias("avg_answer_length"),
        F.avg("question").alias("avg_question_length"),
        F.avg("comment").alias("avg_comment_length"),
    )


AVG_TEXT_LENGTH_SQL = r"""
SELECT AVG(n) FILTER (WHERE kind = 'answer') AS avg_answer_length,
       AVG(n) FILTER (WHERE kind = 'question') AS avg_question_length,
       AVG(n) FILTER (WHERE kind = 'comment') AS avg_comment_length
FROM (SELECT kind, LENGTH(REGEXP_REPLACE(s, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS n
      FROM (SELECT 'answer' AS kind, body AS s FROM posts WHERE post_type_id = 2
            UNION ALL SELECT 'question', title FROM posts WHERE post_type_id = 1
            UNION ALL SELECT 'comment', text FROM comments) texts) lengths
"""


def oldest_newest(posts: DataFrame, users: DataFrame, post_type_id: int | None = None) -> DataFrame:
    """Earliest and latest post (optionally of one type) with the owner's name.

    Null dates are skipped; a date tie goes to the lowest post id.  One
    global ``min_by``/``max_by`` aggregation finds both posts; the two-row
    result is broadcast into an inner join with users, whose at most two rows
    then meet the posts again, so users is scanned once and never shuffled.
    """
    p = posts.where(F.col("creation_date").isNotNull())
    if post_type_id is not None:
        p = p.where(F.col("post_type_id") == post_type_id)
    row = F.struct(F.col("id").alias("post_id"), "creation_date", "owner_user_id")
    ext = p.agg(
        F.min_by(row, F.struct("creation_date", "id")).alias("oldest"),
        F.max_by(row, F.struct("creation_date", (-F.col("id")).alias("neg_id"))).alias("newest"),
    )
    pairs = ext.select(F.explode(F.array(
        F.struct(F.lit("oldest").alias("extreme"), F.col("oldest").alias("p")),
        F.struct(F.lit("newest").alias("extreme"), F.col("newest").alias("p")),
    )).alias("e")).where(F.col("e.p").isNotNull()).select(
        "e.extreme",
        F.col("e.p.post_id").cast("bigint").alias("post_id"),
        F.col("e.p.creation_date").alias("creation_date"),
        F.col("e.p.owner_user_id").alias("owner_user_id"),
    )
    names = users.select(F.col("id").alias("uid"), "display_name")
    owners = F.broadcast(pairs.select(F.col("owner_user_id").alias("owner")).distinct())
    found = names.join(owners, F.col("uid") == F.col("owner")).select("uid", "display_name")
    return (pairs.join(F.broadcast(found), F.col("owner_user_id") == F.col("uid"), "left")
            .select("extreme", "post_id", "creation_date", "display_name"))


def _oldest_newest_sql(type_filter: str) -> str:
    return f"""
SELECT e.extreme, e.id AS post_id, e.creation_date, u.display_name
FROM ((SELECT 'oldest' AS extreme, id, creation_date, owner_user_id FROM posts
       WHERE creation_date IS NOT NULL {type_filter} ORDER BY creation_date, id LIMIT 1)
      UNION ALL
      (SELECT 'newest' AS extreme, id, creation_date, owner_user_id FROM posts
       WHERE creation_date IS NOT NULL {type_filter} ORDER BY creation_date DESC, id LIMIT 1)) e
LEFT JOIN users u ON e.owner_user_id = u.id
"""


OLDEST_NEWEST_POST_SQL = _oldest_newest_sql("")
OLDEST_NEWEST_QUESTION_SQL = _oldest_newest_sql("AND post_type_id = 1")


def top_poster(posts: DataFrame, post_type_id: int) -> DataFrame:
    """The owner with the most posts of one type (tie: lowest id), and the count.

    Owners -1 (the community account) and null are excluded; 0 and unknown
    owners stay.  Counting is a partial aggregation, ranking a top-1 sort.
    """
    return (posts.where((F.col("post_type_id") == post_type_id)
                        & F.col("owner_user_id").isNotNull()
                        & (F.col("owner_user_id") != -1))
            .groupBy(F.col("owner_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("post_count"))
            .orderBy(F.desc("post_count"), "user_id")
            .limit(1))


def top_asker(posts: DataFrame) -> DataFrame:
    return top_poster(posts, QUESTION)


def top_answerer(posts: DataFrame) -> DataFrame:
    return top_poster(posts, ANSWER)


def _top_poster_sql(t: int) -> str:
    return f"""
SELECT owner_user_id AS user_id, COUNT(*) AS post_count FROM posts
WHERE post_type_id = {t} AND owner_user_id <> -1
GROUP BY owner_user_id ORDER BY post_count DESC, user_id LIMIT 1
"""


TOP_ASKER_SQL = _top_poster_sql(QUESTION)
TOP_ANSWERER_SQL = _top_poster_sql(ANSWER)


def users_with_few_badges(badges: DataFrame, threshold: int = 3) -> DataFrame:
    """Number of badge holders with fewer than ``threshold`` badge rows.

    Every row counts (repeats, undated rows, repeated names).  Users without
    any badge row are not holders and are not counted.
    """
    return (badges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") < threshold)
            .agg(F.count(F.lit(1)).alias("user_count")))


USERS_WITH_FEW_BADGES_SQL = """
SELECT COUNT(*) AS user_count FROM (SELECT user_id FROM badges GROUP BY user_id HAVING COUNT(*) < 3) b
"""


def vote_correlation(users: DataFrame) -> DataFrame:
    """Mean up- and down-votes and their Pearson correlation over all users.

    r = cov(x, y) / (sd(x) * sd(y)) with population moments, which equals
    sum(dx*dy) / sqrt(sum(dx^2) * sum(dy^2)).  A zero variance gives null.
    One pass with Spark's numerically stable moment aggregates.
    """
    x, y = F.col("up_votes").cast("double"), F.col("down_votes").cast("double")
    m = users.agg(
        F.avg(x).alias("mean_up_votes"),
        F.avg(y).alias("mean_down_votes"),
        F.covar_pop(x, y).alias("cov"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
    )
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return m.select("mean_up_votes", "mean_down_votes", r.alias("pearson_r"))


VOTE_CORRELATION_SQL = """
SELECT AVG(up_votes) AS mean_up_votes, AVG(down_votes) AS mean_down_votes,
       CORR(up_votes, down_votes) AS pearson_r FROM users
"""


def _entropy_from_counts(counts: DataFrame, by: list[str]) -> DataFrame:
    """Entropy in bits from per-author counts ``n``: log2(N) - sum(n log2 n) / N."""
    n = F.col("n").cast("double")
    total = F.sum(n)
    h = F.abs(F.log2(total) - F.sum(n * F.log2(n)) / total)
    return counts.groupBy(*by).agg(F.sum("n").alias("comments"), h.alias("entropy_bits"))


def commenter_entropy(comments: DataFrame) -> DataFrame:
    """Shannon entropy, in bits, of comment authorship over all user ids.

    Comments are first counted per author (partial aggregation absorbs a
    hot author), then one global aggregation sums the per-author terms.
    Null when there are no comments, 0 for a single author.
    """
    counts = comments.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return _entropy_from_counts(counts, []).select("entropy_bits")


COMMENTER_ENTROPY_SQL = """
SELECT SUM(p * LOG2(1 / p)) AS entropy_bits
FROM (SELECT CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM comments) AS p
      FROM comments GROUP BY user_id) shares
"""


def monthly_commenter_entropy(comments: DataFrame) -> DataFrame:
    """Per calendar month of creation_date: comment count and authorship entropy."""
    month = F.trunc(F.col("creation_date").cast("date"), "month").alias("month")
    counts = comments.groupBy(month, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return _entropy_from_counts(counts, ["month"]).select("month", "comments", "entropy_bits")


MONTHLY_COMMENTER_ENTROPY_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, user_id FROM comments),
n AS (SELECT month, user_id, COUNT(*) AS n FROM c GROUP BY month, user_id),
t AS (SELECT month, SUM(n) AS total FROM n GROUP BY month)
SELECT n.month, CAST(t.total AS BIGINT) AS comments,
       SUM(-(n.n / t.total) * LOG2(n.n / t.total)) AS entropy_bits
FROM n JOIN t USING (month) GROUP BY n.month, t.total
"""


def weekly_active_commenters(comments: DataFrame) -> DataFrame:
    """Per week (starting Monday) of creation_date: distinct commenters with
    user_id >= 1, and all comments rows of that week."""
    week = F.date_trunc("week", F.col("creation_date")).cast("date").alias("week")
    per_user = comments.groupBy(week, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("week").agg(
        F.count(F.when(F.col("user_id") >= 1, 1)).alias("commenters"),
        F.sum("n").cast("bigint").alias("comments"))


WEEKLY_ACTIVE_COMMENTERS_SQL = """
SELECT CAST(date_trunc('week', creation_date) AS DATE) AS week,
       COUNT(DISTINCT user_id) FILTER (WHERE user_id >= 1) AS commenters, COUNT(*) AS comments
FROM comments GROUP BY 1
"""


def comment_hour_profile(comments: DataFrame) -> DataFrame:
    """Weekly rhythm of commenting: per ISO weekday (1 Monday .. 7 Sunday) and
    hour of creation_date, all comments rows and distinct commenters with
    user_id >= 1.  Undated rows are skipped.

    Rows are first reduced to (slot, user) counts on the map side, so a
    prolific user adds one row per slot, not one per comment.
    """
    dated = comments.where(F.col("creation_date").isNotNull())
    slot = [(F.weekday("creation_date") + 1).alias("weekday"), F.hour("creation_date").alias("hour")]
    per_user = dated.groupBy(*slot, "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("comments"),
        F.count(F.when(F.col("user_id") >= 1, 1)).alias("commenters"))


COMMENT_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(creation_date) AS INTEGER) AS weekday, CAST(hour(creation_date) AS INTEGER) AS hour,
       COUNT(*) AS comments, COUNT(DISTINCT user_id) FILTER (WHERE user_id >= 1) AS commenters
FROM comments WHERE creation_date IS NOT NULL GROUP BY ALL
"""
