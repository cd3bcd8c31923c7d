"""Questions with their answers: reading order, response times, accepted answers.

``posts`` doesn't say which question an answer belongs to; ``post_threads``
does, by ``parent_id``, and names each question's ``accepted_answer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import numbered
from agora.functions.times import seconds_between
from agora.operators.posts import exact_percentiles

DAY_SECONDS = 86400


def _places(posts: DataFrame, post_threads: DataFrame) -> DataFrame:
    """(question_id, turn, rank, post_id): where a question's thread has the question and each answer.

    ``turn`` is 0 for the question, 1 for the accepted answer and 2 for others,
    which follow by falling score (rising ``rank``) and rising id.
    """
    threads = post_threads.select("post_id", "parent_id", "accepted_answer_id")
    accepted = threads.select(F.col("post_id").alias("question_id"), "accepted_answer_id")
    questions = (posts.where(F.col("post_type_id") == 1).select(F.col("id").alias("question_id"))
                 .join(accepted, "question_id", "left"))
    answers = (posts.where(F.col("post_type_id") == 2).select(F.col("id").alias("post_id"), "score")
               .join(threads.select("post_id", F.col("parent_id").alias("question_id")), "post_id")
               .join(questions, "question_id"))
    turn = F.when(F.col("post_id") == F.col("accepted_answer_id"), 1).otherwise(2)
    zero = F.lit(0).cast("long")
    return (questions.select("question_id", F.lit(0).alias("turn"), zero.alias("rank"), F.col("question_id").alias("post_id"))
            .union(answers.select("question_id", turn, -F.col("score").cast("long"), "post_id")))


def question_threads(posts: DataFrame, post_threads: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Every question with its comments, then its answers with theirs, numbered from 1 in reading order.

    The accepted answer comes first, then higher scores, then lower ids;
    comments go by time.  Posts and comments outside of any question's thread
    are left out, and repeated comments stay.  A thread of any length is sorted
    by many tasks.
    """
    places = _places(posts, post_threads)
    said = (places.join(posts.select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("user_id"), "title", "body"), "post_id")
            .select("question_id", "turn", "rank", "post_id", F.lit(None).cast("timestamp_ntz").alias("at"), "user_id",
                    F.when(F.col("turn") == 0, "question").otherwise("answer").alias("kind"), "title",
                    F.col("body").alias("text"), F.lit(None).cast("int").alias("score")))
    remarks = (places.join(comments, "post_id")
               .select("question_id", "turn", "rank", "post_id", "creation_date", "user_id", F.lit("comment"),
                       F.lit(None).cast("string"), "text", "score"))
    rows = said.union(remarks).join(users.select(F.col("id").alias("user_id"), F.col("display_name").alias("author")), "user_id", "left")
    rows = rows.withColumn("remark", F.col("kind") == "comment")
    order = ["turn", "rank", "post_id", "remark", "at", "user_id", "text", "score"]
    return (numbered(rows, ["question_id"], order, cut_by=6)
            .select("question_id", "position", "kind", "post_id", "author", "title", "text"))


QUESTION_THREADS_SQL = """
WITH q AS (SELECT p.id AS question_id, t.accepted_answer_id FROM posts p LEFT JOIN post_threads t ON t.post_id = p.id
           WHERE p.post_type_id = 1),
s AS (SELECT question_id, 0 AS turn, 0 AS rank, question_id AS post_id FROM q
      UNION ALL
      SELECT q.question_id, CASE WHEN p.id = q.accepted_answer_id THEN 1 ELSE 2 END, -p.score, p.id
      FROM posts p JOIN post_threads t ON t.post_id = p.id JOIN q ON q.question_id = t.parent_id WHERE p.post_type_id = 2),
r AS (SELECT s.*, 0 AS remark, NULL AS said_at, p.owner_user_id AS user_id, p.title, p.body AS text, NULL AS score
      FROM s JOIN posts p ON p.id = s.post_id
      UNION ALL
      SELECT s.*, 1, c.creation_date, c.user_id, NULL, c.text, c.score FROM s JOIN comments c ON c.post_id = s.post_id)
SELECT r.question_id, ROW_NUMBER() OVER (PARTITION BY r.question_id ORDER BY turn, rank, post_id, remark, said_at, user_id, text, score) AS position,
       CASE WHEN remark = 1 THEN 'comment' WHEN turn = 0 THEN 'question' ELSE 'answer' END AS kind,
       post_id, u.display_name AS author, title, text
FROM r LEFT JOIN users u ON u.id = r.user_id
"""


def question_response_report(posts: DataFrame, post_threads: DataFrame) -> DataFrame:
    """Per month of asking: questions, how many are answered, have an accepted answer or got their
    first answer within a day, and the median wait for it in seconds.

    A question answered by undated answers only counts as answered but has no
    wait; an answer stamped before its question gives a negative wait.
    """
    answers = (posts.where(F.col("post_type_id") == 2).select(F.col("id").alias("post_id"), "creation_date")
               .join(post_threads.select("post_id", F.col("parent_id").alias("id")), "post_id")
               .groupBy("id").agg(F.min("creation_date").alias("first_at"), F.lit(True).alias("answered")))
    asked = (posts.where((F.col("post_type_id") == 1) & F.col("creation_date").isNotNull()).select("id", "creation_date")
             .join(post_threads.select(F.col("post_id").alias("id"), "accepted_answer_id"), "id", "left")
             .join(answers, "id", "left")
             .select(F.trunc(F.col("creation_date").cast("date"), "month").alias("month"), "answered", "accepted_answer_id",
                     seconds_between(F.col("creation_date"), F.col("first_at")).alias("wait")))
    counts = asked.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"), F.count("answered").alias("answered"),
        F.count("accepted_answer_id").alias("accepted"), F.count(F.when(F.col("wait") <= DAY_SECONDS, 1)).alias("within_day"))
    median = exact_percentiles(asked.where(F.col("wait").isNotNull()), "month", "wait", (("median_seconds", 0.5),))
    return counts.join(median.select("month", "median_seconds"), "month", "left")


QUESTION_RESPONSE_REPORT_SQL = f"""
WITH a AS (SELECT t.parent_id AS id, MIN(p.creation_date) AS first_at FROM posts p JOIN post_threads t ON t.post_id = p.id
           WHERE p.post_type_id = 2 GROUP BY ALL),
w AS (SELECT CAST(date_trunc('month', q.creation_date) AS DATE) AS month, a.id AS answer, t.accepted_answer_id,
             CAST(epoch(a.first_at) - epoch(q.creation_date) AS BIGINT) AS wait
      FROM posts q LEFT JOIN a ON a.id = q.id LEFT JOIN post_threads t ON t.post_id = q.id
      WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL)
SELECT month, COUNT(*) AS questions, COUNT(answer) AS answered, COUNT(accepted_answer_id) AS accepted,
       COUNT(*) FILTER (WHERE wait <= {DAY_SECONDS}) AS within_day, quantile_disc(wait, 0.5) AS median_seconds
FROM w GROUP BY month
"""


def answer_acceptance_latency(posts: DataFrame, post_threads: DataFrame) -> DataFrame:
    """Seconds from each question to the answer that its author accepted, for dated pairs that both exist."""
    dated = posts.where(F.col("creation_date").isNotNull())
    asked = dated.where(F.col("post_type_id") == 1).select(F.col("id").alias("question_id"), F.col("creation_date").alias("asked_at"))
    accepted = (post_threads.where(F.col("accepted_answer_id").isNotNull())
                .select(F.col("post_id").alias("question_id"), F.col("accepted_answer_id").alias("answer_id")))
    answers = dated.select(F.col("id").alias("answer_id"), F.col("creation_date").alias("answered_at"))
    return (asked.join(accepted, "question_id").join(answers, "answer_id")
            .select("question_id", "answer_id", seconds_between(F.col("asked_at"), F.col("answered_at")).alias("latency_seconds")))


ANSWER_ACCEPTANCE_LATENCY_SQL = """
SELECT q.id AS question_id, a.id AS answer_id, CAST(epoch(a.creation_date) - epoch(q.creation_date) AS BIGINT) AS latency_seconds
FROM posts q JOIN post_threads t ON t.post_id = q.id JOIN posts a ON a.id = t.accepted_answer_id
WHERE q.post_type_id = 1 AND q.creation_date IS NOT NULL AND a.creation_date IS NOT NULL
"""
