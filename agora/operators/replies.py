"""Who replies to whom in comment threads, from the @name that opens a comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.text import with_mention_name

MENTION = r"(?U)\A@(\S+)"


def _latest_others(rows: DataFrame) -> DataFrame:
    """``rows`` with ``last``, the newest earlier comment of a namesake in the thread, and ``other``,
    the newest one by somebody else than the author of ``last``.

    Rows are sorted so that an earlier comment always comes first: by time,
    replies before comments of the same second, and of those the lowest user
    last.  The newest comment by another user then stands just before the
    latest run of comments by one user.
    """
    order = Window.partitionBy("post_id", "name").orderBy("at", "spoke", F.desc("user_id"))
    before, until = (order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    comment = F.when(F.col("spoke"), F.struct("at", "user_id"))
    rows = rows.withColumn("last", F.last(comment, ignorenulls=True).over(before))
    begins = F.col("spoke") & ~F.col("last.user_id").eqNullSafe(F.col("user_id"))
    run = F.when(begins, F.struct(F.col("last").alias("before")))
    return rows.withColumn("other", F.last(run, ignorenulls=True).over(until)["before"])


def comment_reply_graph(comments: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """from_user_id, replies and to_user_id: comments that open with @ and the name of somebody in the thread.

    The name can be that of anyone who commented on the post before, or of the
    post's owner, but not of the author.  Of several namesakes the one who
    commented last is meant, then the lowest id; the owner only if no commenter
    has the name.  Names match without regard to case, white space and the
    encoding of accents.

    Each reply finds its namesake by one sort of a thread's mentions and the
    comments of those mentioned, not by a join of replies with comments.
    """
    names = with_mention_name(users.select(F.col("id").alias("user_id"), "display_name"), "display_name", "name").select("user_id", "name")
    mention = F.regexp_extract("text", MENTION, 1)
    spoken = (comments.where((F.col("user_id") >= 1) & (mention != ""))
              .groupBy("post_id", "user_id", F.col("creation_date").alias("at"), mention.alias("mention"))
              .agg(F.count(F.lit(1)).alias("replies")))
    replies = with_mention_name(spoken, "mention", "name").select("post_id", "name", "at", "user_id", "replies", F.lit(False).alias("spoke"))
    mentioned = replies.select("post_id", "name").distinct()
    commented = comments.select("post_id", "user_id", F.col("creation_date").alias("at")).distinct()
    earlier = (commented.join(names, "user_id").join(mentioned, ["post_id", "name"], "left_semi")
               .select("post_id", "name", "at", "user_id", F.lit(None).cast("long").alias("replies"), F.lit(True).alias("spoke")))
    found = _latest_others(replies.union(earlier)).where(~F.col("spoke"))
    commenter = F.when(F.col("last.user_id") != F.col("user_id"), F.col("last.user_id")).otherwise(F.col("other.user_id"))
    owners = (posts.select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("owner"))
              .join(names.select(F.col("user_id").alias("owner"), "name"), "owner"))
    owner = F.when(F.col("owner") != F.col("user_id"), F.col("owner"))
    return (found.join(owners, ["post_id", "name"], "left")
            .select(F.col("user_id").alias("from_user_id"), F.coalesce(commenter, owner).alias("to_user_id"), "replies")
            .where(F.col("to_user_id").isNotNull())
            .groupBy("from_user_id", "to_user_id").agg(F.sum("replies").alias("replies"))
            .select("from_user_id", "replies", "to_user_id"))
