"""Publish the forum as a dump that names none of its users."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import numbered
from agora.session import stored
from agora.sources import dump

#: The column of each table that names a user.
USER_COLUMNS = {"users": "id", "posts": "owner_user_id", "comments": "user_id", "badges": "user_id"}
#: A run of characters that holds an @.  It may start only where a run starts, so a long run is read once.
MENTION = r"(?<![^\p{IsWhite_Space}<>])[^\p{IsWhite_Space}<>@]*+@[^\p{IsWhite_Space}<>]*+"
ROUNDS = 10


def _shuffled(n: Column, key: str) -> Column:
    """A permutation of 0 .. 2**31 - 1 that follows from ``key``.

    A Feistel network: the number is held as a half of 16 bits and one of 15,
    and each round mixes a keyed hash of one half into the other, which can be
    undone and so never maps two numbers to one.
    """
    def step(halves: Column, i: Column) -> Column:
        noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), i.cast("string"), halves["b"].cast("string")), 256), 1, 8), 16, 10)
        width = F.when(i % 2 == 1, F.lit(0xFFFF)).otherwise(F.lit(0x7FFF))
        return F.struct(halves["b"].alias("a"), halves["a"].bitwiseXOR(noise.cast("long").bitwiseAND(width.cast("long"))).alias("b"))

    n = n.cast("long")
    start = F.struct(F.shiftright(n, 15).alias("a"), n.bitwiseAND(F.lit(0x7FFF).cast("long")).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda h: F.shiftleft(h["a"], 15) + h["b"])


def released_ids(tables: dict[str, DataFrame], secret: str) -> DataFrame:
    """``user_id`` and its ``released_id`` for every id >= 1 that any table names.

    Ids are numbered and the numbers shuffled by the secret, so that two users
    never share a released id and none exceeds 32 bits, however large the old ids are.
    """
    key = hmac.new(secret.encode(), b"released user ids", hashlib.sha256).hexdigest()
    named = None
    for table, column in USER_COLUMNS.items():
        own = tables[table].select(F.col(column).cast("long").alias("user_id")).where("user_id >= 1").distinct()
        named = own if named is None else named.unionByName(own)
    made = numbered(named.distinct(), [], ["user_id"]).select("user_id", _shuffled(F.col("position"), key).alias("made"))
    # Zero is no user id; the number that leads to it takes the place that zero itself leads to.
    return made.select("user_id", F.when(F.col("made") == 0, _shuffled(F.lit(0), key)).otherwise(F.col("made")).alias("released_id"))


def without_mentions(text: Column) -> Column:
    """``text`` with ``@user`` for every run of characters (between white space, < and >) that holds an @.

    A text without an @ is not searched run by run.
    """
    return F.when(text.contains("@"), F.regexp_replace(text, MENTION, "@user")).otherwise(text)


def anonymous_release(tables: dict[str, DataFrame], secret: str, out_folder: str) -> DataFrame:
    """Write posts, comments, users and badges as dump files with new user ids, no profiles and masked mentions.

    The same ``secret`` gives the same ids again.  Neither it nor an old id is
    in the release, but Spark's event logs and the session's work folder hold
    what links old and new ids, so keep them private.  Returns kind, post_id,
    user_id and text of every post and comment, as released.
    """
    ids = stored(released_ids(tables, secret), "released-ids")

    def renamed(table: str) -> DataFrame:
        rows, column = tables[table], USER_COLUMNS[table]
        a, b = rows.alias("a"), ids.alias("b")
        new = F.coalesce("b.released_id", f"a.{column}").alias(column)
        return (a.join(b, F.col(f"a.{column}") == F.col("b.user_id"), "left")
                .select(*[new if c == column else F.col(f"a.{c}") for c in rows.columns]))

    users = renamed("users").withColumns({"display_name": F.concat(F.lit("user"), F.col("id").cast("string")),
                                          "about_me": F.lit(None).cast("string")})
    dump.write_dump({
        "posts": renamed("posts").withColumns({c: without_mentions(F.col(c)) for c in ("title", "body")}),
        "comments": renamed("comments").withColumn("text", without_mentions(F.col("text"))),
        # In the order of the new ids, since the old order would tell who is who.
        "users": users.repartitionByRange("id").sortWithinPartitions("id"),
        "badges": renamed("badges"),
    }, out_folder)
    spark = users.sparkSession
    posts, comments = (dump.load_dump_table(spark, out_folder, t) for t in ("posts", "comments"))
    row = lambda kind, post, user, text: [F.lit(kind).alias("kind"), F.col(post).cast("long").alias("post_id"),
                                          F.col(user).cast("long").alias("user_id"), F.col(text).alias("text")]
    return (posts.select(*row("post", "id", "owner_user_id", "body"))
            .unionByName(comments.select(*row("comment", "post_id", "user_id", "text"))))
