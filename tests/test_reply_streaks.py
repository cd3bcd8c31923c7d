"""Reply latency and award streaks on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

from agora.operators import badges as badge_ops
from agora.operators import posts as post_ops

T = dt.datetime
D = dt.date

POSTS_SCHEMA = "id BIGINT, post_type_id INT, creation_date TIMESTAMP_NTZ, owner_user_id BIGINT"
COMMENTS_SCHEMA = "post_id BIGINT, creation_date TIMESTAMP_NTZ, user_id BIGINT"
BADGES_SCHEMA = "user_id BIGINT, name STRING, date TIMESTAMP_NTZ"


def test_reply_latency_by_hand(spark):
    start = T(2020, 1, 1, 12, 0, 0)
    posts = spark.createDataFrame([
        (1, 1, start, 10),            # owner comments first, another user 30 min later
        (2, 1, start, 10),            # only the owner comments: no reply
        (3, 1, start, 11),            # first reply stamped before the post
        (4, 1, None, 12),             # undated: left out
        (5, 2, start, None),          # ownerless: left out
        (6, 2, start, -1),            # community post, reply two days later, repeated row
        (7, 2, start, 13),            # no comments at all
    ], POSTS_SCHEMA)
    comments = spark.createDataFrame([
        (1, start + dt.timedelta(minutes=5), 10),
        (1, start + dt.timedelta(minutes=30), 20),
        (1, start + dt.timedelta(minutes=40), 21),
        (1, start + dt.timedelta(minutes=35), None),     # author unknown: not a reply
        (2, start + dt.timedelta(minutes=1), 10),
        (3, start - dt.timedelta(hours=1), 20),
        (3, start + dt.timedelta(hours=1), 21),
        (4, start, 20),
        (5, start, 20),
        (6, start + dt.timedelta(days=2), 20),
        (6, start + dt.timedelta(days=2), 20),
        (99, start, 20),                                 # post that does not exist
    ], COMMENTS_SCHEMA)
    got = {r["post_type_id"]: r.asDict() for r in post_ops.comment_reply_latency(posts, comments).collect()}
    assert got[1] == {"post_type_id": 1, "posts": 3, "replied_posts": 1, "replies_before_post": 1,
                      "avg_reply_seconds": 1800.0, "replied_within_hour": 1, "replied_within_day": 1}
    assert got[2] == {"post_type_id": 2, "posts": 2, "replied_posts": 1, "replies_before_post": 0,
                      "avg_reply_seconds": 172800.0, "replied_within_hour": 0, "replied_within_day": 0}
    assert set(got) == {1, 2}


def _brute_streaks(rows):
    days = {}
    for user, _, when in rows:
        if user is not None and when is not None:
            days.setdefault(user, set()).add(when.date())
    out = {}
    for user, ds in days.items():
        best_len, best_start = 0, None
        for d in sorted(ds):
            if d - dt.timedelta(days=1) in ds:
                continue
            n = 1
            while d + dt.timedelta(days=n) in ds:
                n += 1
            if n > best_len:
                best_len, best_start = n, d
        out[user] = (len(ds), best_len, best_start)
    return out


def test_award_streaks_match_brute_force(spark):
    rows = [
        (1, "a", T(2020, 1, 1, 9)), (1, "b", T(2020, 1, 1, 23)), (1, "a", T(2020, 1, 2, 0)),
        (1, "a", T(2020, 1, 2, 0)),                      # repeated row
        (1, "c", T(2020, 1, 5, 1)), (1, "c", T(2020, 1, 6, 1)),  # a later run of the same length
        (2, "a", T(2019, 12, 31, 12)), (2, "a", T(2020, 1, 1, 12)), (2, "a", T(2020, 1, 2, 12)),
        (2, "a", None),                                  # undated award
        (3, "a", None),                                  # only undated awards: no row
        (-1, "x", T(2024, 2, 28)), (-1, "x", T(2024, 2, 29)), (-1, "x", T(2024, 3, 1)),
        (None, "y", T(2020, 1, 1)),                      # award without a user
    ]
    df = spark.createDataFrame(rows, BADGES_SCHEMA)
    got = {r["user_id"]: (r["award_days"], r["longest_streak_days"], r["longest_streak_start"])
           for r in badge_ops.badge_award_streaks(df).collect()}
    assert got == _brute_streaks(rows)
    assert got[1] == (4, 2, D(2020, 1, 1))
    assert got[-1] == (3, 3, D(2024, 2, 28))
