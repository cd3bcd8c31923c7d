"""Activity span and hourly profile on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

from agora.operators import posts as post_ops
from agora.operators import stats

T = dt.datetime


def test_activity_span_by_hand(spark):
    start = T(2022, 5, 1, 12, 0, 0)
    rows = [
        (1, 1, start, start + dt.timedelta(days=2, hours=23)),   # 2 whole days
        (2, 1, start, start + dt.timedelta(days=10)),
        (3, 1, start, start),                                      # 0 days
        (4, 1, start, start - dt.timedelta(hours=1)),              # activity before creation: -1
        (5, 1, None, start),                                       # undated: left out
        (6, 2, start, None),                                       # no activity time: left out
        (7, 2, start, start + dt.timedelta(days=400)),
    ]
    posts = spark.createDataFrame(
        rows, "id BIGINT, post_type_id INT, creation_date TIMESTAMP_NTZ, last_activity_date TIMESTAMP_NTZ")
    got = {r.post_type_id: tuple(r)[1:] for r in post_ops.post_activity_span(posts).collect()}
    # type 1 days sorted: -1, 0, 2, 10 -> p50 is the 2nd value, p90 and p99 the 4th
    assert got == {1: (4, 0, 10, 10), 2: (1, 400, 400, 400)}


def test_hour_profile_by_hand(spark):
    rows = [
        (T(2024, 1, 1, 9, 15), 5), (T(2024, 1, 1, 9, 45), 5), (T(2024, 1, 1, 9, 59, 59), -1),
        (T(2024, 1, 8, 9, 0), 6),                  # the next Monday, same slot
        (T(2024, 1, 7, 23, 30), 5),                # Sunday
        (None, 5),                                 # undated: left out
    ]
    comments = spark.createDataFrame(rows, "creation_date TIMESTAMP_NTZ, user_id BIGINT")
    got = {(r.weekday, r.hour): (r.comments, r.commenters) for r in stats.comment_hour_profile(comments).collect()}
    assert got == {(1, 9): (4, 2), (7, 23): (1, 1)}
