"""Question threads, answers and replies."""

from __future__ import annotations

import collections
import datetime as dt
import random
import unicodedata

import pytest

from agora import tables
from agora.operators import replies, threads
from agora.plans.store import BatchStore
from agora.plans.threads import publish_threads
from compare import assert_same


def forum(spark, folder, *names):
    return [tables.read_table(spark, folder, n) for n in names]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_threads_reports_and_latencies(spark, request, which):
    folder = request.getfixturevalue(which)
    posts, links = forum(spark, folder, "posts", "post_threads")
    assert_same(threads.question_threads(posts, links, *forum(spark, folder, "comments", "users")), folder, threads.QUESTION_THREADS_SQL)
    assert_same(threads.question_response_report(posts, links), folder, threads.QUESTION_RESPONSE_REPORT_SQL)
    assert_same(threads.answer_acceptance_latency(posts, links), folder, threads.ANSWER_ACCEPTANCE_LATENCY_SQL)


def test_times_do_not_depend_on_the_session_zone(spark, sf0001):
    posts, links = forum(spark, sf0001, "posts", "post_threads")
    run = lambda: sorted(map(tuple, threads.question_response_report(posts, links).collect())) + sorted(
        map(tuple, threads.answer_acceptance_latency(posts, links).collect()))
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_rerun_replaces_the_stored_threads(spark, sf0001, tmp_out):
    posts, links, comments, users = forum(spark, sf0001, "posts", "post_threads", "comments", "users")
    store = BatchStore(spark, f"{tmp_out}/threads")
    whole = publish_threads(store, posts, links, comments, users).count()
    fewer = publish_threads(store, posts, links, comments.where("user_id <> 5"), users)
    assert 0 < fewer.count() < whole and fewer.count() == store.rows().count()


def test_a_long_thread_spreads_over_tasks(spark):
    """One question with 20,000 comments: its rows come from several ranges and are numbered without a gap."""
    posts = spark.createDataFrame([(4, 1, 0, 2, "t", "b")], "id long, post_type_id int, score int, owner_user_id long, title string, body string")
    links = spark.createDataFrame([(4, None, None)], "post_id long, parent_id long, accepted_answer_id long")
    comments = spark.range(20_000).selectExpr(
        "4L AS post_id", "0 AS score", "concat('c', id) AS text",
        "timestamp_ntz'2020-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id * 7919 % 20000) AS creation_date", "id % 9 AS user_id")
    users = spark.createDataFrame([(2, "owner")], "id long, display_name string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = threads.question_threads(posts, links, comments, users).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.position for r in rows] == list(range(1, 20_002)) and rows[0].kind == "question"
    by_time = sorted(range(20_000), key=lambda i: i * 7919 % 20_000)
    assert [r.text for r in rows[1:]] == [f"c{i}" for i in by_time]


def name_key(name):
    return "".join(unicodedata.normalize("NFC", name).split()).lower()


def expected_replies(comments, posts, users):
    names, owner = {u: name_key(n) for u, n in users}, dict(posts)
    by_post = collections.defaultdict(list)
    for post, at, user, text in comments:
        by_post[post].append((at, user, text))
    found = collections.Counter()
    for post, rows in by_post.items():
        for at, author, text in rows:
            if author < 1 or not text.startswith("@") or not text[1:2].strip():
                continue
            name, latest = name_key(text[1:].split()[0]), {}
            for earlier, user, _ in rows:
                if earlier < at and user != author and names.get(user) == name:
                    latest[user] = max(latest.get(user, earlier), earlier)
            to = min(latest, key=lambda u: (-latest[u].timestamp(), u)) if latest else owner.get(post)
            if to is not None and to != author and names.get(to) == name:
                found[author, to] += 1
    return found


def replies_of(spark, comments, posts, users):
    got = replies.comment_reply_graph(
        spark.createDataFrame(comments, "post_id long, creation_date timestamp_ntz, user_id long, text string"),
        spark.createDataFrame(posts, "id long, owner_user_id long"), spark.createDataFrame(users, "id long, display_name string"))
    return {(r.from_user_id, r.to_user_id): r.replies for r in got.collect()}


def test_replies_of_namesakes_ties_and_a_hot_thread(spark):
    draw = random.Random(4)
    users = [(i, draw.choice(["Ann Lee", "annlee", "BOB", "Zoé", "zoé", "x"])) for i in range(-1, 14)]
    posts = [(i, draw.choice([None, -1, 3, 4, 99])) for i in range(1, 6)]
    start = dt.datetime(2020, 3, 29)
    comments = [(draw.choice([1] * 9 + [2, 3, 4, 5, 77]), start + dt.timedelta(seconds=draw.randrange(300)), draw.randrange(-1, 16),
                 draw.choice(["@AnnLee hi", "@bob", "@zoé thanks", "@ZOÉ ok", "@", "@ bob", "hello @bob", "@x\ny", ""])) for _ in range(1500)]
    assert replies_of(spark, comments + comments[:50], posts, users) == expected_replies(comments + comments[:50], posts, users)


def test_replies_in_the_tables(spark, sf001):
    comments = [(r.post_id, r.creation_date, r.user_id, r.text) for r in tables.comments(spark, sf001).collect()]
    posts = [(r.id, r.owner_user_id) for r in tables.posts(spark, sf001).collect()]
    users = [(r.id, r.display_name) for r in tables.users(spark, sf001).collect()]
    want = expected_replies(comments, posts, users)
    assert want and replies_of(spark, comments, posts, users) == want
