"""Streaming jobs: fed in two parts with a restart between, they must equal
the batch answer over the whole table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_rows
from agora.operators import graph
from agora.streaming import badges as badge_streams
from agora.streaming import comments as comment_streams
from agora.tables import read_table

CHUNKS = 4


def _write_chunks(spark, tables, table, folder, chunks):
    df = read_table(spark, tables, table)
    size = -(-df.count() // CHUNKS)
    seq = df.withColumn("_c", F.floor(F.col("_metadata.row_index") / size))
    for i in chunks:
        (seq.where(F.col("_c") == i).drop("_c").orderBy(F.col("_metadata.row_index"))
         .coalesce(1).write.parquet(f"{folder}/chunk-{i:05d}"))


def _run_in_two_parts(spark, tables, table, tmp_path, job):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    schema = read_table(spark, tables, table).schema
    _write_chunks(spark, tables, table, feed, range(0, 2))
    job(feed, schema, out).collect()
    _write_chunks(spark, tables, table, feed, range(2, CHUNKS))
    return job(feed, schema, out)


@pytest.mark.parametrize("name,sql", [
    ("hourly_comment_counts", comment_streams.HOURLY_COMMENT_COUNTS_SQL),
    ("distinct_comments", comment_streams.DISTINCT_COMMENTS_SQL),
    ("commenter_counts", comment_streams.TOP_COMMENTERS_SO_FAR_SQL),
    ("commenter_sessions", comment_streams.COMMENTER_SESSIONS_SQL),
])
def test_comment_streams_equal_batch(spark, sf001, tmp_path, name, sql):
    fn = getattr(comment_streams, name)
    result = _run_in_two_parts(spark, sf001, "comments", tmp_path, lambda f, s, o: fn(spark, f, s, o))
    assert_same(result, sf001, sql)


def test_edge_stream_equals_batch_edges(spark, sf001, tmp_path):
    posts = read_table(spark, sf001, "posts")
    result = _run_in_two_parts(spark, sf001, "comments", tmp_path,
                               lambda f, s, o: comment_streams.comment_edge_weights(spark, f, s, posts, o))
    assert_same(result, sf001, graph.COMMENT_EDGES_SQL)


def test_badge_stream_equals_batch(spark, sf001, tmp_path):
    result = _run_in_two_parts(spark, sf001, "badges", tmp_path,
                               lambda f, s, o: badge_streams.daily_badge_awards(spark, f, s, o))
    assert_same(result, sf001, badge_streams.DAILY_BADGE_AWARDS_SQL)


def test_late_arrivals_match_row_order(spark, sf001, tmp_path):
    result = _run_in_two_parts(spark, sf001, "comments", tmp_path,
                               lambda f, s, o: comment_streams.late_arrivals(spark, f, s, o, chunk_rows=100))
    rows = duckdb_rows(sf001, "SELECT creation_date FROM read_parquet('"
                       + os.path.join(sf001, "comments.parquet") + "', file_row_number=true) ORDER BY file_row_number")[1]
    expected, newest = {}, None
    for (ts,) in rows:
        if newest is not None and newest > ts:
            late = int((newest - ts).total_seconds())
            day = ts.date()
            n, m = expected.get(day, (0, 0))
            expected[day] = (n + 1, max(m, late))
        newest = ts if newest is None else max(newest, ts)
    got = {r.day: (r.late_rows, r.max_lateness_seconds) for r in result.collect()}
    assert got == expected
    assert all(isinstance(d, dt.date) for d in got)


@pytest.mark.parametrize("snapshot_every", [1, 2, 16])
def test_sessions_merge_across_batches(spark, tmp_path, snapshot_every):
    """Later batches extend, bridge and leave alone stored sessions, read
    from snapshots taken every batch, every other batch, or not yet."""
    t0 = dt.datetime(2020, 1, 1, 10, 0, 0)
    schema = "post_id BIGINT, creation_date TIMESTAMP_NTZ, user_id BIGINT"

    def m(minutes):
        return t0 + dt.timedelta(minutes=minutes)

    batches = [
        [(1, m(0), 7), (1, m(10), 7), (1, m(100), 7), (1, m(300), 7), (2, m(0), 8)],
        # 65 is more than 30 minutes from 10 and 100: a session of its own for now;
        # 330 repeats and extends 300; 31 is one minute past the gap for user 8
        [(1, m(65), 7), (1, m(330), 7), (1, m(330), 7), (2, m(31), 8)],
        # 40 and 70 bridge the three stored sessions 0-10, 65 and 100 into one
        [(1, m(40), 7), (1, m(70), 7)],
    ]
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    all_rows = []
    for i, rows in enumerate(batches):
        all_rows += rows
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/chunk-{i:05d}")
        got = comment_streams.commenter_sessions(spark, feed, spark.read.parquet(f"{feed}/chunk-00000").schema, out,
                                                 snapshot_every=snapshot_every)
        got = sorted((r.user_id, r.session_start, r.session_end, r.comments) for r in got.collect())
        assert got == _brute_sessions(all_rows)
    assert got == [(7, m(0), m(100), 6), (7, m(300), m(330), 3), (8, m(0), m(0), 1), (8, m(31), m(31), 1)]


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    for user in sorted({u for _, _, u in rows}):
        times = sorted(t for _, t, u in rows if u == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((user, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        out.append((user, start, prev, n))
    return sorted(out)


def test_sessions_from_snapshot_equal_batch(spark, sf001, tmp_path):
    """A snapshot at the first batch; the restart then reads from it."""
    result = _run_in_two_parts(spark, sf001, "comments", tmp_path,
                               lambda f, s, o: comment_streams.commenter_sessions(spark, f, s, o, snapshot_every=1))
    assert_same(result, sf001, comment_streams.COMMENTER_SESSIONS_SQL)
    assert (tmp_path / "out" / "snapshots" / "batch_id=0" / "_SUCCESS").exists()


def test_write_once_publishes_whole_folders(spark, tmp_path):
    from agora.session import write_once
    target = str(tmp_path / "table" / "batch_id=0")
    # a partial folder left by an interrupted write (made up for the test) sits in staging, unseen by readers
    spark.range(3).write.parquet(str(tmp_path / "table" / "_staging" / "batch_id=0-interrupted"))
    assert write_once(spark.range(5), target)
    assert not write_once(spark.range(7), target)
    assert spark.read.parquet(str(tmp_path / "table")).count() == 5


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_sessions_random_batches_match_brute_force(spark, tmp_path, seed):
    """Random comment times (made up for the test) for a few users, clustered so
    that gaps fall on both sides of 30 minutes, fed in random batches."""
    import random
    rng = random.Random(seed)
    t0 = dt.datetime(2021, 3, 1, 8, 0, 0)
    rows = []
    for _ in range(60):
        user = rng.choice([1, 2, 3, -1])
        minute = rng.choice([rng.randint(0, 600), rng.randint(0, 40) * 15])
        rows.append((rng.randint(1, 5), t0 + dt.timedelta(minutes=minute, seconds=rng.choice([0, 0, 30])), user))
    rows += rows[:5]                                  # repeated rows count
    rng.shuffle(rows)
    cuts = sorted(rng.sample(range(1, len(rows)), 4))
    parts = [rows[a:b] for a, b in zip([0] + cuts, cuts + [len(rows)])]
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    schema = "post_id BIGINT, creation_date TIMESTAMP_NTZ, user_id BIGINT"
    seen = []
    for i, part in enumerate(parts):
        seen += part
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{feed}/chunk-{i:05d}")
        got = comment_streams.commenter_sessions(spark, feed, spark.read.parquet(f"{feed}/chunk-00000").schema, out,
                                                 snapshot_every=1 + seed % 3)
        assert sorted((r.user_id, r.session_start, r.session_end, r.comments) for r in got.collect()) \
            == _brute_sessions(seen)


def test_dedup_keeps_rows_that_differ_only_subtly(spark, tmp_path):
    """Made-up rows that differ by a null, a microsecond or quoting stay
    distinct; exact repeats in later batches are dropped."""
    t = dt.datetime(2020, 5, 5, 10, 0, 0)
    schema = "post_id BIGINT, score INT, text STRING, creation_date TIMESTAMP_NTZ, user_id BIGINT"
    distinct = [
        (1, 0, "a", t, 5), (1, 0, "a", t, None), (1, None, "a", t, 5), (1, 0, None, t, 5),
        (1, 0, "a", t + dt.timedelta(microseconds=1), 5), (1, 0, "a", t + dt.timedelta(milliseconds=1), 5),
        (1, 0, 'a","score":1', t, 5), (1, 0, "a\\", t, 5), (1, 0, "", t, 5), (1, 0, "NULL", t, 5),
        (1, 0, "\u00fc \U0001F600", t, 5),
        (1, 0, "u\u0308 \U0001F600", t, 5),         # decomposed accent: a different string
        (None, None, None, None, None),
    ]
    batches = [distinct[:7], distinct[7:] + distinct[:3], distinct[3:] + distinct[:1]]
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/chunk-{i:05d}")
    got = comment_streams.distinct_comments(spark, feed, spark.read.parquet(f"{feed}/chunk-00000").schema, out)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(distinct, key=key)
