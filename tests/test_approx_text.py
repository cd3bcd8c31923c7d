"""Approximate and similarity jobs against exact brute-force answers."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from conftest import data_root
from agora import jobs
from agora.operators import stats, tags, text

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_comment_length_quantiles_within_rank_error(spark, folder):
    tables = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(tables, r"SELECT LENGTH(REGEXP_REPLACE(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) FROM comments")
    lengths = [r[0] for r in rows]
    n = len(lengths)
    got = jobs.approx_comment_length_quantiles(spark, tables).collect()[0]
    for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        below = sum(1 for x in lengths if x < v) / n
        at_most = sum(1 for x in lengths if x <= v) / n
        assert below <= p + 0.01 and at_most >= p - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_commenters_within_five_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(tables, "SELECT post_id, COUNT(DISTINCT user_id) FROM comments GROUP BY post_id")
    exact = dict(rows)
    got = {r.post_id: r.commenters for r in jobs.approx_distinct_commenters_per_post(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert v >= 1 and abs(v - exact[k]) <= 0.05 * exact[k]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_commenters_bounds(spark, folder):
    tables = os.path.join(data_root(), folder)
    _, rows = duckdb_rows(tables, "SELECT user_id, COUNT(*) FROM comments WHERE user_id >= 1 GROUP BY user_id")
    (n,), = duckdb_rows(tables, "SELECT COUNT(*) FROM comments")[1]
    exact = dict(rows)
    got = {r.user_id: r.comments for r in jobs.approx_heavy_commenters(spark, tables).collect()}
    for u, c in exact.items():
        if c >= 0.011 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, c in got.items():
        assert abs(c - exact[u]) <= 0.001 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tags_per_year_within_five_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    sql = (f"SELECT CAST(year(creation_date) AS INT), COUNT(DISTINCT t) FROM "
           f"(SELECT creation_date, unnest({tags.TAG_NAMES_SQL}) AS t FROM posts "
           f"WHERE post_type_id = 1 AND creation_date IS NOT NULL) GROUP BY 1")
    exact = dict(duckdb_rows(tables, sql)[1])
    got = {r.year: r.tags for r in jobs.approx_distinct_tags_per_year(spark, tables).collect()}
    assert set(got) == set(exact)
    for y, v in got.items():
        assert abs(v - exact[y]) <= 0.05 * exact[y]


def _shingle_sets(spark, tables):
    from agora.operators.text import question_shingles
    from agora.tables import posts
    return {r.id: set(r.sh) for r in question_shingles(posts(spark, tables)).collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicates_against_all_pairs(spark, folder):
    tables = os.path.join(data_root(), folder)
    sets = _shingle_sets(spark, tables)
    got = {(r.post_a, r.post_b): r.similarity for r in jobs.near_duplicate_questions(spark, tables).collect()}
    must = set()
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.9:
                must.add((a, b))
            if (a, b) in got:
                assert got[(a, b)] == pytest.approx(j)
    assert must <= set(got)
    assert all(v >= 0.7 for v in got.values())
    assert all(a < b for a, b in got)


def test_entropy_bounds(spark, sf001):
    h = jobs.commenter_entropy(spark, sf001).collect()[0].entropy_bits
    (authors,), = duckdb_rows(sf001, "SELECT COUNT(DISTINCT user_id) FROM comments")[1]
    import math
    assert 0 <= h <= math.log2(authors) + 1e-9
    assert stats.QUESTION == 1


def test_near_duplicates_with_many_identical_copies(spark):
    """Made-up questions: twelve identical copies, one near copy of them, one unrelated."""
    words = " ".join(f"w{i}" for i in range(40))
    rows = [(i, 1, "same title", f"<p>{words}</p>") for i in range(1, 13)]
    rows.append((20, 1, "same title", f"<p>{words} extra</p>"))
    rows.append((30, 1, "other", "<p>" + " ".join(f"z{i}" for i in range(40)) + "</p>"))
    rows.append((40, 2, None, f"<p>{words}</p>"))                     # an answer: not a question
    posts = spark.createDataFrame(rows, "id BIGINT, post_type_id INT, title STRING, body STRING")
    got = {(r.post_a, r.post_b): r.similarity for r in text.near_duplicate_questions(posts).collect()}
    same = {(a, b) for a in range(1, 13) for b in range(a + 1, 13)}
    near = {(a, 20) for a in range(1, 13)}
    assert set(got) == same | near
    assert all(got[p] == 1.0 for p in same)
    assert all(got[p] == pytest.approx(40 / 41) for p in near)      # 40 shared shingles of 41


def test_questions_that_share_a_common_phrase_make_no_candidates(spark):
    """3,000 made-up short questions with one phrase in common, two of them nearly alike."""
    rows = [(i, "how do I sort a list in", f"a{i} b{i} c{i} d{i} e{i}") for i in range(3000)]
    rows.append((5000, "how do I sort a list in", "a7 b7 c7 d7 e7 f"))
    posts = spark.createDataFrame(rows, "id BIGINT, title STRING, body STRING").withColumn("post_type_id", F.lit(1))
    sets = text.question_shingles(posts).withColumnRenamed("id", "rep")
    assert text._sharing_rare_shingles(sets, 0.8).count() == 1
    got = text.near_duplicate_questions(posts).collect()
    assert [(r.post_a, r.post_b) for r in got] == [(7, 5000)]
