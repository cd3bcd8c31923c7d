"""Merging repeated questions: groups, moved answers and comments, reruns."""

from __future__ import annotations

import collections
import random

from agora import jobs
from agora.operators.text import duplicate_question_links, near_duplicate_questions
from agora.plans.duplicates import merge_duplicate_questions
from agora.tables import read_table

WORDS = [f"w{i}" for i in range(60)]


def text(*changed):
    return " ".join(f"x{i}" if i in changed else w for i, w in enumerate(WORDS))


def tables(spark):
    # 1, 2 and 3 form a chain: 1 and 3 are only alike through 2.  5 is a copy of 4 in other case and markup.
    bodies = {1: text(), 2: text(0, 59, 30), 3: text(0, 59, 30, 10, 50), 4: "<p>How do I sort a list</p>", 5: "HOW do <b>I</b> sort a list",
              6: "", 7: None, 8: "something else entirely here"}
    posts = spark.createDataFrame([(i, 1, None, b) for i, b in bodies.items()] + [(i, 2, None, text()) for i in (20, 21, 22, 23)],
                                  "id long, post_type_id int, title string, body string")
    threads = spark.createDataFrame([(i, None) for i in bodies] + [(20, 1), (21, 3), (22, 3), (23, 8)], "post_id long, parent_id long")
    comments = spark.createDataFrame([(3, "same"), (3, "same"), (5, None), (20, "on an answer"), (8, "x")], "post_id long, text string")
    return posts, threads, comments


def test_answers_and_comments_move_to_the_kept_question(spark, tmp_out):
    posts, threads, comments = tables(spark)
    for _ in range(2):
        got = merge_duplicate_questions(posts, threads, comments, tmp_out)
        assert {tuple(r) for r in got.collect()} == {(2, 1, 0, 0), (3, 1, 2, 2), (5, 4, 0, 1)}
    p, t, c = (read_table(spark, tmp_out, n) for n in ("posts", "post_threads", "comments"))
    assert {r.id for r in p.collect()} == {1, 4, 6, 7, 8, 20, 21, 22, 23}
    assert {(r.post_id, r.parent_id) for r in t.collect() if r.parent_id} == {(20, 1), (21, 1), (22, 1), (23, 8)}
    assert collections.Counter(r.post_id for r in c.collect()) == {1: 2, 4: 1, 20: 1, 8: 1}
    assert {r.question_id: r.kept_id for r in spark.read.parquet(f"{tmp_out}/redirects").collect()} == {2: 1, 3: 1, 5: 4}
    assert merge_duplicate_questions(p, t, c, f"{tmp_out}/again").count() == 0


def test_groups_equal_the_chains_of_similar_pairs(spark, sf001, tmp_out):
    parent = {}

    def root(i):
        return i if parent.setdefault(i, i) == i else root(parent[i])

    for r in near_duplicate_questions(read_table(spark, sf001, "posts")).collect():
        a, b = sorted((root(r.post_a), root(r.post_b)))
        parent[b] = a
    got = {r.question_id: r.kept_id for r in jobs.duplicate_question_merge(spark, sf001, tmp_out).collect()}
    assert got == {i: root(i) for i in parent if root(i) != i} and got
    assert jobs.duplicate_question_merge(spark, sf001, tmp_out).count() == len(got)
    assert read_table(spark, tmp_out, "comments").count() == read_table(spark, sf001, "comments").count()


def test_sets_are_shuffled_once_and_as_words(spark, shuffled):
    """Many questions of words drawn at random, two of them alike, one of them listed twice."""
    draw = random.Random(5)
    bodies = [" ".join(f"word{draw.randrange(5000)}" for _ in range(150)) for _ in range(1500)]
    rows = [(i, 1, None, b) for i, b in enumerate(bodies)] + [(7, 1, None, bodies[7]), (5000, 1, "Title", bodies[7]), (5001, 1, None, "two words"), (5002, 1, None, None)]
    posts = spark.createDataFrame(rows, "id long, post_type_id int, title string, body string")
    found = []
    sent = shuffled(lambda: found.extend(duplicate_question_links(posts).collect()))
    assert [(r.a, r.b) for r in found] == [(7, 5000)]
    assert sent < 6_000_000
