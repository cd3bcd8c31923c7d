"""Dump ingest, statistics and graph on the golden dump, plus malformed lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from golden_dump import write_dump
from agora import jobs
from agora.operators import graph, stats
from agora.plans import analysis, ingest, report
from agora.sources import dump


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = write_dump(str(tmp_path_factory.mktemp("golden")))
    return dump.load_dump(spark, folder)


def test_types_and_decoding(golden):
    posts = {r.id: r for r in golden["posts"].collect()}
    assert len(posts) == 9
    assert posts[21].body == "a\U0001F600é"
    assert posts[22].body == "" and posts[22].owner_user_id is None
    assert posts[12].creation_date is None
    assert posts[10].tags == ["spark", "sql"]
    assert posts[20].title == "NULL" and posts[20].tags == ["NULL"]
    assert posts[30].tags == [""]
    assert posts[11].close_date == dt.datetime(2020, 3, 8, 2, 30)
    users = {r.id: r for r in golden["users"].collect()}
    assert users[2].last_access_date is None and users[2].created_at is None
    assert users[1].created_at == dt.date(2019, 2, 1)
    assert users[3].about_me == "" and users[4].display_name == "NULL"
    assert dict(golden["users"].dtypes)["created_at"] == "date"


def test_golden_answers(golden):
    p, c, u, b = golden["posts"], golden["comments"], golden["users"], golden["badges"]
    counts = {r.table_name: r.row_count for r in stats.table_row_counts(p, c, u, b).collect()}
    assert counts == {"posts": 9, "comments": 16, "users": 5, "badges": 6}
    lengths = stats.avg_text_length(p, c).collect()[0]
    assert (lengths.avg_answer_length, lengths.avg_question_length, lengths.avg_comment_length) == (4.0, 4.5, 3.0)
    ext = {r.extreme: (r.post_id, r.display_name) for r in stats.oldest_newest(p, u).collect()}
    assert ext == {"oldest": (30, "Cedar"), "newest": (21, "Birch")}
    assert [tuple(r) for r in stats.top_asker(p).collect()] == [(1, 1)]
    assert [tuple(r) for r in stats.top_answerer(p).collect()] == [(2, 2)]
    assert stats.users_with_few_badges(b).collect()[0].user_count == 2
    votes = stats.vote_correlation(u).collect()[0]
    assert (votes.mean_up_votes, votes.mean_down_votes) == (3.0, 3.0)
    assert votes.pearson_r == pytest.approx(0.8)
    assert stats.commenter_entropy(c).collect()[0].entropy_bits == pytest.approx(2.375)
    edges = graph.comment_edges(c, p)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 1, 1), (1, 3, 2), (2, 1, -1), (2, 2, 1), (3, 4, 99)]
    assert sorted(tuple(r) for r in graph.comment_vertices(c, edges).collect()) == [
        (-1, -1), (1, 1), (2, 2), (3, 3), (4, 4), (99, -1)]
    assert [tuple(r) for r in graph.top_commenters(edges).collect()] == [(1, 4), (3, 4), (2, 3)]
    rec = [(r.post_user_id, r.number_of_comments_sum) for r in graph.top_comment_recipients(edges, u).collect()]
    assert rec == [(1, 3), (2, 3), (-1, 1)]
    assert [r.post_user_id for r in graph.top_comment_recipients(edges, u, n=1).collect()] == [1]
    row = report.forum_statistics(p, c, u, b).collect()[0]
    assert (row.oldest_post_id, row.newest_post_id, row.top_asker_id, row.entropy_bits) == (30, 21, 1, pytest.approx(2.375))


def test_gzip_dump_gives_same_rows(spark, tmp_path, golden):
    folder = write_dump(str(tmp_path / "gz"), gz=True)
    assert sorted(dump.load_dump_table(spark, folder, "badges").collect()) == sorted(golden["badges"].collect())


BAD_LINES = {
    # All made up: each line breaks one rule of the posts file.
    "posts.csv": "\n".join([
        "",
        "40\t1\t2020-02-30 10:00:00\t0\t0\teWVz\t1\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t0\tNULL",
        "41\t1\t2020-01-02 10:00:00\t0\t0\ta!Gk=\t1\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t0\tNULL",
        "42\t1\t2020-01-02 10:00:00\t 0\t0\teWVz\t1\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t0\tNULL",
        "43\t1\t2020-01-02 10:00:00\t0\t0\teWVz\t1",
        "44\t1\t2020-01-02 10:00:00\t0\t0\t/w==\t1\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t0\tNULL\textra",
        '"Id"\trepeated header',
        "45\t1\t2020-01-02 10:00:00\t0\t0\teWVz\tNULL\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t9999999999\tNULL",
    ]) + "\r\n",
}


def test_bad_lines_are_quarantined(spark, tmp_path):
    folder = write_dump(str(tmp_path / "bad"), extra=BAD_LINES)
    posts = {r.id: r for r in dump.load_dump_table(spark, folder, "posts").collect()}
    assert 44 in posts and posts[44].body == "�"
    assert not {40, 41, 42, 43, 45} & set(posts)
    q = dump.dump_quarantine(spark, folder).collect()
    assert len(q) == 6 and {r.file_name for r in q} == {"posts.csv"}
    assert all(not r.line.endswith("\r") for r in q)
    counts = {r.table_name: r.row_count for r in dump.dump_row_counts(spark, folder).collect()}
    assert counts == {"posts": 9 + 7, "comments": 16, "users": 5, "badges": 6}
    summary = {r.file_name: tuple(r)[1:] for r in ingest.ingest_dump(spark, folder, str(tmp_path / "out")).collect()}
    assert summary["posts.csv"] == (16, 10, 6)
    assert summary["badges.csv"] == (6, 6, 0)
    again = {r.file_name: tuple(r)[1:] for r in ingest.ingest_dump(spark, folder, str(tmp_path / "out")).collect()}
    assert again == summary
    assert spark.read.parquet(str(tmp_path / "out" / "posts.parquet")).count() == 10


def test_header_only_dump(spark, tmp_path):
    folder = str(tmp_path / "empty")
    os.makedirs(folder)
    for name, header in (("posts.csv", '"Id"'), ("comments.csv", '"PostId"'), ("users.csv", '"Id"'), ("badges.csv", '"UserId"')):
        with open(os.path.join(folder, name), "w") as f:
            f.write(header + "\tx\n")
    t = dump.load_dump(spark, folder)
    p, c, u, b = t["posts"], t["comments"], t["users"], t["badges"]
    assert {r.row_count for r in stats.table_row_counts(p, c, u, b).collect()} == {0}
    assert stats.oldest_newest(p, u).count() == 0
    assert stats.top_asker(p).count() == 0
    assert stats.commenter_entropy(c).collect()[0].entropy_bits is None
    assert stats.vote_correlation(u).collect()[0].pearson_r is None
    row = report.forum_statistics(p, c, u, b).collect()[0]
    assert row.posts_rows == 0 and row.top_asker_id is None and row.entropy_bits is None
    assert graph.comment_edges(c, p).count() == 0


@pytest.mark.parametrize("gz", [False, True])
def test_whole_run_on_a_dump(spark, tmp_path, gz):
    """Made-up extra lines: a post repeated with another owner and without one, and a user line repeated."""
    extra = {} if gz else {
        "posts.csv": "10\t1\t2020-01-02 10:00:00\t0\t0\teWVz\tNULL\t2020-02-01 00:00:00\tT\t<a>\t0\t0\t0\tNULL\n",
    }
    folder = write_dump(str(tmp_path / "dump"), gz=True) if gz else write_dump(str(tmp_path / "dump"), extra=extra)
    out = str(tmp_path / "out")
    first = analysis.analyse_dump(spark, folder, out).collect()
    row = first[0]
    assert (row.posts_rows, row.comments_rows, row.users_rows, row.badges_rows) == (10 - gz, 16, 5, 6)
    assert (row.edges, row.edge_weight, row.top_commenter_id, row.top_recipient_id) == (5, 11, 1, 1)
    assert row.entropy_bits == pytest.approx(2.375)
    assert analysis.analyse_dump(spark, folder, out).collect() == first
    # The forum jobs run on the ingested tables.
    assert {r.tag for r in jobs.tag_post_counts(spark, out).collect()} >= {"spark", "sql"}
    assert jobs.top_commenters(spark, out).first().comment_user_id == 1


def test_carriage_return_inside_a_field_stays(spark, tmp_path):
    """A made-up badge name with a carriage return in it."""
    folder = write_dump(str(tmp_path / "cr"), extra={"badges.csv": "7\tGood\rAnswer\t2020-01-01 00:00:00\t3\r\n"})
    assert "Good\rAnswer" in {r.name for r in dump.load_dump_table(spark, folder, "badges").collect()}


def test_each_line_is_split_once(spark, capsys):
    # Made-up lines: a good one, a header, one with a bad number, one too short, one with a field too many.
    lines = ["1\t2\tYQ==\t2020-01-02 03:04:05\t7", '"PostId"\tx', "1\tx\tYQ==\t2020-01-02 03:04:05\t7", "1\t2", "", "3\t4\t\t2020-01-02 03:04:05\t-1\tmore"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate([*lines, None])], "i int, line string")
    found = dump.classify(df, "comments")
    assert found.columns == ["i", "line", "post_id", "score", "text", "creation_date", "user_id", "reason"]
    assert {r.i: (r.post_id, r.text, r.user_id, r.reason) for r in found.collect()} == {
        0: (1, "a", 7, None), 2: (1, "a", 7, "bad int in score"), 3: (1, None, None, "2 fields, 5 needed"),
        4: (None, None, None, "1 fields, 5 needed"), 5: (3, "", -1, None)}
    capsys.readouterr()
    dump.typed(df, "comments").explain()
    assert capsys.readouterr().out.count("split(") == 1
