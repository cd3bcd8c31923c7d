"""Statistics and comment-graph jobs against their SQL definitions."""

from __future__ import annotations

import pytest

from compare import assert_same
from agora import jobs
from agora.operators import graph, stats

CASES = [
    (jobs.table_row_counts, stats.TABLE_ROW_COUNTS_SQL),
    (jobs.avg_text_length, stats.AVG_TEXT_LENGTH_SQL),
    (jobs.oldest_newest_post, stats.OLDEST_NEWEST_POST_SQL),
    (jobs.oldest_newest_question, stats.OLDEST_NEWEST_QUESTION_SQL),
    (jobs.top_asker, stats.TOP_ASKER_SQL),
    (jobs.top_answerer, stats.TOP_ANSWERER_SQL),
    (jobs.users_with_few_badges, stats.USERS_WITH_FEW_BADGES_SQL),
    (jobs.vote_correlation, stats.VOTE_CORRELATION_SQL),
    (jobs.commenter_entropy, stats.COMMENTER_ENTROPY_SQL),
    (jobs.monthly_commenter_entropy, stats.MONTHLY_COMMENTER_ENTROPY_SQL),
    (jobs.comment_graph_edges, graph.COMMENT_EDGES_SQL),
    (jobs.comment_graph_vertices, graph.COMMENT_VERTICES_SQL),
    (jobs.top_commenters, graph.TOP_COMMENTERS_SQL),
    (jobs.top_comment_recipients, graph.TOP_COMMENT_RECIPIENTS_SQL),
    (jobs.user_comment_degrees, graph.USER_COMMENT_DEGREES_SQL),
    (jobs.reciprocal_comment_pairs, graph.RECIPROCAL_PAIRS_SQL),
    (jobs.comment_graph_edges_by_year, graph.COMMENT_EDGES_BY_YEAR_SQL),
    (jobs.comment_graph_degree_distribution, graph.DEGREE_DISTRIBUTION_SQL),
    (jobs.weekly_active_commenters, stats.WEEKLY_ACTIVE_COMMENTERS_SQL),
    (jobs.comment_hour_profile, stats.COMMENT_HOUR_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    import os
    from conftest import data_root
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)


def test_report_equals_single_statistics(spark, sf001):
    row = jobs.forum_statistics(spark, sf001).collect()[0].asDict()
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, sf001).collect()}
    assert row["posts_rows"] == counts["posts"] and row["comments_rows"] == counts["comments"]
    assert row["users_rows"] == counts["users"] and row["badges_rows"] == counts["badges"]
    lengths = jobs.avg_text_length(spark, sf001).collect()[0]
    assert row["avg_answer_length"] == pytest.approx(lengths.avg_answer_length)
    assert row["avg_question_length"] == pytest.approx(lengths.avg_question_length)
    assert row["avg_comment_length"] == pytest.approx(lengths.avg_comment_length)
    ext = {r.extreme: r.post_id for r in jobs.oldest_newest_post(spark, sf001).collect()}
    assert (row["oldest_post_id"], row["newest_post_id"]) == (ext["oldest"], ext["newest"])
    asker = jobs.top_asker(spark, sf001).collect()[0]
    answerer = jobs.top_answerer(spark, sf001).collect()[0]
    assert (row["top_asker_id"], row["top_asker_posts"]) == (asker.user_id, asker.post_count)
    assert (row["top_answerer_id"], row["top_answerer_posts"]) == (answerer.user_id, answerer.post_count)
    assert row["users_with_few_badges"] == jobs.users_with_few_badges(spark, sf001).collect()[0].user_count
    votes = jobs.vote_correlation(spark, sf001).collect()[0]
    assert row["pearson_r"] == pytest.approx(votes.pearson_r)
    assert row["mean_up_votes"] == pytest.approx(votes.mean_up_votes)
    assert row["entropy_bits"] == pytest.approx(jobs.commenter_entropy(spark, sf001).collect()[0].entropy_bits)


def test_degree_sums_balance(spark, sf001):
    from pyspark.sql import functions as F
    s = jobs.user_comment_degrees(spark, sf001).agg(F.sum("out_weight"), F.sum("in_weight")).collect()[0]
    assert s[0] == s[1]
