"""Named jobs over a folder of typed forum tables.

Each job takes a SparkSession and the folder holding ``posts.parquet``,
``comments.parquet``, ``users.parquet`` and ``badges.parquet`` and returns a
lazy DataFrame (jobs that write output write it first, then return the
read-back).  These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from agora import tables as T
from agora.operators import approx, forecast, graph, graph_algorithms, ml, patterns, quality, related, replies, stats, tags, text, threads
from agora.operators import badges as badge_ops
from agora.operators import posts as post_ops
from agora.operators import users as user_ops
from agora.plans import export, report, share
from agora.plans.duplicates import merge_duplicate_questions
from agora.plans.store import BatchStore
from agora.plans.threads import publish_threads
from agora.session import cut_lineage, scratch_path


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.table_row_counts(T.posts(spark, tables_dir), T.comments(spark, tables_dir),
                                  T.users(spark, tables_dir), T.badges(spark, tables_dir))


def avg_text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.avg_text_length(T.posts(spark, tables_dir), T.comments(spark, tables_dir))


def oldest_newest_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.oldest_newest(T.posts(spark, tables_dir), T.users(spark, tables_dir))


def oldest_newest_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.oldest_newest(T.posts(spark, tables_dir), T.users(spark, tables_dir), post_type_id=stats.QUESTION)


def top_asker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_asker(T.posts(spark, tables_dir))


def top_answerer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_answerer(T.posts(spark, tables_dir))


def users_with_few_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.users_with_few_badges(T.badges(spark, tables_dir))


def vote_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vote_correlation(T.users(spark, tables_dir))


def commenter_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.commenter_entropy(T.comments(spark, tables_dir))


def monthly_commenter_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_commenter_entropy(T.comments(spark, tables_dir))


def forum_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.forum_statistics(T.posts(spark, tables_dir), T.comments(spark, tables_dir),
                                   T.users(spark, tables_dir), T.badges(spark, tables_dir))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.comment_edges(T.comments(spark, tables_dir), T.posts(spark, tables_dir))


def comment_graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edges(spark, tables_dir)


def comment_graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.comment_vertices(T.comments(spark, tables_dir), _edges(spark, tables_dir))


def top_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_commenters(_edges(spark, tables_dir))


def top_comment_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.top_comment_recipients(_edges(spark, tables_dir), T.users(spark, tables_dir))


def user_comment_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.user_comment_degrees(_edges(spark, tables_dir))


def reciprocal_comment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reciprocal_pairs(_edges(spark, tables_dir))


def comment_graph_edges_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.comment_edges_by_year(T.comments(spark, tables_dir), T.posts(spark, tables_dir))



def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dangling_references(T.posts(spark, tables_dir), T.comments(spark, tables_dir),
                                       T.users(spark, tables_dir), T.badges(spark, tables_dir))


def duplicate_comment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_comment_rows(T.comments(spark, tables_dir))


def duplicate_question_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_question_titles(T.posts(spark, tables_dir))


def display_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.display_name_collisions(T.users(spark, tables_dir))


def comments_before_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comments_before_post(T.posts(spark, tables_dir), T.comments(spark, tables_dir))


def comment_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.comment_count_mismatch(T.posts(spark, tables_dir), T.comments(spark, tables_dir))


def first_comment_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.first_comment_delay(T.posts(spark, tables_dir), T.comments(spark, tables_dir))


def tag_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_post_counts(T.posts(spark, tables_dir))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.tag_cooccurrence(T.posts(spark, tables_dir))


def top_tags_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.top_tags_per_year(T.posts(spark, tables_dir))


def unanswered_questions_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.unanswered_questions_per_tag(T.posts(spark, tables_dir))


def question_close_rate_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.question_close_rate_per_tag(T.posts(spark, tables_dir))


def approx_distinct_tags_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tags.approx_distinct_tags_per_year(T.posts(spark, tables_dir))


def posts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.posts_per_month(T.posts(spark, tables_dir))


def post_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.post_score_quantiles(T.posts(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ops.user_activity_summary(T.users(spark, tables_dir), T.posts(spark, tables_dir),
                                          T.comments(spark, tables_dir), T.badges(spark, tables_dir))


def user_reputation_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ops.user_reputation_rank(T.users(spark, tables_dir))


def users_without_badges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ops.users_without_badges(T.users(spark, tables_dir), T.badges(spark, tables_dir))


def signup_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ops.signup_cohort_activity(T.users(spark, tables_dir), T.comments(spark, tables_dir))


def top_askers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_ops.top_askers_per_year(T.posts(spark, tables_dir))


def badge_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_ops.badge_name_counts(T.badges(spark, tables_dir))


def badge_class_counts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_ops.badge_class_counts_per_user(T.badges(spark, tables_dir))


def first_badge_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_ops.first_badge_per_user(T.badges(spark, tables_dir))


def approx_comment_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_comment_length_quantiles(T.comments(spark, tables_dir))


def approx_distinct_commenters_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_commenters_per_post(T.comments(spark, tables_dir))


def approx_heavy_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_commenters(T.comments(spark, tables_dir))


def post_body_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.post_body_word_counts(T.posts(spark, tables_dir))


def near_duplicate_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.near_duplicate_questions(T.posts(spark, tables_dir))


def comment_graph_export(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the comment edges as headerless CSV to ``out_folder`` and read them back.

    Without ``out_folder`` the edges go to a new folder under the session's
    work folder (``spark.checkpoint.dir``).
    """
    out = out_folder or scratch_path(spark, "comment-edges-csv")
    return export.export_comment_graph(spark, T.comments(spark, tables_dir), T.posts(spark, tables_dir), out)


def edges_csv_roundtrip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the edges twice to one folder (the second replacing the first) and read back."""
    out = folder or scratch_path(spark, "edges-roundtrip")
    return export.edges_csv_roundtrip(spark, _stored_edges(spark, tables_dir), out)


def forum_statistics_report(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Compute the statistics row, publish it as Parquet and return the published row."""
    out = out_folder or scratch_path(spark, "statistics-report")
    return report.publish_report(forum_statistics(spark, tables_dir), out)


def _stored_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge table, computed once and checkpointed: iterative algorithms
    read it several times, and it is far smaller than the comments it
    summarises."""
    return cut_lineage(_edges(spark, tables_dir))


def _vertices(spark: SparkSession, tables_dir: str, edges: DataFrame) -> DataFrame:
    return graph.comment_vertices(T.comments(spark, tables_dir), edges)


def comment_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _stored_edges(spark, tables_dir)
    return graph_algorithms.weak_components(_vertices(spark, tables_dir, edges), edges)


def comment_graph_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hops from the busiest commenter (first row of top_commenters)."""
    edges = _stored_edges(spark, tables_dir)
    top = graph.top_commenters(edges, 1).collect()
    if not top:
        return spark.createDataFrame([], "id BIGINT, hops INT")
    return graph_algorithms.hop_distances(edges, top[0].comment_user_id)


def comment_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _stored_edges(spark, tables_dir)
    return graph_algorithms.pagerank(_vertices(spark, tables_dir, edges), edges)


def comment_graph_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_algorithms.triangle_counts(_stored_edges(spark, tables_dir))


def comment_graph_kcore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_algorithms.core_numbers(_stored_edges(spark, tables_dir))


def comment_graph_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = _stored_edges(spark, tables_dir)
    return graph_algorithms.label_propagation(_vertices(spark, tables_dir, edges), edges)


def user_activity_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.activity_clusters(user_activity_summary(spark, tables_dir))


def body_topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ml.body_topics(T.posts(spark, tables_dir))


def comment_graph_degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.degree_distribution(_edges(spark, tables_dir))


def weekly_active_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.weekly_active_commenters(T.comments(spark, tables_dir))


def comment_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.comment_reply_latency(T.posts(spark, tables_dir), T.comments(spark, tables_dir))


def badge_award_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return badge_ops.badge_award_streaks(T.badges(spark, tables_dir))


def post_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_ops.post_activity_span(T.posts(spark, tables_dir))


def comment_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.comment_hour_profile(T.comments(spark, tables_dir))


def related_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related.related_questions(T.posts(spark, tables_dir))


def question_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_threads(BatchStore(spark, scratch_path(spark, "question-threads")), T.posts(spark, tables_dir),
                           T.post_threads(spark, tables_dir), T.comments(spark, tables_dir), T.users(spark, tables_dir))


def question_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.question_response_report(T.posts(spark, tables_dir), T.post_threads(spark, tables_dir))


def answer_acceptance_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.answer_acceptance_latency(T.posts(spark, tables_dir), T.post_threads(spark, tables_dir))


def comment_reply_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.comment_reply_graph(T.comments(spark, tables_dir), T.posts(spark, tables_dir), T.users(spark, tables_dir))


def comment_graph_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = cut_lineage(_edges(spark, tables_dir))
    return graph_algorithms.reach_estimates(_vertices(spark, tables_dir, edges), edges)


def tag_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.tag_association_rules(T.posts(spark, tables_dir))


def badge_award_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.badge_award_sequences(T.badges(spark, tables_dir))


def duplicate_question_merge(spark: SparkSession, tables_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the tables with repeated questions merged to ``out_folder`` (by default a new work folder)."""
    return merge_duplicate_questions(T.posts(spark, tables_dir), T.post_threads(spark, tables_dir), T.comments(spark, tables_dir),
                                     out_folder or scratch_path(spark, "merged-questions"))


def forum_anonymous_release(spark: SparkSession, tables_dir: str, secret: str, out_folder: str | None = None) -> DataFrame:
    """Write the forum as a dump without its users' identities to ``out_folder`` (by default a new work folder)."""
    return share.anonymous_release({t: T.read_table(spark, tables_dir, t) for t in T.FORUM_TABLES}, secret,
                                   out_folder or scratch_path(spark, "anonymous-release"))


def commenter_return_forecast(spark: SparkSession, tables_dir: str, until: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Chance that each past commenter comments again in the quarter that begins on ``until``."""
    return forecast.return_forecast(T.comments(spark, tables_dir), T.posts(spark, tables_dir), T.badges(spark, tables_dir), until)
