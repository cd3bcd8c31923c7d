"""Quality, tag, post, user and badge jobs against their SQL definitions."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from conftest import data_root
from agora import jobs
from agora.operators import badges, posts, quality, tags, text, users

CASES = [
    (jobs.dangling_references, quality.DANGLING_REFERENCES_SQL),
    (jobs.duplicate_comment_rows, quality.DUPLICATE_COMMENT_ROWS_SQL),
    (jobs.duplicate_question_titles, quality.DUPLICATE_QUESTION_TITLES_SQL),
    (jobs.display_name_collisions, quality.DISPLAY_NAME_COLLISIONS_SQL),
    (jobs.comments_before_post, quality.COMMENTS_BEFORE_POST_SQL),
    (jobs.comment_count_mismatch, quality.COMMENT_COUNT_MISMATCH_SQL),
    (jobs.first_comment_delay, quality.FIRST_COMMENT_DELAY_SQL),
    (jobs.tag_post_counts, tags.TAG_POST_COUNTS_SQL),
    (jobs.tag_cooccurrence, tags.TAG_COOCCURRENCE_SQL),
    (jobs.top_tags_per_year, tags.TOP_TAGS_PER_YEAR_SQL),
    (jobs.unanswered_questions_per_tag, tags.UNANSWERED_QUESTIONS_PER_TAG_SQL),
    (jobs.question_close_rate_per_tag, tags.QUESTION_CLOSE_RATE_PER_TAG_SQL),
    (jobs.posts_per_month, posts.POSTS_PER_MONTH_SQL),
    (jobs.post_score_quantiles, posts.POST_SCORE_QUANTILES_SQL),
    (jobs.user_activity_summary, users.USER_ACTIVITY_SUMMARY_SQL),
    (jobs.user_reputation_rank, users.USER_REPUTATION_RANK_SQL),
    (jobs.users_without_badges, users.USERS_WITHOUT_BADGES_SQL),
    (jobs.signup_cohort_activity, users.SIGNUP_COHORT_ACTIVITY_SQL),
    (jobs.top_askers_per_year, users.TOP_ASKERS_PER_YEAR_SQL),
    (jobs.badge_name_counts, badges.BADGE_NAME_COUNTS_SQL),
    (jobs.badge_class_counts_per_user, badges.BADGE_CLASS_COUNTS_PER_USER_SQL),
    (jobs.first_badge_per_user, badges.FIRST_BADGE_PER_USER_SQL),
    (jobs.post_body_word_counts, text.POST_BODY_WORD_COUNTS_SQL),
    (jobs.comment_reply_latency, posts.COMMENT_REPLY_LATENCY_SQL),
    (jobs.badge_award_streaks, badges.BADGE_AWARD_STREAKS_SQL),
    (jobs.post_activity_span, posts.POST_ACTIVITY_SPAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), tables, sql)
