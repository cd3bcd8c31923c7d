"""Plan shape, invariance under time zone and partitioning, and skew."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import normalized
from agora import jobs
from agora.operators import graph, stats


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [jobs.comment_graph_edges, jobs.top_comment_recipients, jobs.avg_text_length,
                                 jobs.forum_statistics, jobs.commenter_entropy, jobs.comment_reply_latency,
                                 jobs.badge_award_streaks, jobs.post_activity_span, jobs.comment_hour_profile])
def test_no_python_in_core_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_commenters(spark, sf001))
    assert "TakeOrderedAndProject" in plan_text(jobs.top_asker(spark, sf001))


def test_per_year_top_k_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_text(jobs.top_tags_per_year(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.comment_graph_edges(spark, sf001))
    assert "ReadSchema: struct<post_id:bigint,user_id:bigint>" in text
    assert "GreaterThanOrEqual(user_id,1)" in text


@pytest.mark.parametrize("job", [jobs.posts_per_month, jobs.first_comment_delay, jobs.monthly_commenter_entropy,
                                 jobs.comments_before_post])
def test_session_time_zone_does_not_matter(spark, sf001, job):
    base = normalized(job(spark, sf001).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert normalized(job(spark, sf001).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_partitioning_does_not_matter(spark, sf001):
    from agora.tables import comments, posts
    c, p = comments(spark, sf001), posts(spark, sf001)
    base = normalized(graph.comment_edges(c, p).collect())
    assert normalized(graph.comment_edges(c.repartition(13), p.repartition(3)).collect()) == base
    h = stats.commenter_entropy(c).collect()[0][0]
    assert stats.commenter_entropy(c.repartition(17)).collect()[0][0] == pytest.approx(h, rel=1e-12)


def test_one_third_of_rows_on_one_key(spark, sf001):
    """A made-up hot spot: extra copies of comments by user 5 on post 4 until
    they hold a third of the table; results must still match plain counting."""
    from agora.tables import comments, posts
    c, p = comments(spark, sf001), posts(spark, sf001)
    n = c.count()
    hot = (c.limit(1).withColumn("post_id", F.lit(4).cast("bigint")).withColumn("user_id", F.lit(5).cast("bigint"))
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 2)))).drop("k"))
    skewed = c.unionByName(hot)
    edges = {(r.comment_user_id, r.post_user_id): r.number_of_comments for r in graph.comment_edges(skewed, p).collect()}
    owner = p.where("id = 4").collect()[0].owner_user_id
    before = {(r.comment_user_id, r.post_user_id): r.number_of_comments for r in graph.comment_edges(c, p).collect()}
    assert edges[(5, owner)] == before.get((5, owner), 0) + n // 2
    assert sum(edges.values()) == sum(before.values()) + n // 2
    top = graph.top_commenters(graph.comment_edges(skewed, p), 1).collect()[0]
    assert top.comment_user_id == 5


def test_cluster_session_needs_shared_checkpoint_folder():
    """Outside local mode an unset spark.checkpoint.dir is an error, never a local folder."""
    import types

    from agora.session import work_root

    fake = types.SimpleNamespace(conf=types.SimpleNamespace(get=lambda key, default=None: default),
                                 sparkContext=types.SimpleNamespace(master="yarn"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(fake)


def test_new_jobs_under_one_hot_key(spark, sf001, tmp_path):
    """A made-up hot spot written as tables: a third of all comments by user 5 on
    post 4, spread over one hour; the jobs must still equal their SQL."""
    from compare import assert_same
    from agora.operators import posts as post_ops
    from agora.tables import comments, posts
    c, p = comments(spark, sf001), posts(spark, sf001)
    n = c.count()
    hot = (c.limit(1).withColumn("post_id", F.lit(4).cast("bigint")).withColumn("user_id", F.lit(5).cast("bigint"))
           .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n // 2))))
           .withColumn("creation_date", F.col("creation_date") + F.make_dt_interval(secs=F.col("k") % 3600))
           .drop("k"))
    folder = str(tmp_path)
    c.unionByName(hot).write.parquet(f"{folder}/comments.parquet")
    p.write.parquet(f"{folder}/posts.parquet")
    assert_same(jobs.comment_reply_latency(spark, folder), folder, post_ops.COMMENT_REPLY_LATENCY_SQL)
    assert_same(jobs.comment_hour_profile(spark, folder), folder, stats.COMMENT_HOUR_PROFILE_SQL)
