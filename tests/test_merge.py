"""Keyed merges into a versioned store."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same
from agora.operators.graph import COMMENT_EDGES_SQL, comment_edges
from agora.plans.merge import merge_edge_weights, upsert_latest
from agora.plans.store import BatchStore
from agora.tables import comments, posts


def test_edge_merge_equals_full_edges_and_is_idempotent(spark, sf001, tmp_path):
    c, p = comments(spark, sf001), posts(spark, sf001)
    split = F.col("creation_date") < F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    store = BatchStore(spark, str(tmp_path / "edges"))
    merge_edge_weights(store, comment_edges(c.where(split), p), "b1")
    merged = merge_edge_weights(store, comment_edges(c.where(~split), p), "b2")
    assert_same(merged, sf001, COMMENT_EDGES_SQL)
    again = merge_edge_weights(store, comment_edges(c.where(~split), p), "b2")
    assert_same(again, sf001, COMMENT_EDGES_SQL)


def test_upsert_keeps_newer_rows(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "posts"))
    base = spark.createDataFrame([(1, 5, "2020-01-02"), (2, 7, "2020-01-05")], "id INT, score INT, d STRING") \
        .withColumn("d", F.to_timestamp_ntz("d"))
    batch = spark.createDataFrame([(1, 6, "2020-01-03"), (2, 1, "2020-01-04"), (3, 9, "2020-01-01")],
                                  "id INT, score INT, d STRING").withColumn("d", F.to_timestamp_ntz("d"))
    upsert_latest(store, base, "base", version_col="d")
    once = sorted((r.id, r.score) for r in upsert_latest(store, batch, "x", version_col="d").collect())
    assert once == [(1, 6), (2, 7), (3, 9)]
    twice = sorted((r.id, r.score) for r in upsert_latest(store, batch, "y", version_col="d").collect())
    assert twice == once


def test_compaction_keeps_the_table(spark, sf001, tmp_path):
    from agora.plans.merge import current_edge_weights
    c, p = comments(spark, sf001), posts(spark, sf001)
    store = BatchStore(spark, str(tmp_path / "edges"))
    for i, part in enumerate(c.randomSplit([1.0, 1.0, 1.0], seed=5)):
        merge_edge_weights(store, comment_edges(part, p), f"part-{i}")
    store.compact(current_edge_weights(store))
    merge_edge_weights(store, comment_edges(c.limit(0), p), "empty")
    assert_same(current_edge_weights(store), sf001, COMMENT_EDGES_SQL)


def test_merges_compact_on_their_own(spark, sf001, tmp_path):
    c, p = comments(spark, sf001), posts(spark, sf001)
    store = BatchStore(spark, str(tmp_path / "edges"))
    parts = c.randomSplit([1.0] * 5, seed=9)
    for i, part in enumerate(parts):
        merged = merge_edge_weights(store, comment_edges(part, p), f"part-{i}", compact_every=2)
    assert store.has_base()
    assert store.batches_since_base() < 2
    assert_same(merged, sf001, COMMENT_EDGES_SQL)
    again = merge_edge_weights(store, comment_edges(parts[4], p), "part-4", compact_every=2)
    assert_same(again, sf001, COMMENT_EDGES_SQL)


def test_upserts_compact_on_their_own(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path / "posts"))
    schema = "id INT, score INT, d STRING"
    versions = [[(1, 1, "2020-01-01"), (2, 1, "2020-01-01")], [(1, 2, "2020-01-02")], [(2, 3, "2020-01-03")],
                [(1, 9, "2019-12-31"), (3, 4, "2020-01-01")], [(2, 5, "2020-01-03")]]
    for i, rows in enumerate(versions):
        batch = spark.createDataFrame(rows, schema).withColumn("d", F.to_timestamp_ntz("d"))
        got = upsert_latest(store, batch, f"v{i}", version_col="d", compact_every=2)
    assert store.has_base()
    # id 1: the 2020-01-02 row beats the older 2019 row merged later; id 2: equal versions, later batch wins
    assert sorted((r.id, r.score) for r in got.collect()) == [(1, 2), (2, 5), (3, 4)]


def test_reads_open_only_what_follows_the_base_and_any_name_works(spark, tmp_path):
    """Batch names made up for the test, one of them like a base and one with a slash."""
    store = BatchStore(spark, str(tmp_path / "edges"))
    edge = spark.createDataFrame([(1, 2, 3)], "comment_user_id BIGINT, number_of_comments BIGINT, post_user_id BIGINT")
    names = ["base-april", "a/b c%", "3"]
    for name in names:
        merged = merge_edge_weights(store, edge, name, compact_every=2)
    assert store.batches() == names
    assert [tuple(r) for r in merged.collect()] == [(1, 6, 3)]
    folders = {f.rsplit("/", 2)[-2] for f in store.rows().inputFiles()}
    assert len(folders) == 2
