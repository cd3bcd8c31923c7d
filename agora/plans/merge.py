"""Keyed merges of new batches into stored tables.

Merging appends the batch to a ``BatchStore`` (cost: the batch); reading
derives the current table with one keyed aggregation, shuffled by key and
partially aggregated on the map side.  Neither side is ever broadcast.
Once ``compact_every`` batches follow the latest base, a merge also writes
the current table as a new base, so a read folds at most that many
batches and each merge pays about 1/``compact_every`` of a rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans.store import BatchStore

EDGE_KEYS = ["comment_user_id", "post_user_id"]


def current_edge_weights(store: BatchStore) -> DataFrame:
    """The stored edge table: weights of each pair summed over merged batches."""
    rows = store.rows()
    if rows is None:
        return store.spark.createDataFrame(
            [], "comment_user_id BIGINT, number_of_comments BIGINT, post_user_id BIGINT")
    return (rows.groupBy(*EDGE_KEYS).agg(F.sum("number_of_comments").cast("bigint").alias("number_of_comments"))
            .select("comment_user_id", "number_of_comments", "post_user_id"))


def merge_edge_weights(store: BatchStore, batch_edges: DataFrame, batch_id: str,
                       compact_every: int = 8) -> DataFrame:
    """Merge a batch's edges: weights of existing pairs add, new pairs appear.

    A batch id already merged is skipped, so repeating a completed merge
    changes nothing.
    """
    store.append(batch_edges.select("comment_user_id", "number_of_comments", "post_user_id"), batch_id)
    if store.batches_since_base() >= compact_every:
        store.compact(current_edge_weights(store))
    return current_edge_weights(store)


def current_latest(store: BatchStore, key: str = "id", version_col: str = "last_activity_date",
                   columns: list[str] | None = None) -> DataFrame:
    """The stored table: per key, the row with the latest ``version_col``;
    among equal versions the later merged batch wins.

    Name the ``columns`` you need beside the key, and only those are read.
    """
    rows = store.rows()
    values = columns or [c for c in rows.columns if c not in (key, "_seq")]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(version_col, "_seq")).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in values])


def upsert_latest(store: BatchStore, batch: DataFrame, batch_id: str, key: str = "id",
                  version_col: str = "last_activity_date", compact_every: int = 8) -> DataFrame:
    """Merge ``batch`` by ``key``: a batch row replaces the stored row when its
    ``version_col`` is not earlier, new keys are inserted, nothing is deleted.
    Re-merging the same batch gives the same table; a batch id already merged
    is skipped."""
    store.append(batch, batch_id)
    if store.batches_since_base() >= compact_every:
        store.compact(current_latest(store, key, version_col))
    return current_latest(store, key, version_col)
