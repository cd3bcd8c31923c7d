"""The stored archive of question threads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agora.operators.threads import question_threads
from agora.plans.store import BatchStore


def publish_threads(store: BatchStore, posts: DataFrame, post_threads: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """Write all threads to ``store`` and return them as stored.

    A rerun replaces the earlier table: readers see it whole until the new one
    is complete, and only the new one from then on.
    """
    store.compact(question_threads(posts, post_threads, comments, users))
    return store.rows().drop("_seq")
