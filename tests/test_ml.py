"""Learning jobs: output form, held-out quality and the k-means fixed point."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from agora import jobs
from agora.tables import posts


def _split(spark, folder):
    q = posts(spark, os.path.join(data_root(), folder)).where(F.col("post_type_id") == 1)
    return q.where(F.col("id") % 5 != 0), q.where(F.col("id") % 5 == 0)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_activity_clusters_fixed_point(spark, sf001):
    rows = jobs.user_activity_clustering(spark, sf001).collect()
    summary = {r.user_id: r for r in jobs.user_activity_summary(spark, sf001).collect()}
    assert set(r.user_id for r in rows) == set(summary)
    centers = {r.cluster: (r.c1, r.c2, r.c3, r.c4, r.c5) for r in rows}
    assert sorted(centers) == [0, 1, 2, 3, 4]
    members = {c: [] for c in centers}
    for r in rows:
        s = summary[r.user_id]
        x = [math.log1p(v) for v in (s.questions, s.answers, s.comments_written, s.comments_received, s.badges)]
        d = {c: sum((a - b) ** 2 for a, b in zip(x, v)) for c, v in centers.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
        members[r.cluster].append(x)
    for c, xs in members.items():
        mean = [sum(col) / len(xs) for col in zip(*xs)]
        assert all(abs(a - b) <= 1e-6 for a, b in zip(mean, centers[c]))


def test_topic_mixtures(spark, sf001):
    rows = jobs.body_topic_model(spark, sf001).collect()
    assert len(rows) == posts(spark, sf001).count()
    assert sum(1 for r in rows if r.top_topic is not None) > len(rows) / 2
    for r in rows:
        if r.top_topic is None:
            assert sum(r.topic_mixture) == 0
        else:
            assert sum(r.topic_mixture) == pytest.approx(1.0, abs=1e-6)
            assert 1 <= r.top_topic <= len(r.topic_mixture)
