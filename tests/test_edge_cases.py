"""Edge cases as small changes to the golden dump (all rows made up)."""

from __future__ import annotations

import os

import pytest

import golden_dump
from agora.operators import graph, stats
from agora.sources import dump


def _load(spark, tmp_path, **changes):
    files = dict(golden_dump.FILES)
    for name, (old, new) in changes.items():
        key = f"{name}.csv"
        assert old in files[key]
        files[key] = files[key].replace(old, new)
    folder = str(tmp_path / "dump")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text.replace("|", "\t"))
    return dump.load_dump(spark, folder)


def test_date_tie_goes_to_lowest_id(spark, tmp_path):
    t = _load(spark, tmp_path, posts=("20|2|2020-01-05 10:00:00", "20|2|2020-01-09 10:00:00"))
    ext = {r.extreme: r.post_id for r in stats.oldest_newest(t["posts"], t["users"]).collect()}
    assert ext["newest"] == 20


def test_newest_without_owner_has_null_name(spark, tmp_path):
    t = _load(spark, tmp_path, posts=("22|2|2020-01-06 10:00:00", "22|2|2020-01-19 10:00:00"))
    rows = {r.extreme: (r.post_id, r.display_name) for r in stats.oldest_newest(t["posts"], t["users"]).collect()}
    assert rows["newest"] == (22, None)


def test_owner_zero_counts_but_minus_one_does_not(spark, tmp_path):
    t = _load(spark, tmp_path)
    p = t["posts"].replace(-1, 0, subset=["owner_user_id"])
    assert [tuple(r) for r in stats.top_asker(p).collect()] == [(0, 2)]


def test_null_token_in_last_access_date(spark, tmp_path):
    t = _load(spark, tmp_path, users=("2|300|NULL|Birch|\"|", "2|300|NULL|Birch|NULL|"))
    assert {r.id: r.last_access_date for r in t["users"].collect()}[2] is None


def test_constant_votes_give_null_correlation(spark, tmp_path):
    t = _load(spark, tmp_path)
    u = t["users"].withColumn("down_votes", t["users"]["down_votes"] * 0 + 3)
    assert stats.vote_correlation(u).collect()[0].pearson_r is None


def test_single_commenter_has_zero_entropy(spark, tmp_path):
    t = _load(spark, tmp_path)
    c = t["comments"].withColumn("user_id", t["comments"]["user_id"] * 0 + 7)
    assert stats.commenter_entropy(c).collect()[0].entropy_bits == pytest.approx(0.0, abs=1e-12)


def test_edge_weights_sum_to_matched_comments(spark, tmp_path):
    t = _load(spark, tmp_path)
    edges = graph.comment_edges(t["comments"], t["posts"]).collect()
    assert sum(r.number_of_comments for r in edges) == 11
