"""Tag rules, badge sequences and reach against plain searches."""

from __future__ import annotations

import collections
import itertools
import math

import pytest

from agora import jobs, tables
from agora.operators import patterns
from test_graph_algorithms import _graph


def expected_rules(sets, share, number):
    least = max(number, math.ceil(share * len(sets)))
    holding = collections.Counter(c for s in sets for n in range(1, len(s) + 1) for c in itertools.combinations(sorted(s), n))
    found = {}
    for items, n in holding.items():
        if len(items) > 1 and n >= least:
            for tag in items:
                given = tuple(t for t in items if t != tag)
                found[given, tag] = (n, n / holding[given], n / holding[given] / (holding[(tag,)] / len(sets)))
    return found


@pytest.mark.parametrize("least", [3, 1])
def test_tag_rules(spark, sf001, least):
    tags = lambda text: {t.translate({60: None, 62: None}).strip(" ").lower() for t in (text or "").split("><")} - {""}
    sets = [tags(r.tags) for r in tables.posts(spark, sf001).collect() if r.post_type_id == 1]
    want = expected_rules([s for s in sets if s], 0.0001, least)
    got = {(tuple(r.given), r.tag): (r.questions, r.confidence, r.lift) for r in
           patterns.tag_association_rules(tables.posts(spark, sf001), min_questions=least).collect()}
    assert got.keys() == want.keys() and len(want) > 10 and (least > 1 or max(len(g) for g, _ in want) > 1)
    assert all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:]) for k in want)


def follows(awards, names):
    """Whether the names occur in this order, each on a later date; taking the earliest date each time is enough."""
    last = None
    for name in names:
        dates = [d for d, n in awards if n == name and (last is None or d > last)]
        if not dates:
            return False
        last = min(dates)
    return True


def test_badge_sequences(spark, sf001):
    users = collections.defaultdict(set)
    for r in tables.badges(spark, sf001).collect():
        if r.date is not None:
            users[r.user_id].add((r.date, " ".join(r.name.split()).lower()))
    least = max(5, math.ceil(0.02 * len(users)))
    names, found = {n for awards in users.values() for _, n in awards}, {}
    longer = [(n,) for n in names if sum(follows(a, (n,)) for a in users.values()) >= least]
    while longer:
        counted = {s: sum(follows(a, s) for a in users.values()) for s in longer}
        kept = [s for s, n in counted.items() if n >= least]
        found |= {s: counted[s] for s in kept if len(s) > 1}
        longer = [(*s, n) for s in kept for n in names]
    got = {tuple(r.badges): r.users for r in jobs.badge_award_sequences(spark, sf001).collect()}
    assert got == found and found


def test_empty_tables(spark, sf001):
    assert patterns.tag_association_rules(tables.posts(spark, sf001).where("id < -9")).collect() == []
    assert patterns.badge_award_sequences(tables.badges(spark, sf001).where("date is null")).collect() == []


def test_reach_is_close_to_exact_sets(spark):
    folder, edges, vertices = _graph("sf0.01")
    after = collections.defaultdict(set)
    for source, _, target in edges:
        after[source].add(target)
    sets = {v: {v} for v in vertices}
    got = {(r.id, r.hops): r.users for r in jobs.comment_graph_reach(spark, folder).collect()}
    assert len(got) == 3 * len(vertices)
    for hop in (1, 2, 3):
        sets = {v: s.union(*(sets[w] for w in after[v])) for v, s in sets.items()}
        errors = [abs(got[v, hop] / len(s) - 1) for v, s in sets.items()]
        assert max(errors) <= 0.3 and sum(e <= 0.1 for e in errors) >= 0.95 * len(errors)
        assert all(got[v, hop] >= got.get((v, hop - 1), 1) for v in vertices)
