"""Search against a plain scoring of every document."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from agora.llm import ranked_search
from agora.tables import read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, queries, k=10):
    counts = [(d, collections.Counter(terms(t))) for d, t in docs]
    counts = [(d, c) for d, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = collections.Counter(t for _, c in counts for t in c)
    found = []
    for item, text in set(queries):
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) for t in set(terms(text))}
        scores = []
        for d, c in counts:
            m = 100 - 90 + 90 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items() if c[t])
            if score > 0:
                scores.append((-score, d is not None, d or 0, d))
        found += [(item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def search(spark, docs, queries, parts=1):
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(parts)
    return sorted(map(tuple, ranked_search.ranked_documents(d, spark.createDataFrame(queries, "item_id long, text string")).collect()), key=str)


def test_equals_scoring_every_document(spark, sf0001):
    got = sorted(map(tuple, ranked_search.benchmark_neighbours(spark, sf0001).collect()), key=str)
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf0001, "documents").collect()]
    queries = [(r.item_id, r.text) for r in read_table(spark, sf0001, "benchmark").collect()]
    assert got and got == expected(docs, queries)


@pytest.mark.parametrize("block", [ranked_search.QUERY_BYTES, 200])
def test_skipping_loses_nothing(spark, monkeypatch, block):
    """Small batches, so that most are searched with a bound from earlier ones."""
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.12)), 59)] for _ in range(n))
    docs = [(i, text(draw.choice([0, 1, 5, 30, 200]))) for i in range(1500)]
    queries = [(i, text(draw.choice([1, 2, 5, 12]))) for i in range(20)]
    try:
        assert search(spark, docs, queries, 3) == expected(docs, queries)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    docs = [(1, "Ünï x9 x9"), (1, "Ünï x9 x9"), (2, "x9 Ünï X9"), (None, "x9 other"), (3, None), (4, ""), (5, "!?"), (6, "word " * 100_000 + "x9")]
    queries = [(1, "x9, Ünï"), (1, "x9, Ünï"), (1, "other"), (None, "word"), (2, None), (3, "..."), (4, "unseen")]
    docs += [(10 + i, f"filler {i}") for i in range(20)]
    assert search(spark, docs, queries) == expected(docs, [q for q in queries if q[1]])
    assert search(spark, [(1, None)], queries) == [] and search(spark, docs, [(1, None)]) == []
