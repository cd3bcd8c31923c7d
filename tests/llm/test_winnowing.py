"""Fingerprints: the choice of hashes, shared passages, and the neighbour each document is compared with."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from agora.llm import winnowing


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [[tuple(p) for p in r.p] for r in df.select("i", winnowing.fingerprint(F.col("text")).alias("p")).orderBy("i").collect()]


def run_hashes(spark, text):
    """Hash of each run of words, by fingerprinting the run alone."""
    words = text.split()
    runs = [" ".join(words[i:i + winnowing.GRAM]) for i in range(max(1, len(words) - winnowing.GRAM + 1))]
    return [p[0][0] for p in prints(spark, runs)]


def test_keeps_the_rightmost_smallest_hash_of_every_window(spark):
    draw = random.Random(5)
    for text in (" ".join(draw.choice("abc") for _ in range(200)), " ".join(str(draw.random()) for _ in range(100)), "a b", "x " * 60):
        hashes = run_hashes(spark, text)
        want = set()
        for i in range(max(1, len(hashes) - winnowing.WINDOW + 1)):
            window = range(i, min(i + winnowing.WINDOW, len(hashes)))
            at = min(window, key=lambda j: (hashes[j] >> 32, -j))
            want.add((hashes[at], at))
        assert prints(spark, [text])[0] == sorted(want, key=lambda p: p[1])


def test_a_shared_passage_shares_a_hash(spark):
    draw = random.Random(6)
    word = lambda: f"w{draw.randrange(10**9)}"
    texts = []
    for _ in range(100):
        passage = [word() for _ in range(winnowing.SHARED_WORDS)]
        texts += [" ".join([word() for _ in range(draw.randrange(50))] + passage + [word() for _ in range(draw.randrange(50))]) for _ in "ab"]
    found = [{h for h, _ in p} for p in prints(spark, texts)]
    assert all(a & b for a, b in zip(found[::2], found[1::2]))
    assert not any(a & b for a, b in zip(found[1::2], found[2::2]))


def expected(docs):
    docs = sorted(((d, t or "") for d, t in docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    return [(d, len(t), hashlib.sha256((t[:len(t) - len(t) // 2] + after[:len(t) // 2]).encode()).hexdigest())
            for (d, t), (_, after) in zip(docs, docs[1:] + docs[:1])]


def test_each_document_meets_the_next(spark, tmp_out):
    draw = random.Random(7)
    ids = draw.sample(range(-10**6, 10**6), 300) + [2**62, 5, 5, None, 1024, 1025, 2047, 2048]
    docs = [(i, draw.choice([None, "", " ", "é€😀 " * 9, *[f"text {i} {k} " * draw.randrange(40) for k in range(9)]])) for i in ids]
    docs += [docs[0], (7 * 10**7, "long " * 50_000)]
    rows = [(i, t, "en") for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, prints string").write.parquet(f"{tmp_out}/documents.parquet")
    got = winnowing.document_fingerprints(spark, tmp_out).collect()
    key = lambda r: (str(r[0]), *r[1:3])
    assert sorted((tuple(r[:3]) for r in got), key=key) == sorted(expected(docs), key=key)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_one_document_and_none(spark, tmp_out):
    df = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    df.write.parquet(f"{tmp_out}/one/documents.parquet")
    df.where("doc_id = 2").write.parquet(f"{tmp_out}/none/documents.parquet")
    assert [r.near_next for r in winnowing.document_fingerprints(spark, f"{tmp_out}/one").collect()] == [1.0]
    assert winnowing.document_fingerprints(spark, f"{tmp_out}/none").collect() == []
