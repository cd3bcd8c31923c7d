"""Operators that compare, mix or store whole documents."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from agora.llm import decontamination, near_duplicates, source_mix, token_shards
from agora.llm.word_arrays import Texts
from agora.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(text or "")
    return collections.Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None


def test_near_duplicate_classes(spark, sf0001):
    docs = {r.doc_id: shingles(r.text) for r in read_table(spark, sf0001, "documents").collect()}
    parent = {i: i for i in docs}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in docs:
        for b in docs:
            if a < b and docs[a] and docs[b] and (docs[a] & docs[b]).total() >= 0.8 * (docs[a] | docs[b]).total():
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, sf0001).collect()}
    assert got == {i: root(i) for i in docs} and len(set(got.values())) < len(got)


def test_signature_agreement_estimates_weighted_similarity():
    a = "a b c d e f g h " * 10 + " ".join(f"w{i}" for i in range(200))
    b = "a b c d e f g h " * 20 + " ".join(f"w{i}" for i in range(230))
    found = near_duplicates.signatures(2, *near_duplicates.shingles(Texts(pa.array([a, b]))), 4000)
    x, y = shingles(a), shingles(b)
    assert abs((found[0] == found[1]).mean() - (x & y).total() / (x | y).total()) < 0.03


def test_large_group_of_edited_copies_is_one_class(spark):
    draw = random.Random(1)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 60):
        words = list(base)
        words[draw.randrange(300)] = f"edit{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}


def test_every_pair_of_a_large_bucket_is_decided(spark):
    base = [f"w{i}" for i in range(300)]

    def edited(name, places):
        return " ".join(f"{name}-{i}" if i in places else w for i, w in enumerate(base))

    # Texts 0 and 1 are like each other, but like none of the other 60, which are alike.
    rows = [(i, edited(i, range(10, 130, 20) if i < 2 else (150 + i, 220 + i))) for i in range(62)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one_bucket = docs.selectExpr("doc_id AS id", "array(7L) AS bands")
    got = {r.id: r.component for r in near_duplicates._linked(one_bucket, docs, 0.8).collect()}
    assert got == {i: 0 if i < 2 else 2 for i in range(62)}


def test_benchmark_passages_with_edits(spark, sf0001):
    items = [r for r in read_table(spark, sf0001, "benchmark").collect() if len(r.text) > 200][:5]
    prose = "Entirely other words stand before and after the passage, as in any document. " * 3
    rows = [(100, prose), (101, items[0].text), (102, prose + items[1].text.upper() + prose), (105, None)]
    edited = list(items[2].text)
    for at in range(20, len(edited), 60):
        edited[at] = "#"
    rows += [(103, prose + "".join(edited)), (104, prose + items[3].text[:170] + " " + prose)]
    got = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), read_table(spark, sf0001, "benchmark"))
    ascii_upper = items[1].text.isascii()
    assert {(r.doc_id, r.item_id) for r in got.collect()} >= {(101, items[0].item_id), (103, items[2].item_id), (104, items[3].item_id)} | (
        {(102, items[1].item_id)} if ascii_upper else set())
    assert got.where("doc_id in (100, 105)").count() == 0


def test_benchmark_passages_at_every_offset(spark):
    draw = random.Random(7)
    item = "".join(draw.choices("abcdefghij klmnop", k=240)).replace(" ", "x", 1)
    length = decontamination.PIECE + decontamination.STRIDE
    assert length <= 100
    rows = [(at, "other words before " + item[at:at + length] + " and after") for at in range(len(item) - length + 1)]
    got = decontamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id for r in got.collect()} == {at for at, _ in rows}


def test_edited_items_are_found_wherever_they_stand(spark):
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    items = ["".join(draw.choices(letters, k=80)) for _ in range(20)]
    rows = []
    for n in range(600):
        text = items[n % 20]
        for _ in range(draw.randrange(5)):
            at = draw.choice([0, 0, len(text) - 1, draw.randrange(len(text))])
            text = text[:at] + draw.choice(["", "#", text[at] + "#"]) + text[at + 1:]
        around = draw.choice([0, 0, 1, 2, 30]), draw.choice([0, 1, 40])
        rows.append((n, "".join(draw.choices(letters, k=around[0])) + text + "".join(draw.choices(letters, k=around[1]))))
    got = decontamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1),
                                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(n, n % 20) for n in range(600)}


def test_short_items_match_equal_documents(spark):
    texts = ["twelve bytes", "Four", " four\n", "four more", "", None, "twelve bytez"] * 30
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "twelve bytes"), (2, "four"), (3, " "), (4, None), (5, "FOUR ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert got == {(i, item) for i, t in enumerate(texts) for item in {0: (1,), 1: (2, 5), 2: (2, 5)}.get(i % 7, ())}


def test_mix_reaches_targets(spark, sf001):
    rows = source_mix.source_mix(spark, sf001).collect()
    taken, largest = collections.Counter(), max(r.size for r in rows)
    for r in rows:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.target <= 3 * r.source_size
    for r in rows:
        assert abs(taken[r.source] - r.target) <= largest
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    again = source_mix.source_mix(spark, sf001).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    data = token_shards.pack(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    assert (token_shards.unpack(data, bits, 0, 1001) == ids).all() and (token_shards.unpack(data, bits, 333, 500) == ids[333:500]).all()


def test_token_files_hold_the_tokenizer_ids(spark, sf0001):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_shards.document_tokens(spark, sf0001).collect()}
    start = 0
    for r in read_table(spark, sf0001, "documents").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text, add_special_tokens=False).ids, 2]
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pipeline(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == read_table(spark, sf0001, "documents").columns, name
    assert corpus_pipeline.run(spark, sf0001).count() == docs.count() > 0
