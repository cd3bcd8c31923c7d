"""Numbering rows across tasks."""

from __future__ import annotations

import random

from agora.functions.ordering import numbered


def test_numbers_equal_a_plain_sort(spark):
    draw = random.Random(3)
    rows = [(draw.choice([None, "a", "a", "a", "b"]), draw.randrange(1000), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int, i int").repartition(5)
    got = {r.i: r.position for r in numbered(df, ["g"], ["v", "i"]).collect()}
    want = {}
    for g in (None, "a", "b"):
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1:]), 1):
            want[r[2]] = n
    assert got == want


def test_numbers_of_a_whole_table_and_of_none(spark):
    df = spark.range(500).selectExpr("id * 7 % 500 AS v")
    assert all(r.v + 1 == r.position for r in numbered(df, [], ["v"]).collect())
    assert numbered(df.where("v < 0"), [], ["v"]).count() == 0
