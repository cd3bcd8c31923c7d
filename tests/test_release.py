"""Changes between two releases, with repeated rows and nulls."""

from __future__ import annotations

import collections
import random

from agora.plans.release import release_changes

KEYS = {"people": "id", "notes": None}


def releases(spark, draw):
    people = lambda ids: spark.createDataFrame([(i, draw.choice([None, "a", "b", "A"])) for i in ids], "id long, name string")
    notes = lambda n: spark.createDataFrame([(draw.choice([None, 1, 2]), draw.choice([None, "x", "x "])) for _ in range(n)], "who long, text string")
    return ({"people": people(range(40)), "notes": notes(60)}, {"people": people(range(10, 60)), "notes": notes(50)})


def test_counts_rows_and_both_laws(spark, tmp_out):
    older, newer = releases(spark, random.Random(2))
    older, newer = ({k: v.cache() for k, v in r.items()} for r in (older, newer))
    got = {r.table_name: r for r in release_changes(older, newer, f"{tmp_out}/there", KEYS).collect()}
    back = {r.table_name: r for r in release_changes(newer, older, f"{tmp_out}/back", KEYS).collect()}
    for name in KEYS:
        r = got[name]
        assert r.removed + r.changed + r.unchanged == older[name].count()
        assert (back[name].added, back[name].removed, back[name].changed) == (r.removed, r.added, r.changed)
    a, b = ({r.id: r.name for r in side["people"].collect()} for side in (older, newer))
    assert got["people"].added == 20 and got["people"].removed == 10
    assert got["people"].changed == sum(a[i] != b[i] for i in range(10, 40)) > 0
    a, b = (collections.Counter(map(tuple, side["notes"].collect())) for side in (older, newer))
    written = spark.read.parquet(f"{tmp_out}/there/notes").collect()
    assert {tuple(r.after): r.rows for r in written if r.change == "added"} == b - a
    assert {tuple(r.before): r.rows for r in written if r.change == "removed"} == a - b
    changed = [r for r in spark.read.parquet(f"{tmp_out}/there/people").collect() if r.change == "changed"]
    assert len(changed) == got["people"].changed and all(r.before.id == r.after.id and r.before != r.after for r in changed)
