"""The shared dump: new ids, masked mentions, nothing lost."""

from __future__ import annotations

import collections

import pytest
import regex

from agora import jobs
from agora.plans import ingest, share
from agora.sources import dump
from agora.tables import FORUM_TABLES, read_table

RUN = regex.compile(r"[^\p{White_Space}<>]+")


def masked(text):
    return None if text is None else RUN.sub(lambda m: "@user" if "@" in m[0] else m[0], text)


def test_mentions(spark):
    # Made-up texts.
    texts = ["@ann hi", "mail a@b.c, now", "<a>@x</a>", "no one", "", None, "@", "a @b c", "\U0001F600@x y\U0001F600", "@a@b @c", "x" * 200_000, "a\x1f@b"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", share.without_mentions(df.t).alias("m")).collect()}
    assert got == {i: masked(t) for i, t in enumerate(texts)}


def test_only_texts_with_an_at_sign_are_searched_for_mentions(spark, capsys):
    spark.createDataFrame([("made up",)], "t string").select(share.without_mentions(share.F.col("t"))).explain()
    assert "CASE WHEN Contains(t" in capsys.readouterr().out


def test_shuffled_numbers_never_meet(spark):
    made = [r.m for r in spark.range(20_000).select(share._shuffled(share.F.col("id"), "k").alias("m")).collect()]
    assert len(set(made)) == len(made) and 0 <= min(made) and max(made) < 1 << 31 and max(made) > 1 << 30


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_release(spark, tmp_out, folder, request):
    source = request.getfixturevalue(folder)
    got = jobs.forum_anonymous_release(spark, source, "first", f"{tmp_out}/a").collect()
    report = ingest.ingest_dump(spark, f"{tmp_out}/a", f"{tmp_out}/typed").collect()
    assert all(r.quarantined_rows == 0 for r in report)
    new = {t: read_table(spark, f"{tmp_out}/typed", t) for t in FORUM_TABLES}
    old = {t: read_table(spark, source, t) for t in FORUM_TABLES}
    assert all(new[t].count() == old[t].count() for t in FORUM_TABLES)
    ids = {r.user_id: r.released_id for r in share.released_ids(old, "first").collect()}
    named = {r[0] for t, c in share.USER_COLUMNS.items() for r in old[t].select(c).distinct().collect() if r[0] and r[0] >= 1}
    assert set(ids) == named and len(set(ids.values())) == len(ids) and all(1 <= i < 1 << 31 for i in ids.values())
    other = {r.user_id: r.released_id for r in share.released_ids(old, "second").collect()}
    assert sum(other[i] == ids[i] for i in ids) < 3
    want = collections.Counter(("post", r.id, ids.get(r.owner_user_id, r.owner_user_id), masked(r.body)) for r in old["posts"].collect())
    want.update(("comment", r.post_id, ids.get(r.user_id, r.user_id), masked(r.text)) for r in old["comments"].collect())
    assert collections.Counter(map(tuple, got)) == want
    assert all(r.display_name == f"user{r.id}" and r.about_me is None for r in new["users"].collect())
    weights = lambda folder: sorted(r.number_of_comments for r in jobs.comment_graph_edges(spark, folder).collect())
    assert weights(f"{tmp_out}/typed") == weights(source)


def test_lines_are_the_inverse_of_typed_rows(spark, sf0001):
    lines = read_table(spark, sf0001, "dump_lines")
    for table, spec in dump.DUMP_FILES.items():
        rows = dump.typed(lines.where(lines.file_name == spec.file_name), table)
        assert rows.exceptAll(dump.typed(dump.as_lines(rows, table), table)).count() == 0


def test_new_ids_are_worked_out_once(spark, sf0001, tmp_out, monkeypatch, capsys):
    """The tables are renamed by a stored list of ids, not by one made anew for each table."""
    write = dump.write_dump

    def explained(tables, folder):
        for rows in tables.values():
            rows.explain()
        write(tables, folder)

    monkeypatch.setattr(dump, "write_dump", explained)
    jobs.forum_anonymous_release(spark, sf0001, "first", tmp_out)
    plans = capsys.readouterr().out
    assert plans.count("released-ids") >= len(FORUM_TABLES) and "sha2" not in plans
