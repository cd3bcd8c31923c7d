"""The manifest against a hash tree built in plain Python."""

from __future__ import annotations

import collections
import hashlib
import zlib

from pyspark.sql import functions as F

from agora.llm import merkle_manifest
from agora.session import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """Root, and for each leaf the (before, after) siblings of every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            first = a // 8 * 8
            paths[i].append(("".join(nodes[first:a]), "".join(nodes[a + 1:first + 8])))
            at[i] = a // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, leaf(r), r))
    languages = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    lower = {x: tree([g[2] for g in sorted(groups[x], key=lambda g: g[:3])]) for x in languages}
    root, upper = tree([lower[x][0] for x in languages])
    found = []
    for x, above in zip(languages, upper):
        for (_, _, own, r), path in zip(sorted(groups[x], key=lambda g: g[:3]), lower[x][1]):
            node = own
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None:
                node = leaf((r[0], "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1]), *r[2:]))
            for before, after in path + above:
                node = digest(before + node + after)
            proof = digest("".join(before + after for before, after in path + above))
            found.append((r[0], own, lower[x][0], root, proof, node, node == root))
    return found


def run(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return [tuple(r) for r in merkle_manifest.document_manifest(spark, folder).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: tuple(map(str, r)))


def test_equals_a_plain_tree_over_several_levels(spark, tmp_out):
    rows = [(i * 3 if i % 2 else i - 10**15, f"Text Ä {i}", "en" if i % 5 else ("de", "fr", None, "")[i % 4], None, i) for i in range(1500)]
    assert in_order(run(spark, rows, tmp_out)) == in_order(expected(rows))


def test_odd_rows(spark, tmp_out):
    rows = [(1, "Same", "en", "a", 4)] * 3 + [(1, "other", "en", "a", 5), (None, None, "en", None, None), (None, "X", "en", "a", 1),
            (63, "", "en", "a", 0), (64, "B" * 100_000, "en", "a", 1), (-1, "c", None, "a", 1), (2**63 - 1, "D", "en", "", 1), (-2**63, "E", "en", "", 1)]
    assert in_order(run(spark, rows, tmp_out)) == in_order(expected(rows))


def test_one_row_and_none(spark, tmp_out):
    got = run(spark, [(5, "only", "en", "a", 4)], f"{tmp_out}/one")
    assert got[0][1] == got[0][2] == got[0][3] and got[0][4] == digest("")
    assert run(spark, [], f"{tmp_out}/none") == []


def test_stored_rows_stay_small(spark, tmp_out, monkeypatch):
    """Readers take thousands of rows at once, so no stored row may hold the paths of a whole block."""
    longest = []

    def measured(df, name):
        table = stored(df, name)
        longest.append(table.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] or 0)
        return table

    monkeypatch.setattr(merkle_manifest, "stored", measured)
    assert len(run(spark, [(i, f"Text {i}", "en", "a", i) for i in range(600)], tmp_out)) == 600
    assert max(longest) < 10_000
