"""A hash tree over a dataset: one root that vouches for every row.

Rows are leaves.  The leaves of one language, in ascending ``doc_id``, form a
tree in which every eight consecutive nodes have one parent; the languages'
roots form the tree above them.  With the hashes beside its path a row can be
checked against the root without reading any other row.

Leaves are not sorted to find their places.  Ids become bits of 64-bit words,
merged by a bitwise or for each language, and only words with a bit are kept.
A directory holds the number of rows before each word, so counting the bits
below an id's own gives its place.  Leaves then fall into arrays of 512 slots
by place, and each array is reduced by three levels at once.

Defined cases: a null field is hashed as ``-``; a null language is a language
of its own and comes first.  Rows that share an id, or have none (these come
first), follow each other by leaf hash.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.arrays import with_computed
from agora.functions.ordering import before_range, in_ranges
from agora.session import stored
from agora.tables import read_table

FANOUT = 8
LEVELS_AT_ONCE = 3
SLOTS = FANOUT ** LEVELS_AT_ONCE
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_hash(fields: list[Column]) -> Column:
    """Hash of a row: each field as its byte length, a colon and its value, or ``-`` for null."""
    def one(c: Column) -> Column:
        value = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*map(one, fields)))


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (lang, doc_id, leaf, ...) with ``place``, from 0 in each language, and ``size``, its number of rows."""
    alike = Window.partitionBy("lang", "doc_id")
    leaves = stored(leaves.select("*", (F.row_number().over(alike.orderBy("leaf")) - 1).alias("_copy"),
                                  F.count(F.lit(1)).over(alike).alias("_copies")), "leaves")
    word, bit = F.shiftright("doc_id", 6), F.col("doc_id").bitwiseAND(F.lit(63)).cast("int")
    further = F.when((F.col("_copy") == 0) & (F.col("_copies") > 1),
                     F.struct("doc_id", (F.col("_copies") - 1).alias("rows")))
    words = in_ranges(leaves.groupBy("lang", word.alias("word"))
                      .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"),
                           F.count(F.lit(1)).alias("rows"), F.collect_list(further).alias("further")), ["lang", "word"])
    inside = Window.partitionBy("_range", "lang").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    a = words.select("*", F.coalesce(F.sum("rows").over(inside), F.lit(0)).alias("_inside")).alias("a")
    b = before_range(words, ["lang"], F.sum("rows")).alias("b")
    directory = (a.join(b, (F.col("a._range") == F.col("b._range")) & F.col("a.lang").eqNullSafe(F.col("b.lang")))
                 .select(F.col("a.lang").alias("_lang"), F.col("word").alias("_word"), "bits", "further",
                         (F.col("_inside") + F.col("_before")).alias("_rows_before")))
    sizes = stored(words.groupBy(F.col("lang").alias("_of")).agg(F.sum("rows").alias("size")), "sizes")
    lower_bits = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    copies_below = F.aggregate("further", F.lit(0).cast("long"), lambda total, f: total + F.when(
        f["doc_id"] < F.col("doc_id"), f["rows"]).otherwise(F.lit(0)))
    place = (F.col("_rows_before") + F.coalesce(F.bit_count(F.col("bits").bitwiseAND(lower_bits)), F.lit(0))
             + copies_below + F.col("_copy"))
    return (leaves.join(directory, F.col("lang").eqNullSafe(F.col("_lang")) & word.eqNullSafe(F.col("_word")))
            .join(sizes, F.col("lang").eqNullSafe(F.col("_of")))
            .select(*[c for c in leaves.columns if not c.startswith("_")], place.alias("place"), "size"))


def _parents(nodes: Column) -> Column:
    """One level up: the hash of every eight consecutive nodes."""
    last = ((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: digest(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), "")))


def _beside(nodes: Column, at: Column) -> Column:
    """The hashes of a node's siblings, joined: those ``before`` it and those ``after`` it."""
    nth = at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, at - nth + 1, nth), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - nth), "").alias("after"))


def _levels(blocks: DataFrame) -> DataFrame:
    """Add ``level0``, the hashes of each block's ``slots``, and the levels above them up to its top."""
    level = with_computed(blocks, "level0", F.col("slots.hash"))
    for i in range(LEVELS_AT_ONCE):
        below = F.col(f"level{i}")
        level = with_computed(level, f"level{i + 1}", F.when(F.col("size") > FANOUT ** i, _parents(below)).otherwise(below))
    return level


def climb(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Reduce each ``tree`` of ``nodes`` (tree, place, size, hash and ``kept``) to its root.

    Returns tree, place, hash and ``kept`` with ``path``, the siblings at each
    level from the node up, and the tree's ``root``.  ``nodes`` should be a
    stored table, since it is read twice: for the tops of the blocks, and again
    for the paths once everything above is known.  A block with all its paths
    is far larger than its rows, so it only ever exists one at a time in a task.
    """
    def in_blocks(columns: list[str]) -> DataFrame:
        return nodes.groupBy("tree", "size", F.floor(F.col("place") / SLOTS).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "hash", *columns))).alias("slots"))

    top = F.element_at(f"level{LEVELS_AT_ONCE}", 1)
    blocks = in_blocks(kept)
    high = (nodes.agg(F.max("size")).first()[0] or 0) > SLOTS
    if high:
        tops = stored(_levels(in_blocks([])).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / SLOTS).alias("size"),
                                                    top.alias("hash")), "tops")
        above = stored(climb(tops, []).select(F.col("tree").alias("_tree"), F.col("place").alias("_block"),
                                              F.col("path").alias("above"), "root"), "above")
        blocks = (blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
                  .drop("_tree", "_block"))

    def siblings(slot: Column) -> Column:
        at = (slot["place"] % SLOTS).cast("int")
        found = [F.when(F.col("size") > FANOUT ** i, _beside(F.col(f"level{i}"), F.floor(at / FANOUT ** i).cast("int")))
                 for i in range(LEVELS_AT_ONCE)]
        return F.filter(F.array(*found), lambda s: s.isNotNull())

    level = _levels(blocks)
    rows = level.select("tree", *(["above", "root"] if high else [top.alias("root")]), F.explode(F.transform(
        "slots", lambda s: F.struct(s.alias("node"), siblings(s).alias("path")))).alias("n"))
    return rows.select("tree", "n.node.*", (F.concat("n.path", "above") if high else F.col("n.path")).alias("path"), "root")


def manifest(leaves: DataFrame) -> DataFrame:
    """Each of ``leaves`` (lang, doc_id, leaf, ...) with ``subroot``, ``root`` and ``path``, its siblings up to the root."""
    kept = [c for c in leaves.columns if c not in ("lang", "leaf")]
    placed = stored(with_places(leaves).withColumnsRenamed({"lang": "tree", "leaf": "hash"}), "placed")
    rows = stored(climb(placed, kept), "language-trees")
    languages = rows.where("place = 0").select(F.lit(0).alias("tree"), "root", F.col("tree").alias("lang"))
    whole = languages.select("tree", F.col("root").alias("hash"), "lang",
                             (F.row_number().over(Window.partitionBy("tree").orderBy("lang")) - 1).cast("long").alias("place"),
                             F.count(F.lit(1)).over(Window.partitionBy("tree")).alias("size"))
    top = stored(climb(stored(whole, "languages"), ["lang"])
                 .select(F.col("lang").alias("_lang"), F.col("path").alias("above"), F.col("root").alias("whole")), "language-paths")
    return (rows.join(top, F.col("tree").eqNullSafe(F.col("_lang")))
            .select(F.col("tree").alias("lang"), *kept, F.col("hash").alias("leaf"), F.col("root").alias("subroot"),
                    F.col("whole").alias("root"), F.concat("path", "above").alias("path")))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["before"], node, beside["after"])))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of ``documents``, put to the test: a third of the rows are checked with their text in lower case."""
    text = F.col("text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate(text, UPPER, LOWER)).otherwise(text)
    leaves = read_table(spark, tables_dir, "documents").select(
        "lang", "doc_id", leaf_hash([F.col(c) for c in FIELDS]).alias("leaf"),
        leaf_hash([altered if c == "text" else F.col(c) for c in FIELDS]).alias("seen"))
    rows = with_computed(manifest(leaves), "folded_root", folded(F.col("seen"), F.col("path")))
    proof = digest(F.array_join(F.transform("path", lambda beside: F.concat(beside["before"], beside["after"])), ""))
    return rows.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))
