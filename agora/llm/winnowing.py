"""Document fingerprints that survive edits elsewhere in the text.

Every run of GRAM consecutive words is hashed, and of every WINDOW consecutive
hashes the smallest is kept, the rightmost of equal ones, with the number of
its first word.  Two texts that share SHARED_WORDS words in a row therefore
share a hash, wherever the passage lies, and no other passage has to match.

Everything is a built-in expression.  Hashes of longer runs and minima of
longer windows are made from two shorter ones that overlap, so a text takes
time in proportion to its length.

Defined cases: a null text counts as empty, and an empty one has an empty
fingerprint; two empty fingerprints are alike.  A text of fewer than GRAM words
is hashed as one run.  Rows that share an id follow each other by text, and
rows without one come first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.functions.ordering import numbered
from agora.session import stored
from agora.tables import read_table

GRAM = 4
WINDOW = 13
SHARED_WORDS = GRAM + WINDOW - 1
WORD = r"[^\x20\x09-\x0D]+"
IDS_TOGETHER = 1024
LOW = (1 << 32) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: use(v)), 1)


def _over_runs(items: Column, length: int, merge: Callable[[Column, Column], Column]) -> Column:
    """``merge`` over every ``length`` consecutive items, or over all if there are fewer."""
    spans, span = items, 1
    while span < length:
        step = min(span, length - span)
        spans = _with(spans, lambda s: F.zip_with(s, F.slice(s, step + 1, F.size(s)), lambda a, b: merge(a, b)))
        span += step
    return _with(spans, lambda s: F.slice(s, 1, F.greatest(F.size(s) - (length - 1), F.least(F.size(s), F.lit(1)))))


def fingerprint(text: Column) -> Column:
    """Array of (hash, position) in the order of the text."""
    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    runs = _over_runs(words, GRAM, lambda a, b: F.when(b.isNull(), a).otherwise(F.xxhash64(a, b)))

    def chosen(runs: Column) -> Column:
        # The upper half of a hash is compared first; the lower half holds the
        # place, counted down, so that the rightmost of equal hashes is smallest.
        ranked = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(~LOW)).bitwiseOR(F.lit(LOW >> 1) - i))
        smallest = F.array_distinct(_over_runs(ranked, WINDOW, lambda a, b: F.least(a, b)))
        places = F.transform(smallest, lambda r: (F.lit(LOW >> 1) - r.bitwiseAND(F.lit(LOW))).cast("int"))
        return F.transform(places, lambda i: F.struct(F.get(runs, i).alias("hash"), i.alias("position")))

    return F.coalesce(_with(runs, chosen), F.array().cast("array<struct<hash:bigint,position:int>>"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have."""
    x, y = a["hash"], b["hash"]
    return F.coalesce(F.try_divide(F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))), F.lit(1.0))


def as_text(prints: Column) -> Column:
    """``hash@position`` for each kept hash, with a space between."""
    return F.array_join(F.transform(prints, lambda p: F.concat(F.lower(F.hex(p["hash"])), F.lit("@"), p["position"])), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text and prints of each document, with ``next_text`` and ``next_prints`` of the next by id.

    The first document follows the last.  Documents are grouped by ranges of
    IDS_TOGETHER ids; the first of each group also visits the group before it.
    The table of visits is stored, so that its size decides how it is joined and
    a small one does not move the texts once more.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    group = F.floor(F.col("doc_id") / IDS_TOGETHER)
    groups = numbered(docs.groupBy(group.alias("group")).agg(F.min("doc_id").alias("first")), [], ["group"])
    last = groups.agg(F.max("position")).first()[0]
    before = groups.select("first", F.when(F.col("position") == 1, last).otherwise(F.col("position") - 1).alias("position"))
    visits = stored(before.join(groups.select("group", "position"), "position").select("first", "group"), "visits")
    own = docs.select(group.alias("group"), F.lit(False).alias("visits"), "doc_id", "text")
    visitors = docs.join(visits, F.col("doc_id").eqNullSafe(F.col("first"))).select("group", F.lit(True), "doc_id", "text")
    rows = own.union(visitors).repartition("group").withColumn("prints", fingerprint(F.col("text")))
    order = Window.partitionBy("group").orderBy("visits", "doc_id", "text")
    return (rows.select("*", F.lead("text").over(order).alias("next_text"), F.lead("prints").over(order).alias("next_prints"))
            .where(~F.col("visits")).drop("group", "visits"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of ``documents``, put to the test: how alike each stays to itself when its
    second half gives way to the start of the next document, and how alike it is to that document."""
    rows = with_next(read_table(spark, tables_dir, "documents"))
    size = F.length("text")
    lost = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - lost), F.substring("next_text", F.lit(1), lost))
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), "prints", "next_prints", F.explode(F.array(edited)).alias("edited"))
    rows = rows.select("*", F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_prints"))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("prints")).alias("fingerprint"), as_text(F.col("edited_prints")).alias("edited_fingerprint"),
                       likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
                       likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))
