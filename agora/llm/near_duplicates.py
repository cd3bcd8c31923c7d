"""Classes of nearly equal documents by BagMinHash signatures.

A document is the multiset of its five-word shingles.  BagMinHash draws, for
each shingle, points of a Poisson process over its weight: the weight axis is
cut into intervals that double in length, each interval has its own stream of
points in order of time, and points beyond the shingle's weight are skipped.
Every point falls on one of the signature's components, which keeps its
earliest time.  Two documents agree on a component with probability equal to
their weighted Jaccard similarity, and a stream stops as soon as its next point
is later than all components, so long texts cost about one point a shingle.

Documents that share a band of the signature are candidates; the exact overlap
of their multisets decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.word_arrays import GOLDEN, Texts, chunks, mix, span_hashes
from agora.operators.components import connected_components
from agora.session import cut_lineage, stored
from agora.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 4
SMALL = 8
SIGN_BYTES = 4 << 20


def shingles(t: Texts, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct shingle; a text of fewer words is one shingle."""
    at = t.windows(length)
    short = np.flatnonzero((t.n_words > 0) & (t.n_words < length))
    starts = np.concatenate([at, t.first_word[short]])
    ends = np.concatenate([at + length, t.first_word[short + 1]])
    hashes, row = span_hashes(t.word_hashes(), starts, ends), t.row[starts]
    _, first, counts = np.unique(hashes ^ mix(row.astype(np.uint64)), return_index=True, return_counts=True)
    return row[first], hashes[first], counts


def signatures(rows: int, row: np.ndarray, element: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """BagMinHash signature of each row's weighted elements; infinite where a row has none."""
    result = np.full((rows, size), np.inf)
    flat = result.reshape(-1)
    which, low, length, stream = [np.arange(len(row))], [np.zeros(len(row))], [np.ones(len(row))], [np.zeros(len(row), np.uint64)]
    step = 1
    while (heavy := np.flatnonzero(weight > step)).size:
        which.append(heavy)
        low.append(np.full(len(heavy), float(step)))
        length.append(np.full(len(heavy), float(step)))
        stream.append(np.full(len(heavy), step, np.uint64))
        step *= 2
    which, low, length, stream = map(np.concatenate, (which, low, length, stream))
    row, top = row[which], weight[which]
    state = mix(element[which] ^ (stream * GOLDEN))
    time = np.zeros(len(which))
    while len(row):
        state = mix(state)
        time = time - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / (size * length)
        place = mix(state ^ GOLDEN)
        inside = low + length * (place & np.uint64(0xFFFFFFFF)) * 2.0**-32 < top
        spot = row * size + ((place >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(flat, spot[inside], time[inside])
        rows_open = np.flatnonzero(np.bincount(row, minlength=1))
        latest = np.zeros(rows_open[-1] + 1)
        latest[rows_open] = result[rows_open].max(axis=1)
        on = time < latest[row]
        row, low, length, top, state, time = (x[on] for x in (row, low, length, top, state, time))
    return result


def band_keys(text: Column) -> Column:
    """A key for each band of the signature; null for a text without words."""
    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        parts = []
        for _, t in chunks(texts, SIGN_BYTES):
            found = signatures(t.rows, *shingles(t), BANDS * BAND_ROWS).view(np.uint64).reshape(-1, BAND_ROWS)
            key = np.zeros(len(found), np.uint64)
            for i in range(BAND_ROWS):
                key = mix(key ^ found[:, i])
            key = mix(key + np.tile(np.arange(BANDS, dtype=np.uint64), t.rows)).view(np.int64)
            ends = np.arange(0, len(key) + 1, BANDS, dtype=np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(key), mask=pa.array(t.n_words == 0)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return keys(text)


def overlap(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of the two texts' shingle multisets, computed exactly."""
    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for offset, a in chunks(left):
            counts = []
            for t in (a, Texts(right.slice(offset, a.rows))):
                row, element, count = shingles(t)
                counts.append((row, element ^ mix(row.astype(np.uint64)), count, np.bincount(row, count, minlength=a.rows)))
            (row, x, nx, total_x), (_, y, ny, total_y) = counts
            _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            common = np.bincount(row[i], np.minimum(nx[i], ny[j]), minlength=a.rows)
            parts.append(common / np.maximum(total_x + total_y - common, 1))
        return pa.array(np.concatenate(parts))

    return similarity(left, right)


def elements(text: Column) -> Column:
    """The text's shingles as numbers; repetitions get numbers of their own, so that multisets compare as sets."""
    @F.arrow_udf("array<long>")
    def numbers(texts: pa.Array) -> pa.Array:
        parts = []
        for _, t in chunks(texts):
            row, element, count = shingles(t)
            again = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row, element = np.repeat(row, count), np.repeat(element, count)
            element = np.where(again > 0, mix(element + again.astype(np.uint64) * GOLDEN), element)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=t.rows))]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(element[np.argsort(row, kind="stable")].view(np.int64))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    return numbers(text)


def _alike(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts overlap by ``least`` or more."""
    return cut_lineage(
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .where(overlap(F.col("text_a"), F.col("text_b")) >= least).select("a", "b"))


def _possible_pairs(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """All pairs (a, b) of ``members`` (id, component) from different components that can overlap by ``least``.

    With the elements of all texts in one order, rarest first, the first one
    that two texts share bounds their overlap: only what follows it can be
    shared too.  So each text sends only its first elements, and a pair needs
    a shared one early enough in both.  Edits make elements that no other
    text holds; heavily edited copies of one text therefore hardly ever meet.
    """
    sets = stored(members.join(texts, "id").select("id", "component", elements(F.col("text")).alias("elements")), "candidate-elements")
    each = sets.select("id", "component", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    shared = each.groupBy("element").agg(F.count("*").alias("holders")).where("holders > 1")
    ordered = (each.join(shared, "element").groupBy("id", "component", "size")
               .agg(F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("common")))
    needed = F.ceil(F.col("size") * least - 1e-9).cast("int")
    early = F.slice("common", 1, F.greatest(F.size("common") - needed + 1, F.lit(0)))
    first = cut_lineage(ordered.select("id", "component", "size", F.size("common").alias("left"), F.posexplode(early).alias("at", "e"))
                        .select("id", "component", "size", (F.col("left") - F.col("at")).alias("left"), F.col("e.element").alias("element")))
    # Two members of an element's most frequent component need no comparison, so one side goes without it.
    usual = first.groupBy("element").agg(F.mode("component").alias("usual"))
    other = first.select("element", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "left")])
    return (first.join(usual, "element").where("component != usual").join(other, "element")
            .where((F.col("component") != F.col("other_component"))
                   & (F.least("left", "other_left") >= (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-9))
            .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())


def _linked(distinct: DataFrame, docs: DataFrame, least: float) -> DataFrame | None:
    """id and component of every document that resembles another one.

    Documents that share a band form a bucket.  In a bucket of up to SMALL
    members all pairs are compared.  A larger one holds many copies of one
    text, edited more or less, where comparing all pairs would grow with the
    square of the group: round by round its most central member (the one with
    the most company over all its buckets, so the least edited) is compared
    with the others and taken out.  Members found alike join one component,
    and only pairs of different components are compared.  Once a round finds
    hardly anything new, the members of buckets that still hold several
    components are compared wherever their rarest shingles leave it possible
    that they are alike, so no pair of a bucket stays undecided.
    """
    entries = distinct.select(F.explode("bands").alias("bucket"), F.col("id"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    opened = cut_lineage(entries.join(shared, "bucket").select("bucket", "id", "company", F.col("id").alias("component")))
    if opened.isEmpty():
        return None
    central = opened.groupBy("id").agg(F.sum("company").alias("company"))
    opened = cut_lineage(opened.drop("company").join(central, "id"))
    texts = stored(docs.select(F.col("doc_id").alias("id"), "text").join(central.select("id"), "id", "left_semi"), "candidate-texts")
    links = components = None
    known = mapped = 0
    while True:
        buckets = (opened.groupBy("bucket").agg(F.count("*").alias("n"), F.max(F.struct("company", "id"))["id"].alias("lead"),
                                                F.min("component").alias("c0"), F.max("component").alias("c1"))
                   .where("c0 < c1").select("bucket", "n", "lead"))
        members = cut_lineage(opened.join(buckets, "bucket").select(
            "bucket", "id", "company", "component", ((F.col("id") == F.col("lead")) | (F.col("n") <= SMALL)).alias("pivot")))
        pivot = members.where("pivot").select("bucket", F.col("id").alias("other"), F.col("component").alias("other_component"))
        pairs = (members.join(pivot, "bucket").where("component != other_component")
                 .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
        found = _alike(pairs, texts, least)
        links = found if links is None else links.unionByName(found)
        known += found.count()
        opened = members.where("not pivot").drop("pivot")
        if known <= 1.01 * mapped:
            break
        components, mapped = connected_components(links), known
        opened = (opened.drop("component").join(components, "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
    several = opened.groupBy("bucket").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 < c1")
    undecided = cut_lineage(opened.join(several, "bucket", "left_semi").select("id", "component").distinct())
    if not undecided.isEmpty():
        found = _alike(_possible_pairs(undecided, texts, least), texts, least)
        links = links.unionByName(found)
        known += found.count()
    return components if mapped == known else connected_components(links)


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest doc_id of its class, for every row of ``docs``.

    Two documents belong together if their multisets of five-word shingles
    have a weighted Jaccard similarity of ``least`` or more, directly or over
    others.  Equal texts are one entry from the start.  A text without words
    (or null) is like no other and has its own class; a row without a doc_id
    has a null class.  Rows that share a doc_id count as one document.
    """
    signed = cut_lineage(docs.where(F.col("doc_id").isNotNull())
                         .select("doc_id", F.unhex(F.md5("text")).alias("digest"), band_keys(docs["text"]).alias("bands")))
    distinct = cut_lineage(signed.where("bands is not null").groupBy("digest")
                           .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")))
    components = _linked(distinct, docs, least)
    classes = distinct.select("digest", F.col("id").alias("class_id"))
    if components is not None:
        classes = (distinct.select("digest", "id").join(components, "id", "left")
                   .select("digest", F.coalesce("component", "id").alias("class_id")))
    known = (signed.select("doc_id", F.when(F.col("bands").isNotNull(), F.col("digest")).alias("digest"))
             .join(classes, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    nameless = docs.where(F.col("doc_id").isNull()).select("doc_id", F.col("doc_id").alias("class_id"))
    return known.unionByName(nameless)


def one_of_each_class(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest doc_id of its class."""
    extra = near_duplicate_classes(docs, least).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
