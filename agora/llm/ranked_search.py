"""The best documents for each of a set of query texts, by term weights.

Documents become an index of the terms that the queries use.  Each task then
searches its part of the index for all queries and keeps the best few; a
window over those gives the final ranking.

Most documents hold a common term or two and can't rank.  To skip them, every
term has its largest score in the part as a bound.  Bounds of single terms add
up to more than any document has, so the terms of a query are also taken in
pairs: the documents that hold both are listed beforehand with their largest
joint score, which often is far below the sum.  Pairs whose bounds together
stay under the score of the worst kept document bring no candidates; they are
only looked up for documents found through other terms, while these can still
rank.

Defined cases: a text without a term, null included, is no document and no
query.  Identical queries are answered once.  Equal scores rank by ascending
``doc_id``, rows without one first; repeated rows rank one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.word_arrays import LOWER, Texts, chunks
from agora.session import stored
from agora.tables import read_table

QUERY_BYTES = 4 << 20
NO_ID = -(1 << 63)
GAPS = np.zeros(256, bool)
GAPS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def terms(t: Texts) -> pa.Array:
    """All terms of a chunk of texts, in lower case."""
    letters = LOWER[t.data[~GAPS[t.data]]]
    ends = np.concatenate([[0], np.cumsum(t.ends - t.starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_utf8(), len(t.starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])


def _postings(vocabulary: pa.Array):
    """Per document: number of all terms, and the vocabulary terms in it with their counts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, t in chunks(batch.column("text"), gaps=GAPS):
                number = pc.index_in(terms(t), value_set=vocabulary).fill_null(-1).to_numpy().astype(np.int64)
                known = number >= 0
                keys, counts = np.unique(t.row[known] * len(vocabulary) + number[known], return_counts=True)
                row, term = np.divmod(keys, max(len(vocabulary), 1))
                offsets = pa.array(np.searchsorted(row, np.arange(t.rows + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, t.rows).cast(pa.int64()),
                    "n": pa.array(t.n_words, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                    "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))})
    return scan


class Part:
    """Some documents of the index, by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        sizes = batch.column("terms").value_lengths().to_numpy()
        term, count = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        length = 10 + 90 * batch.column("n").to_numpy() * documents // all_terms
        row = np.repeat(np.arange(len(sizes)), sizes)
        score = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
        order = np.argsort(term, kind="stable")
        self.rows, self.scores = row[order], score[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))
        self.best = np.zeros(len(weights), np.int64)
        np.maximum.at(self.best, term, score)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.ends[term], self.ends[term + 1])
        return self.rows[at], self.scores[at]

    def pair_bounds(self, pairs: np.ndarray) -> np.ndarray:
        """The most that a document can score by each pair of terms."""
        joint, held, last = np.zeros(len(pairs), np.int64), np.zeros(len(self.ids), np.int64), None
        for i, (a, b) in enumerate(pairs.tolist()):
            if a != last:
                held[:] = 0
                rows, scores = self.postings(a)
                held[rows], last = scores, a
            rows, scores = self.postings(b)
            both = held[rows] > 0
            if a != b and both.any():
                joint[i] = (held[rows] + scores)[both].max()
        return np.maximum(joint, self.best[pairs].max(axis=1, initial=0))

    def candidates(self, pairs: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that reach ``least``, and perhaps of others."""
        order = np.argsort(bounds, kind="stable")
        reach = np.cumsum(bounds[order])
        skipped = int(np.searchsorted(reach, least, "left"))
        total = np.zeros(len(self.ids), np.int64)
        for i in order[skipped:]:
            for term in set(pairs[i].tolist()):
                rows, scores = self.postings(term)
                total[rows] += scores
        found = np.flatnonzero(total)
        for k in range(skipped - 1, -1, -1):
            found = found[total[found] + reach[k] >= least]
            for term in set(pairs[order[k]].tolist()):
                rows, scores = self.postings(term)
                if len(rows) and len(found):
                    at = np.minimum(np.searchsorted(rows, found), len(rows) - 1)
                    held = rows[at] == found
                    total[found[held]] += scores[at[held]]
        found = found[total[found] >= max(least, 1)]
        return self.ids[found], total[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[enough], scores[enough]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """The k best documents of a task for each query.  ``queries`` hold their pairs of terms as rows."""
    pairs, where = np.unique(np.concatenate(queries), axis=0, return_inverse=True)
    where = np.split(where.ravel(), np.cumsum([len(q) for q in queries])[:-1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            part = Part(batch, weights, documents, all_terms)
            bounds = part.pair_bounds(pairs)
            for q, own in enumerate(where):
                ids, scores = best[q]
                least = int(scores[-1]) if len(scores) == k else 0
                if bounds[own].sum() >= max(least, 1):
                    more, theirs = part.candidates(pairs[own], bounds[own], least)
                    best[q] = _best(np.concatenate([ids, more]), np.concatenate([scores, theirs]), k)
        number = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({
            "query": pa.array(number, pa.int32()), "doc_id": pa.array(ids, mask=ids == NO_ID), "score": pa.array(scores)})
    return search


def _ranked(docs: DataFrame, queries: list, k: int) -> DataFrame | None:
    t = Texts(pa.array([q.text for q in queries], pa.string()), GAPS)
    coded = terms(t).dictionary_encode()
    vocabulary, number = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    index = stored(docs.select("doc_id", "text").mapInArrow(
        _postings(vocabulary), "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0"), "search-index")
    documents, all_terms = index.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not documents or not len(vocabulary):
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def in_pairs(own: np.ndarray) -> np.ndarray:
        own = np.unique(own)
        own = own[np.lexsort((own, weights[own]))]
        return np.sort(np.append(own, own[-1:])[:len(own) + len(own) % 2].reshape(-1, 2), axis=1)

    split = [in_pairs(number[a:b]) for a, b in zip(t.first_word[:-1], t.first_word[1:])]
    found = index.mapInArrow(_search(split, weights, documents, all_terms, k), "query int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query int, item_id long")
    return (found.select("*", place.alias("rank")).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best of ``docs`` for each of ``queries`` (item_id, text).

    Queries are taken in blocks of about QUERY_BYTES, each with an index of its own terms.
    """
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull()).distinct()
    size = queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    results = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        results.append(_ranked(docs, own, k) if own else None)
    found = [r for r in results if r is not None]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
