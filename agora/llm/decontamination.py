"""Find benchmark items inside training documents, small edits included.

Each item is cut into overlapping pieces.  A piece with at most ``k`` edits
still shares a known number of its character q-grams with the text around it
(the q-gram lemma), all of them on nearly the same diagonal, that is at nearly
the same distance between their places in text and piece.  So shared q-grams
are counted in overlapping diagonal bands; regions that reach the count are
verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.word_arrays import SPACE, Texts, chunks
from agora.session import stored
from agora.tables import read_table

Q = 12
PIECE = 80
STRIDE = 20
ERROR_RATE = 0.0625
BAND = 16
FILTER_BITS = 21
BLOCK_BYTES = 1 << 20
#: Stands for what lies outside a row; no UTF-8 text holds this byte.
OUTSIDE = 0xFF

FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[SPACE] = ord(" ")


def qgrams(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the Q bytes from each position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    wide = data.astype(np.uint64)
    two = wide[:-1] | wide[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return (four[:-8] | four[4:-4] << np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) ^ (
        four[8:] * np.uint64(0xC2B2AE3D27D4EB4F))


class Pieces:
    """Index of the q-grams of all pieces of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, self.data, self.edits, self.least = [], [], [], []
        codes, piece, place = [], [], []
        self.short: dict[bytes, list[int]] = {}
        for item, text in items:
            data = FOLD[np.frombuffer((text or "").encode(), np.uint8)]
            inked = np.flatnonzero(data != ord(" "))
            if not len(inked):
                continue
            data = data[inked[0]:inked[-1] + 1]
            if len(data) < Q:
                self.short.setdefault(data.tobytes(), []).append(item)
                continue
            last = max(len(data) - PIECE, 0)
            for start in sorted({*range(0, last, STRIDE), last}):
                own = data[start:start + PIECE]
                edits = max(min(int(ERROR_RATE * len(own)), (len(own) + 1) // Q - 2), 0)
                least = len(own) + 1 - Q * (edits + 1)
                if least < 1:
                    continue
                found = qgrams(own)
                codes.append(found)
                piece.append(np.full(len(found), len(self.item), np.int32))
                place.append(np.arange(len(found), dtype=np.uint8))
                self.item.append(item)
                self.data.append(own)
                self.edits.append(edits)
                self.least.append(least)
        codes = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.first, self.count = self.first.astype(np.int32), self.count.astype(np.int32)
        self.piece = np.concatenate([*piece, np.zeros(0, np.int32)])[order]
        self.place = np.concatenate([*place, np.zeros(0, np.uint8)])[order]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        self.known[self.codes >> np.uint64(64 - FILTER_BITS)] = True
        self.edits, self.least = np.array(self.edits, np.int64), np.array(self.least, np.int64)

    def regions(self, t: Texts, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, piece and first diagonal of each band that shares enough q-grams with a piece."""
        codes = qgrams(data)
        at = np.flatnonzero(self.known[codes >> np.uint64(64 - FILTER_BITS)])
        if not len(at) or not len(self.codes):
            return (np.zeros(0, np.int64),) * 3
        slot = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[slot] == codes[at]
        at, slot = at[same], slot[same]
        times = self.count[slot].astype(np.int64)
        each = np.repeat(self.first[slot] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        at, piece, place = np.repeat(at, times), self.piece[each].astype(np.int64), self.place[each]
        diagonal = at - place + PIECE
        # Bands of 2 * BAND diagonals, each half over the next, so that some band holds a whole match.
        width = (len(data) + PIECE) // BAND + 3
        # A q-gram counts for its own row only, since short rows lie side by side in one band.
        own = (t.row_of(at) * len(self.item) + piece) * width + diagonal // BAND
        keys, hits = np.unique(np.concatenate([own, own + 1]), return_counts=True)
        pair, band = keys // width, keys % width
        row, piece = pair // len(self.item), pair % len(self.item)
        enough = hits >= self.least[piece]
        return row[enough], piece[enough], (band[enough] - 1) * BAND - PIECE

    def whole(self, t: Texts, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Row and item of each row that is, but for white space around it, an item too short for q-grams."""
        if self.short:
            filled = np.flatnonzero(t.n_words)
            start, end = t.starts[t.first_word[filled]], t.ends[t.first_word[filled + 1] - 1]
            for i in np.flatnonzero(end - start < Q):
                for item in self.short.get(data[start[i]:end[i]].tobytes(), ()):
                    yield int(filled[i]), item


def banded_distance(pieces: list[np.ndarray], regions: list[np.ndarray], band: int) -> np.ndarray:
    """Least edits that turn each piece into some part of its region, on ``band`` diagonals.

    Row i of the table lets piece[:i] end at region[i + d - 1] for diagonals d
    in the band; all pairs advance one row at a time together.
    """
    longest = max(map(len, pieces))
    text = np.full((len(pieces), longest + band + 1), OUTSIDE, np.uint8)
    for i, r in enumerate(regions):
        text[i, :len(r)] = r[:text.shape[1]]
    lengths = np.array([*map(len, pieces)])
    table = np.zeros((len(pieces), band), np.int32)
    result = np.zeros(len(pieces), np.int32)
    steps = np.arange(band, dtype=np.int32)
    for i in range(longest):
        letter = np.array([p[i] if i < len(p) else 0 for p in pieces], np.uint8)
        change = table + (text[:, i:i + band] != letter[:, None])
        change[:, :-1] = np.minimum(change[:, :-1], table[:, 1:] + 1)
        table = np.minimum.accumulate(change - steps, axis=1) + steps
        ended = lengths == i + 1
        result[ended] = table[ended].min(axis=1)
    return result


def _region(data: np.ndarray, begin: int, end: int, first: int, last: int) -> np.ndarray:
    """data[begin:end] of a row that spans first:last.

    Places before the row are filled, so that a piece that lost its first
    letters there still lies on its diagonal; text of other rows never helps.
    """
    return np.concatenate([np.full(max(first - begin, 0), OUTSIDE, np.uint8), data[max(begin, first):min(end, last)]])


def _matches(pieces: Pieces):
    schema = pa.schema([("doc_id", pa.int64()), ("item", pa.int64()), ("edits", pa.int64()), ("pieces", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for offset, t in chunks(batch.column("text")):
                data = FOLD[t.data]
                row, piece, low = pieces.regions(t, data)
                best: dict[tuple[int, int], dict[int, int]] = {}
                for i in range(0, len(row), 2000):
                    part = slice(i, i + 2000)
                    own = [pieces.data[p] for p in piece[part]]
                    near = [_region(data, b, b + len(p) + 3 * BAND, *t.offsets[r:r + 2]) for b, p, r in zip(low[part], own, row[part])]
                    for r, p, e in zip(row[part], piece[part], banded_distance(own, near, 2 * BAND + 6)):
                        if e <= pieces.edits[p]:
                            found = best.setdefault((int(r), pieces.item[p]), {})
                            found[int(p)] = min(int(e), found.get(int(p), PIECE))
                rows = [(ids[offset + r].as_py(), item, sum(p.values()), len(p)) for (r, item), p in best.items()]
                rows += [(ids[offset + r].as_py(), item, 0, 1) for r, item in pieces.whole(t, data)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [()] * 4, schema.types)], schema=schema)
    return find


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about BLOCK_BYTES, so that memory and broadcast stay bounded."""
    held, size = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        held.append((item, text))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, pieces found and edits in them, for each document that holds part of an item.

    A piece is PIECE bytes of an item (or the whole of a shorter one), and up
    to ERROR_RATE of it may be edited; letters' ASCII case and kinds of white
    space don't count.  A piece begins every STRIDE bytes, so a verbatim passage
    of PIECE + STRIDE bytes holds one wherever it begins.  An item under Q bytes
    matches only a document that is equal to it; items without a word and null
    texts match nothing.  The index of one block of items (about 40 bytes for
    each of its BLOCK_BYTES) goes to every task and is dropped when the block's
    matches are stored; a larger benchmark takes one pass over the documents
    for each block.
    """
    found = None
    sc = docs.sparkSession.sparkContext
    for items in _blocks(benchmark):
        index = sc.broadcast(Pieces(items))
        part = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _from_broadcast(index), "doc_id long, item long, edits long, pieces long"), "benchmark-matches")
        index.destroy()
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "doc_id long, item long, edits long, pieces long")
    return found.select("doc_id", F.col("item").alias("item_id"), "pieces", "edits")


def _from_broadcast(index):
    return lambda batches: _matches(index.value)(batches)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds no part of a benchmark item."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
