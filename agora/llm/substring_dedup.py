"""Removal of word passages that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document.  Every word inside a
window whose word sequence also starts earlier (in a smaller doc_id, or further
up in the same document) is removed.

Shuffling a hash for every window of the corpus would move more bytes than the
texts hold, so a count-min sketch comes first: each task counts its windows
into hashed cells, the partition sketches are merged, and a second pass over
the texts sends on only windows whose cells were all hit at least twice.  The
sketch can only overestimate, so no repeated window is lost; the second pass
groups what remains exactly, by an 80-bit hash of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.word_arrays import Texts, chunks, covered, mix, span_hashes
from agora.tables import read_table

WINDOW = 20
SECOND_BASE = 0xA0761D6478BD642F
DEPTH = 2
BLOCK_BITS = 22
FLUSH = 8_000_000
START_BITS = 48


def _window_hashes(t: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window and two independent hashes of its words."""
    at = t.windows(window)
    words = t.word_hashes()
    return at, span_hashes(words, at, at + window), span_hashes(words, at, at + window, SECOND_BASE)


def _cells(first: np.ndarray, second: np.ndarray, row: int, width_bits: int) -> np.ndarray:
    return (mix(first + np.uint64(row) * second) >> np.uint64(64 - width_bits)).astype(np.int64)


def encode_gaps(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as one byte for each gap; 255 stands for a step without a cell."""
    gaps = np.diff(cells, prepend=0)
    steps = gaps // 255
    out = np.full(int(steps.sum()) + len(cells), 255, np.uint8)
    out[np.cumsum(steps + 1) - 1] = gaps % 255
    return out.tobytes()


def decode_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    return np.cumsum(gaps, dtype=np.int64)[gaps != 255]


def _partition_sketch(window: int, width_bits: int):
    """Rows (block, cells) with the cells that one task's windows hit, at most twice each."""
    schema = pa.schema([("block", pa.int32()), ("cells", pa.binary())])
    blocks = 1 << (width_bits - BLOCK_BITS)

    def flush(pending: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for row, parts in enumerate(pending):
            cells = np.sort(np.concatenate(parts))
            thrice = np.zeros(len(cells), bool)
            thrice[2:] = cells[2:] == cells[:-2]
            cells = cells[~thrice]
            edges = np.searchsorted(cells, np.arange(blocks + 1) << BLOCK_BITS)
            for b in np.flatnonzero(np.diff(edges)):
                own = cells[edges[b]:edges[b + 1]] - (int(b) << BLOCK_BITS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row * blocks + int(b)], pa.int32()), pa.array([encode_gaps(own)], pa.binary())],
                    schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[list[np.ndarray]] = [[] for _ in range(DEPTH)]
        held = 0
        for batch in batches:
            for _, t in chunks(batch.column("text")):
                _, first, second = _window_hashes(t, window)
                for row in range(DEPTH):
                    pending[row].append(_cells(first, second, row, width_bits).astype(np.int32))
                held += len(first)
                if held >= FLUSH:
                    yield from flush(pending)
                    pending, held = [[] for _ in range(DEPTH)], 0
        if held:
            yield from flush(pending)

    return count


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bitmap for each block: the cells that all partition sketches together hit twice or more."""
    hit: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("cells")):
            once, twice = hit.setdefault(block, (np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)))
            cells = decode_gaps(data.as_buffer())
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
    for block, (_, twice) in hit.items():
        yield pa.RecordBatch.from_pydict({
            "block": pa.array([block], pa.int32()), "twice": pa.array([np.packbits(twice, bitorder="little").tobytes()])})


def repeated_cells(texts: DataFrame, window: int, width_bits: int) -> np.ndarray:
    """Merged sketch as ``DEPTH`` bitmaps; its size depends on ``width_bits`` alone."""
    blocks = DEPTH << (width_bits - BLOCK_BITS)
    parts = (texts.select("text").mapInArrow(_partition_sketch(window, width_bits), "block int, cells binary")
             .repartition(blocks, "block").mapInArrow(_merge_blocks, "block int, twice binary"))
    sketch = np.zeros((blocks, 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, twice in parts.collect():
        sketch[block] = np.frombuffer(twice, np.uint8)
    return sketch.reshape(DEPTH, -1)


def _suspects(window: int, width_bits: int, sketch: Broadcast):
    """Rows (h, at, doc_id) for windows that the sketch estimates as repeated."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            for offset, t in chunks(batch.column("text")):
                at, first, second = _window_hashes(t, window)
                for row in range(DEPTH):
                    cell = _cells(first, second, row, width_bits)
                    keep = (sketch.value[row][cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
                    at, first, second = at[keep], first[keep], second[keep]
                start = at - t.first_word[t.row[at]]
                tail = (second & np.uint64(0xFFFF << START_BITS)).view(np.int64) | start
                yield pa.RecordBatch.from_pydict(
                    {"h": first.view(np.int64), "at": tail, "doc_id": ids[offset + t.row[at]]})
    return find


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (hash, doc_id, start): doc_id and start of all but each hash's first window."""
    group = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h, tag, doc, start = (batch.column(k).to_numpy() for k in ("h", "tag", "doc_id", "start"))
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (tag[1:] != tag[:-1])
        new[0] = group != (h[0], tag[0])
        lead = np.maximum.accumulate(np.where(new, np.arange(len(h)), -1))
        known = lead >= 0
        lead_doc = np.where(known, doc[lead], first[0] if first else 0)
        lead_start = np.where(known, start[lead], first[1] if first else 0)
        group, first = (h[-1], tag[-1]), (lead_doc[-1], lead_start[-1])
        later = np.flatnonzero((doc != lead_doc) | (start != lead_start))
        later = later[np.lexsort((start[later], doc[later]))]
        yield pa.RecordBatch.from_pydict({"doc_id": doc[later], "start": pa.array(start[later].astype(np.int32))})


def later_windows(docs: DataFrame, window: int = WINDOW, width_bits: int = 28) -> DataFrame:
    """Per doc_id the starts (word numbers) of windows that occur earlier too."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(texts, window, width_bits))
    suspects = texts.mapInArrow(_suspects(window, width_bits, sketch), "h long, at long, doc_id long")
    mask = F.lit((1 << START_BITS) - 1)
    ordered = (suspects.repartition("h")
               .select("h", F.shiftright("at", START_BITS).alias("tag"), "doc_id", F.col("at").bitwiseAND(mask).alias("start"))
               .sortWithinPartitions("h", "tag", "doc_id", "start"))
    return (ordered.mapInArrow(_later_windows, "doc_id long, start int")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))


def _removed(t: Texts, starts: pa.ListArray, window: int) -> np.ndarray:
    """Which words of the chunk lie in a window that starts at one of the row's numbers."""
    row = np.repeat(np.arange(t.rows), starts.value_lengths().fill_null(0).to_numpy())
    own = starts.flatten().to_numpy().astype(np.int64)
    fits = own + window <= t.n_words[row]
    return covered(own[fits] + t.first_word[row[fits]], window, len(t.row))


def without_repeats(text: Column, starts: Column, window: int = WINDOW) -> Column:
    """Struct of the kept words joined by one space, the number of words and of removed words."""
    @F.arrow_udf("kept: string, n_words: long, n_removed: long")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for offset, t in chunks(texts):
            gone = _removed(t, starts.slice(offset, t.rows), window)
            # Each kept word with one byte behind it: a space, which the last word of a row gives up.
            size = (t.ends - t.starts + 1)[~gone]
            ends = np.cumsum(size)
            take = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
            if len(ends):
                begin = t.starts[~gone]
                take[0] = begin[0]
                take[ends[:-1]] = begin[1:] - (begin[:-1] + size[:-1] - 1)
            data = np.append(t.data, np.uint8(0x20))[np.cumsum(take)]
            data[ends - 1] = 0x20
            data = data.tobytes()
            rows = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(np.bincount(t.row[~gone], minlength=t.rows))])]
            kept += [data[a:max(a, b - 1)].decode() for a, b in zip(rows[:-1], rows[1:])]
            n_words.append(t.n_words)
            n_removed.append(np.bincount(t.row[gone], minlength=t.rows))
        empty = [np.zeros(0, np.int64)]
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(np.concatenate(empty + n_words), pa.int64()),
             pa.array(np.concatenate(empty + n_removed), pa.int64())], names=["kept", "n_words", "n_removed"])

    return cut(text, starts)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, width_bits: int = 28) -> DataFrame:
    """doc_id, kept (text of the words that stay), n_words and n_removed for every row of ``docs``.

    A null text counts as empty.  Rows without a doc_id have no place in the
    order: they stay whole and count as no one's earlier passage.  Rows that
    share a doc_id count as one document and never remove each other.  The
    merged sketch, ``DEPTH * 2**width_bits`` bits, is the only data broadcast
    (64 MB by default, whatever the corpus holds).
    """
    found = later_windows(docs, window, width_bits)
    return (docs.select("doc_id", "text").join(found, "doc_id", "left")
            .select("doc_id", without_repeats(F.col("text"), F.col("starts"), window).alias("r")).select("doc_id", "r.*"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages seen earlier are removed."""
    out = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
