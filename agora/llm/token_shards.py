"""Token ids of documents in bit-packed shard files with random access.

Ids take the fewest bits that hold the vocabulary.  A shard file is a row of
blocks, each followed by one newline byte; a block is

    magic "IDB1", id width in bits (1 byte), documents (4 bytes), ids (8 bytes),
    doc_id of each document (8 bytes each), end of each document in ids (8 bytes each),
    the packed ids, lowest bit first, padded to a whole byte

with little-endian integers.  Any document can be read by seeking to its bits.
Files are written and read through Spark's own file sources, so they can lie in
any store the cluster reaches, and a lost task writes its file anew.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.word_arrays import LOWER, SPACE, Texts, chunks
from agora.session import cut_lineage, scratch_path
from agora.tables import read_table

MAGIC = b"IDB1"
HEAD = "<4sBIQ"
NO_ID = -(1 << 63)
BLOCK_IDS = 1 << 19
BLOCKS_PER_FILE = 64
BATCH_BYTES = 8 << 20
ENCODE_AT_ONCE = 20_000
WORDS_IN_A_TEXT = 200
WHOLE_BYTES = {8: "<u1", 16: "<u2", 32: "<u4"}
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
SIGN = (np.arange(256) > 0x20) & (np.arange(256) < 0x7F) & ~LETTER


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each."""
    if bits in WHOLE_BYTES:
        return ids.astype(WHOLE_BYTES[bits]).tobytes()
    flat = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(flat, bitorder="little").tobytes()


def unpack(data: bytes | np.ndarray, bits: int, first: int, last: int) -> np.ndarray:
    """Ids number ``first`` to ``last`` (exclusive) of packed ``data``, touching their bytes only."""
    if bits in WHOLE_BYTES:
        return np.frombuffer(data, WHOLE_BYTES[bits], last - first, first * bits // 8).astype("<u4")
    start, end = first * bits // 8, (last * bits + 7) // 8
    flat = np.unpackbits(np.frombuffer(data, np.uint8)[start:end], bitorder="little")[first * bits - 8 * start:]
    wide = np.zeros((last - first, 32), np.uint8)
    wide[:, :bits] = flat[:(last - first) * bits].reshape(-1, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class Encoder:
    """Encodes many texts at once.

    With ``words_apart`` every distinct piece of a word in a chunk is encoded
    once.  That gives the ids of the whole texts for tokenizers that drop white
    space, ignore case, never merge across white space and begin a new token
    wherever a digit or sign follows a letter.
    """

    def __init__(self, path: str, words_apart: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words_apart = words_apart
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) if words_apart else None
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str], at_once: int) -> tuple[np.ndarray, np.ndarray]:
        parts, sizes = [np.zeros(0, np.uint32)], []
        for i in range(0, len(texts), at_once):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + at_once], add_special_tokens=False)]
            sizes += map(len, found)
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found))))
        return np.concatenate(parts), np.array(sizes, np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece.  Pieces of letters only are one word to the tokenizer, so many of them
        share a text, and the ids that end a word tell them apart."""
        plain = pc.utf8_is_alpha(pieces).to_numpy(zero_copy_only=False)
        if not self.ends_word.any():
            plain[:] = False
        words, others = pieces.filter(pa.array(plain)).to_pylist(), pieces.filter(pa.array(~plain)).to_pylist()
        ids, _ = self._encode([" ".join(words[i:i + WORDS_IN_A_TEXT]) for i in range(0, len(words), WORDS_IN_A_TEXT)], 100)
        last = np.flatnonzero(self.ends_word[ids]) if len(ids) else np.zeros(0, np.int64)
        if len(last) != len(words):
            return self._encode(pieces.to_pylist(), ENCODE_AT_ONCE)
        more, more_sizes = self._encode(others, ENCODE_AT_ONCE)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain], sizes[~plain] = np.diff(last, prepend=-1), more_sizes
        of_plain = np.repeat(plain, sizes)
        mixed = np.zeros(len(of_plain), np.uint32)
        mixed[of_plain], mixed[~of_plain] = ids, more
        return mixed, sizes

    def _pieces(self, t: Texts) -> tuple[pa.Array, np.ndarray]:
        """The words of a chunk in lower case, cut where a digit or sign follows a letter, and the pieces of each text.

        Words stay as they are if the chunk holds the name of an added token, which counts as written only.
        """
        lower = LOWER[t.data]
        plain = lower.tobytes()
        as_written = any(name in plain for name in self.added)
        cut = np.zeros(len(t.data) + 1, bool)
        cut[1:-1] = LETTER[t.data[:-1]] & SIGN[t.data[1:]] & (not as_written)
        cut[t.offsets] = False
        cut = np.flatnonzero(cut)
        starts, ends = np.sort(np.concatenate([t.starts, cut])), np.sort(np.concatenate([t.ends, cut]))
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
        letters = (t.data if as_written else lower)[~SPACE[t.data]]
        pieces = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        return pieces, t.n_words + np.bincount(t.row_of(cut), minlength=t.rows)

    def encode(self, t: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk with ``end_id`` after each text, and the number of ids of each text."""
        if self.words_apart:
            pieces, per_row = self._pieces(t)
            coded = pieces.dictionary_encode()
            ids, sizes = self._encode_pieces(coded.dictionary)
            order = coded.indices.to_numpy(zero_copy_only=False)
        else:
            raw = t.data.tobytes()
            ids, sizes = self._encode([raw[a:b].decode() for a, b in zip(t.offsets[:-1], t.offsets[1:])], 100)
            order, per_row = np.arange(t.rows), np.ones(t.rows, np.int64)
        order = np.insert(order, np.cumsum(per_row), len(sizes))
        ids, sizes = np.append(ids, np.uint32(end_id)), np.append(sizes, 1)
        begin = np.cumsum(sizes) - sizes
        size = sizes[order]
        ends = np.cumsum(size)
        at = np.repeat(begin[order] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        last = np.cumsum(per_row + 1) - 1
        return ids[at], np.diff(ends[last], prepend=0)


def _blocks(tokenizer: str, words_apart: bool, end_id: int, bits: int):
    """Blocks of whole documents, about BLOCK_IDS ids each, in the order of the rows."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, words_apart)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            docs, sizes, ids = map(np.concatenate, zip(*held))
            data = (struct.pack(HEAD, MAGIC, bits, len(docs), len(ids)) + docs.astype("<i8").tobytes()
                    + np.cumsum(sizes).astype("<i8").tobytes() + pack(ids, bits))
            return pa.RecordBatch.from_pydict({"block": pa.array([data], pa.binary())})

        for batch in batches:
            names = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for offset, t in chunks(batch.column("text"), BATCH_BYTES):
                ids, sizes = encoder.encode(t, end_id)
                ends = np.cumsum(sizes)
                row = 0
                while row < t.rows:
                    room = BLOCK_IDS - sum(len(x[2]) for x in held)
                    begin = ends[row] - sizes[row]
                    last = max(int(np.searchsorted(ends, begin + room, "right")), row + (not held))
                    if last > row:
                        held.append((names[offset + row:offset + last], sizes[row:last], ids[begin:ends[last - 1]]))
                    if last < t.rows:
                        yield block()
                        held = []
                    row = last
        if held:
            yield block()
    return write


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, words_apart: bool = False) -> None:
    """Encode ``docs`` into the new folder ``path``, in ascending doc_id order over its files.

    A null text counts as empty, so it has the end id only.  Rows without a
    doc_id come first; rows that share one follow each other by text.
    """
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer).get_vocab_size(with_added_tokens=True)
    bits = max(vocabulary - 1, end_id, 1).bit_length()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_blocks(tokenizer, words_apart, end_id, bits), "block binary")
     .select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).option("compression", "none").text(path))


def parse_blocks(content: memoryview | bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a shard file with its ids."""
    at = 0
    while at < len(content):
        magic, bits, n_docs, n_ids = struct.unpack_from(HEAD, content, at)
        if magic != MAGIC:
            raise ValueError(f"no block at byte {at}")
        at += struct.calcsize(HEAD)
        names = np.frombuffer(content, "<i8", n_docs, at)
        ends = np.frombuffer(content, "<i8", n_docs, at + 8 * n_docs)
        at += 16 * n_docs
        size = (n_ids * bits + 7) // 8
        ids = unpack(content[at:at + size], bits, 0, n_ids)
        for name, a, b in zip(names.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
            yield (None if name == NO_ID else name), ids[a:b]
        at += size + 1


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, start = [], 0
            for doc_id, ids in parse_blocks(memoryview(content.as_buffer())):
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                start += len(ids)
            doc_id, begin, size, crc = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_pydict({
                "path": pa.array([path.as_py()] * len(rows), pa.string()), "doc_id": pa.array(doc_id, pa.int64()),
                "begin": pa.array(begin, pa.int64()), "n_tokens": pa.array(size, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())})


def read_digest(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in a folder of shards.

    ``start`` counts the ids of all documents before, over all files: a running
    sum over one row for each file gives the files' own starts.
    """
    rows = cut_lineage(spark.read.format("binaryFile").load(path).select("path", "content")
                       .mapInArrow(_digest, "path string, doc_id long, begin long, n_tokens long, ids_crc32 long"))
    number = lambda pattern: F.regexp_extract("path", pattern, 1).cast("long")
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"))
    order = Window.orderBy(number(r"part-(\d+)-[^/]*$"), number(r"-c(\d+)[^/]*$"))
    before = F.coalesce(F.sum("ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.join(files.select("path", before.alias("before")), "path")
            .select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"))


def encode_and_read(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as shards in the shared work folder and digest them from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(docs.sparkSession, "token-shards")
    write_shards(docs, path, tokenizer, end_id=2, words_apart=True)
    return read_digest(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the packed corpus, with their checksum."""
    return encode_and_read(read_table(spark, tables_dir, "documents"))
