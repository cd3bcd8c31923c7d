"""Quality rules on how much of a document repeats itself.

Rolling hashes of several n-gram lengths find the word runs that occur twice
or more in one text; the rules bound the share of characters inside such runs
and inside repeated lines.  Junk from templates, spam and broken extraction
repeats itself, prose hardly does.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.word_arrays import BYTE_CODES, Texts, chunks, covered, mix, repeated, span_hashes
from agora.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
BASE_WINDOW = 5
FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "base_failed": "boolean", "dup_line_share": "double",
    "dup_ngram_share": "double", "kept": "boolean",
}


@dataclass(frozen=True)
class RepetitionRules:
    """Upper bounds on shares of a document's word characters.

    ``ngrams`` maps a length in words to the largest share of characters that
    runs of this length found twice or more may cover.  Short runs repeat in
    prose too, but only phrases said over and over cover half of a text, even if
    every time another word follows.  ``max_symbols`` bounds markup symbols (``#*$%&|<>``) for each word.
    """

    min_words: int = 10
    ngrams: dict[int, float] = field(default_factory=lambda: {2: 0.60, 3: 0.50, 4: 0.45, 5: 0.30, 7: 0.28, 10: 0.25})
    max_dup_lines: float = 0.30
    max_symbols: float = 0.3


def _scores(t: Texts, rules: RepetitionRules) -> dict[str, np.ndarray]:
    salt = mix(np.arange(t.rows, dtype=np.uint64))
    letters = (t.data & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    word_chars = chars[t.ends] - chars[t.starts]
    by_row = lambda flags, weight=None: np.bincount(
        t.row[flags], None if weight is None else weight[flags], minlength=t.rows)
    total = by_row(slice(None), word_chars).astype(np.int64)

    hashes = t.word_hashes()
    repeats = {}
    for n in {BASE_WINDOW, *rules.ngrams}:
        at = t.windows(n)
        keys = span_hashes(hashes, at, at + n) ^ salt[t.row[at]]
        repeats[n] = covered(at[repeated(keys)], n, len(hashes))

    breaks = t.data == 0x0A
    breaks = np.union1d(np.flatnonzero(breaks) + 1, t.offsets)
    starts, ends = breaks[:-1], breaks[1:] - (t.data[breaks[1:] - 1] == 0x0A)
    first = np.searchsorted(t.starts, starts)
    last = np.searchsorted(t.starts, ends)
    has_word = last > first
    starts, ends, first, last = starts[has_word], ends[has_word], first[has_word], last[has_word]
    row = t.row_of(starts)
    keys = span_hashes(BYTE_CODES[t.data], starts, ends) ^ salt[row]
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    sums = np.concatenate([[0], np.cumsum(word_chars)])
    line_chars = np.bincount(row[again], (sums[last] - sums[first])[again], minlength=t.rows)

    n_repeat = by_row(repeats[BASE_WINDOW])
    failed = (t.n_words < rules.min_words) | (100 * n_repeat > 20 * t.n_words)
    size = np.maximum(total, 1)
    shares = {n: by_row(repeats[n], word_chars) / size for n in rules.ngrams}
    n_symbols = t.per_row(SYMBOLS[t.data])
    bad = (line_chars / size > rules.max_dup_lines) | (n_symbols > rules.max_symbols * t.n_words)
    for n, most in rules.ngrams.items():
        bad |= shares[n] > most
    return {
        "n_words": t.n_words, "word_chars": total, "n_symbols": n_symbols,
        "n_dup_lines": np.bincount(row[again], minlength=t.rows), "n_repeat_words": n_repeat,
        "base_failed": failed, "dup_line_share": line_chars / size,
        "dup_ngram_share": np.max([*shares.values(), np.zeros(t.rows)], axis=0), "kept": ~failed & ~bad,
    }


def repetition(text: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """A struct of the measures and the verdict ``kept`` for each text.

    A null text counts as empty; a text of fewer than ``min_words`` words is
    not kept.
    """
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}

    @F.arrow_udf(", ".join(f"{k}: {v}" for k, v in FIELDS.items()))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_scores(t, rules) for _, t in chunks(texts)]
        columns = [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], kinds[v])
                   for k, v in FIELDS.items()]
        return pa.StructArray.from_arrays(columns, names=list(FIELDS))

    return measure(text)


def keep_good(docs: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their columns unchanged."""
    return docs.where(repetition(docs["text"], rules)["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", repetition(docs["text"]).alias("m")).select("doc_id", "m.*")
