"""Text column expressions shared by the statistics, tag and text jobs."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: a character beyond U+FFFF counts 2.

    Encoding to big-endian UTF-16 (no byte-order mark) gives two bytes per
    unit, so the byte length halved is the unit count.  Null stays null.
    """
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def _collapse_lower(c: Column) -> Column:
    collapsed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))


def normalized_name(c: Column) -> Column:
    """Unicode NFC, trimmed, inner white-space runs made one space, lower-cased.

    Spark has no Unicode normalisation function, so NFC runs in an
    Arrow-batched pandas UDF; trimming, collapsing and lower-casing stay in
    the JVM.  Prefer ``with_normalized_name``, which skips Python for ASCII.
    """
    return _collapse_lower(_nfc(c))


def _squeeze_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"(?U)\s+", ""))


def with_mention_name(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the name as it is written after an @, in Unicode NFC, lower case and without white space."""
    return with_normalized_name(df, col, out, _squeeze_lower)


def with_normalized_name(df: DataFrame, col: str, out: str, finish: Callable[[Column], Column] = _collapse_lower) -> DataFrame:
    """Add ``out`` = ``normalized_name(col)``, sending only non-ASCII values to Python.

    ASCII text is already in NFC, so those rows are normalised entirely in
    the JVM; the two halves are unioned, which costs a second scan of the
    (pruned) input instead of a Python round trip for every row.
    """
    ascii_only = F.col(col).isNull() | ~F.col(col).rlike(r"[^\x00-\x7F]")
    plain = df.where(ascii_only).withColumn(out, finish(F.col(col)))
    other = df.where(~ascii_only).withColumn(out, finish(_nfc(F.col(col))))
    return plain.unionByName(other)


def tag_names(tags: Column) -> Column:
    """Distinct tag names of a ``<a><b>`` tag string or of an array of tags.

    Split on ``><``, remove every ``<`` and ``>``, trim and lower-case each
    piece, drop empty pieces.  A null string gives an empty array.
    """
    pieces = F.split(F.concat_ws("><", tags), "><", -1)
    cleaned = F.transform(pieces, lambda t: F.lower(F.trim(F.translate(t, "<>", ""))))
    return F.array_distinct(F.filter(cleaned, lambda t: t != ""))


def strip_markup(c: Column) -> Column:
    """Replace every ``<...>`` markup span by a space; entities stay as they are."""
    return F.regexp_replace(c, "<[^>]*>", " ")


def words(c: Column) -> Column:
    """Lower-cased words: maximal runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(c, F.lit(r"[\p{L}\p{Nd}]+"), 0), lambda w: F.lower(w))


def body_words(body: Column) -> Column:
    """Words of an HTML body with markup removed."""
    return words(strip_markup(body))
