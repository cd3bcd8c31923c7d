"""Strict decoders for the text fields of a tab-separated forum dump.

Each decoder returns ``(value, ok)``: the typed value, and a boolean column
that is false when the field is malformed.  Null tokens decode to a null
value with ``ok`` true.  Everything is a built-in expression, so decoding
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
BASE64_PATTERN = r"\A([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def strict_int(raw: Column) -> tuple[Column, Column]:
    """Optional '-' then ASCII digits, fitting in 32 bits."""
    value = F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
    return value, value.isNotNull()


def strict_timestamp(raw: Column) -> tuple[Column, Column]:
    """'yyyy-MM-dd HH:mm:ss' naming a real calendar date and clock time.

    Parts are assembled with ``try_make_timestamp_ntz``, which rejects dates
    such as 30 February and hour 24 and does not depend on the session zone.
    """
    def part(start: int, n: int) -> Column:
        return F.substring(raw, start, n).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    value = F.when(raw.rlike(TIMESTAMP_PATTERN), made)
    return value, value.isNotNull()


def strict_base64_text(raw: Column) -> tuple[Column, Column]:
    """Standard padded base64 whose bytes are read as UTF-8.

    Invalid byte sequences become U+FFFD; invalid base64 is malformed.
    """
    ok = raw.rlike(BASE64_PATTERN)
    value = F.when(ok, F.make_valid_utf8(F.try_to_binary(raw, F.lit("base64")).cast("string")))
    return value, value.isNotNull()


def tag_list(raw: Column) -> tuple[Column, Column]:
    """``<a><b>`` to ``[a, b]``: split on '><' and delete '<' and '>' in each piece."""
    value = F.transform(F.split(raw, "><", -1), lambda t: F.translate(t, "<>", ""))
    return value, F.lit(True)


def plain_text(raw: Column) -> tuple[Column, Column]:
    return raw, F.lit(True)
