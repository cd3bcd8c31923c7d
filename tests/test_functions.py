"""Column functions on small made-up rows, odd cases included."""

from __future__ import annotations

from pyspark.sql import functions as F

from agora.functions.fields import strict_base64_text, strict_int, strict_timestamp
from agora.functions.text import body_words, tag_names, utf16_length, with_normalized_name


def test_normalized_names(spark):
    # Made-up names: composed and decomposed accents, outer and inner spaces, case.
    rows = [("Zoë",), ("Zoë",), ("  ZOË ",), ("Ash\t  Tree",), ("ash tree",), ("",), (None,)]
    df = spark.createDataFrame(rows, "name string")
    got = sorted((r.name, r.n) for r in with_normalized_name(df, "name", "n").collect() if r.name is not None)
    norm = dict(got)
    assert norm["Zoë"] == norm["Zoë"] == norm["  ZOË "] == "zoë"
    assert norm["Ash\t  Tree"] == norm["ash tree"] == "ash tree"
    assert norm[""] == ""


def test_utf16_length_and_words(spark):
    html = "<p>Hello, <b>World</b> x_y 42&amp;</p>"
    df = spark.createDataFrame([("a\U0001F600é",), ("",), (None,), (html,)], "s string")
    rows = df.select(utf16_length(F.col("s")).alias("n"), body_words(F.col("s")).alias("w")).collect()
    assert [r.n for r in rows] == [4, 0, None, len(html)]
    assert rows[3].w == ["hello", "world", "x", "y", "42", "amp"]


def test_tag_names(spark):
    df = spark.createDataFrame([("<A><b >< a>",), ("<a><b",), ("",), (None,), ("NULL",)], "t string")
    assert [r.t for r in df.select(tag_names(F.col("t")).alias("t")).collect()] == [
        ["a", "b"], ["a", "b"], [], [], ["null"]]


def test_strict_fields(spark):
    df = spark.createDataFrame([("12", "2020-02-29 23:59:59", "eWVz"), (" 1", "2020-02-30 10:00:00", "a!Gk="),
                                ("2147483648", "2020-01-01 24:00:00", "/w=="), ("-7", "2020-1-01 10:00:00", "")],
                               "i string, t string, b string")
    out = df.select(*strict_int(F.col("i")), *strict_timestamp(F.col("t")), *strict_base64_text(F.col("b"))).collect()
    assert [tuple(r)[1::2] for r in out] == [(True, True, True), (False, False, False), (False, False, True),
                                             (True, False, True)]
    assert out[0][0] == 12 and out[3][0] == -7 and out[2][4] == "�" and out[3][4] == ""
