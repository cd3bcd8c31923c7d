"""Helpers for array columns used by higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once per row.

    When a lambda of ``transform``/``filter`` refers to another column,
    Catalyst may inline that column's defining expression into the lambda
    and evaluate it once per array element (quadratic for long texts).
    Producing the value through a one-element generator keeps it a plain
    input column of the next projection.  Row count is unchanged.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
