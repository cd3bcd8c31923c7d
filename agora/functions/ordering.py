"""Places of rows in a sorted table, found by many tasks.

A window over a whole table, or over one very large group, would sort all of
its rows in one task.  Here the rows are dealt to tasks by ranges of the sort
key and each task counts its own; the counts of the ranges before it, one
small row a range, give the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import stored

ROW_BITS = 33


def in_ranges(df: DataFrame, order: Sequence[Column | str], cut_by: int | None = None) -> DataFrame:
    """``df`` stored in sorted order, with ``_range`` and the row's place in it, ``_row``.

    It has to be stored: ranges are drawn from a sample, and a second run could
    cut them elsewhere.  Rows with equal keys share a range, so ``order`` should
    go on to columns that tell most rows apart.  With ``cut_by`` only so many of
    its columns cut the ranges, which keeps long texts out of the sample.
    """
    place = F.monotonically_increasing_id()
    return stored(df.repartitionByRange(*order[:cut_by]).sortWithinPartitions(*order)
                  .select("*", F.shiftright(place, ROW_BITS).alias("_range"),
                          place.bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("_row")), "ranges")


def before_range(ranged: DataFrame, group: Sequence[str], total: Column) -> DataFrame:
    """For each ``_range`` and group, ``_before``: ``total`` over the group's rows in earlier ranges.

    ``_first`` is the group's first ``_row`` in the range.
    """
    parts = ranged.groupBy("_range", *group).agg(total.alias("_total"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("_range", *group, "_first", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str = "position",
             cut_by: int | None = None) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, over the whole table if ``group`` is empty.

    The sort key is ``group`` and then ``order``.  Nulls in ``group`` form a
    group of their own.  ``cut_by`` counts the columns of ``order`` that ranges are cut by.
    """
    ranged = in_ranges(df, [*group, *order], None if cut_by is None else len(group) + cut_by)
    starts = before_range(ranged, group, F.count(F.lit(1)))
    keys = ["_range", *group]
    a, b = ranged.alias("a"), starts.alias("b")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    number = (F.col("a._row") - F.col("b._first") + F.col("b._before") + 1).cast("long")
    return a.join(b, same).select(*[F.col(f"a.{c}") for c in df.columns], number.alias(out))
