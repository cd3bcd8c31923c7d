"""What changed between two releases of a set of tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FORUM_KEYS = {"users": "id", "posts": "id", "comments": None, "badges": None}


def _row(side: str, columns: list[str]):
    return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns])


def keyed_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """(change, rows, before, after) of rows matched by ``key``, which is unique in each release."""
    columns = older.columns
    o, n = (df.select(*columns).withColumn("_there", F.lit(True)) for df in (older, newer))
    before, after = _row("o", columns), _row("n", columns)
    gone, fresh = F.col("n._there").isNull(), F.col("o._there").isNull()
    change = (F.when(fresh, "added").when(gone, "removed").when(~before.eqNullSafe(after), "changed"))
    return (o.alias("o").join(n.alias("n"), F.col(f"o.{key}").eqNullSafe(F.col(f"n.{key}")), "full")
            .select(change.alias("change"), F.lit(1).cast("long").alias("rows"), F.when(~fresh, before).alias("before"),
                    F.when(~gone, after).alias("after")).where(F.col("change").isNotNull()))


def unkeyed_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """(change, rows, before, after) of rows that have no key: equal rows are matched one to one.

    A row that occurs ``rows`` times more often in one release is listed once with that number.
    """
    columns = older.columns
    both = older.select(*columns, F.lit(-1).alias("_n")).union(newer.select(*columns, F.lit(1).alias("_n")))
    row = F.struct(*columns)
    more = F.col("_more") > 0
    return (both.groupBy(*columns).agg(F.sum("_n").alias("_more")).where(F.col("_more") != 0)
            .select(F.when(more, "added").otherwise("removed").alias("change"), F.abs("_more").alias("rows"),
                    F.when(~more, row).alias("before"), F.when(more, row).alias("after")))


def release_changes(older: Mapping[str, DataFrame], newer: Mapping[str, DataFrame], out: str,
                    keys: Mapping[str, str | None] = FORUM_KEYS) -> DataFrame:
    """Write every added, removed and changed row of each table to the new folder ``out`` and count them.

    Returns one row for each table: table_name, added, removed, changed and
    unchanged.  Rows are written to ``out/<table>`` with the version ``before``
    and ``after`` the change.  Two nulls are equal and text is compared exactly.
    """
    spark = next(iter(older.values())).sparkSession
    counts = []
    for table, key in keys.items():
        a, b = older[table], newer[table]
        found = unkeyed_changes(a, b) if key is None else keyed_changes(a, b, key)
        path = f"{out.rstrip('/')}/{table}"
        found.withColumn("table_name", F.lit(table)).write.parquet(path)
        total = a.agg(F.lit("total").alias("change"), F.count(F.lit(1)).alias("rows"))
        of = lambda *kinds: F.coalesce(F.sum(F.when(F.col("change").isin(*kinds), F.col("rows"))), F.lit(0))
        counts.append(spark.read.parquet(path).select("change", "rows").union(total).agg(
            F.lit(table).alias("table_name"), of("added").alias("added"), of("removed").alias("removed"), of("changed").alias("changed"),
            (of("total") - of("removed", "changed")).alias("unchanged")))
    return reduce(DataFrame.union, counts)
