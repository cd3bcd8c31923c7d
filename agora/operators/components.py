"""Connected components of any edge table, safe for hubs and giant components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import stored

ROWS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every endpoint of ``edges`` (columns a, b).

    Alternates large-star and small-star rounds: each vertex points its larger
    neighbours, then its smaller ones, at the smallest vertex it knows.  Every
    round keeps at most one row for each edge, joins on vertices (never on the
    component label, which most rows share near the end), and the number of
    rounds grows with the logarithm of the component size.  The loop ends when
    a round leaves the edge set as it was.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    links = stored(links.distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen:
            break
        seen = now
        # A small edge table in many partitions is mostly empty tasks and files.
        tasks = 1 + now[0] // ROWS_PER_TASK
        links = links.coalesce(tasks)
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.least("m", "u").alias("lo")).coalesce(tasks).distinct().coalesce(tasks))
        low = large.groupBy("hi").agg(F.min("lo").alias("m")).coalesce(tasks)
        small = (large.join(low, "hi")
                 .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                 .select("e.*").where("hi != lo").coalesce(tasks).distinct().coalesce(tasks))
        links = stored(small, "links")
    roots = links.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)
