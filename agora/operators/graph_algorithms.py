"""Graph algorithms on the comment graph, as iterative DataFrame jobs.

Each round is a join of the edge table with the current per-vertex state
followed by a grouped aggregation, so work is spread by vertex id and a
hub is handled by partial aggregation and adaptive skew splitting.  A
round writes each vertex's new value together with a changed flag, so
testing for the fixed point is a filtered read, not another join.  State
is checkpointed to the shared work folder every few rounds, which keeps
plans short and lets a lost executor recover from the last checkpoint.
Loops run until the state stops changing; no round count caps the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.session import cut_lineage, stored

CHECKPOINT_EVERY = 3
FEW_SHARE = 10


def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs (a < b) of the edges; self-loops dropped."""
    s, d = F.col("comment_user_id"), F.col("post_user_id")
    return (edges.where(s != d)
            .select(F.least(s, d).alias("a"), F.greatest(s, d).alias("b"))
            .distinct())


def both_directions(pairs: DataFrame) -> DataFrame:
    """(src, dst) rows for each unordered pair, once per direction."""
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def endpoints(edges: DataFrame) -> DataFrame:
    """Every vertex id that is the source or destination of an edge."""
    return (edges.select(F.col("comment_user_id").alias("id"))
            .unionByName(edges.select(F.col("post_user_id").alias("id")))
            .distinct())


def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component id = smallest vertex id reachable ignoring direction; a lone vertex is its own."""
    found = connected_components(simple_undirected(edges))
    return (vertices.select("id").join(found, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component_id")))


def hop_distances(edges: DataFrame, source: int) -> DataFrame:
    """Breadth-first hop counts along edge directions from ``source``.

    Each round expands the frontier by one join with the edges and drops
    vertices already reached (anti-join), so every vertex is expanded once.
    """
    spark = edges.sparkSession
    adj = edges.where(F.col("comment_user_id") != F.col("post_user_id")).select(
        F.col("comment_user_id").alias("id"), F.col("post_user_id").alias("dst")).persist()
    reached = cut_lineage(spark.createDataFrame([(int(source), 0)], "id BIGINT, hops INT"))
    frontier = reached
    hops = 0
    while True:
        hops += 1
        nxt = (frontier.join(adj, "id").select(F.col("dst").alias("id")).distinct()
               .join(reached, "id", "left_anti").withColumn("hops", F.lit(hops)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        if hops % CHECKPOINT_EVERY == 0:
            reached = cut_lineage(reached)
        frontier = nxt
    adj.unpersist()
    return reached


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """Weighted PageRank with dangling mass spread uniformly.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v) / W(u) + D/N), D
    the rank held by vertices without out-edges.  Iterates until no rank
    changes by more than ``tol`` of itself, a limit that means the same for
    any number of vertices and lies far above rounding noise.  Each round is one Spark job: the aggregation that measures the
    change also yields the next round's dangling mass.  Ranks are persisted
    between rounds and checkpointed every few rounds.  Tables of vertices are
    joined by merging: a broadcast would pass them through the driver each round.
    """
    spark = vertices.sparkSession
    out_w = edges.groupBy(F.col("comment_user_id").alias("id")).agg(F.sum("number_of_comments").alias("W"))
    flagged = (vertices.select("id").join(out_w.hint("merge"), "id", "left")
               .select("id", F.col("W").isNull().alias("dangling"))).persist()
    n = flagged.count()
    if n == 0:
        flagged.unpersist()
        return spark.createDataFrame([], "id BIGINT, rank DOUBLE")
    trans = (edges.join(out_w.hint("merge"), edges["comment_user_id"] == out_w["id"])
             .select(F.col("comment_user_id").alias("src"), F.col("post_user_id").alias("id"),
                     (F.col("number_of_comments") / F.col("W")).alias("p"))).persist()
    ranks = cut_lineage(flagged.select("id", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).collect()[0][0]
    rounds = 0
    held = None
    while True:
        rounds += 1
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), F.col("rank").alias("r")).hint("merge"), "src")
                   .groupBy("id").agg(F.sum(F.col("p") * F.col("r")).alias("c")))
        base = (1 - damping) / n + damping * dangling_mass / n
        new = (ranks.select("id", "dangling", F.col("rank").alias("old"))
               .join(contrib.hint("merge"), "id", "left")
               .select("id", "dangling", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))
        new = new.persist()
        delta, dangling_mass = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).collect()[0]
        ranks = cut_lineage(new.drop("old")) if rounds % CHECKPOINT_EVERY == 0 else new.drop("old")
        if held is not None:
            held.unpersist()
        held = new
        if delta < tol:
            break
    result = cut_lineage(ranks.select("id", "rank"))
    for frame in (trans, flagged, held):
        frame.unpersist()
    return result


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from the endpoint of lower (degree, id) to the
    higher one, so each triangle is found exactly once: as two out-edges of
    its lowest vertex, closed by the third edge.  A vertex has at most about
    sqrt(2m) out-edges, so a hub makes few pairs.  The closing edge runs from
    lower to higher too, so pairs are made in that order only.
    """
    und = cut_lineage(simple_undirected(edges))
    deg = cut_lineage(both_directions(und).groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("v").alias("a"), F.struct("d", "v").alias("rank_a"))
    db = deg.select(F.col("v").alias("b"), F.struct("d", "v").alias("rank_b"))
    oriented = cut_lineage(und.join(da, "a").join(db, "b")
                           .select(F.least("rank_a", "rank_b").alias("low"), F.greatest("rank_a", "rank_b").alias("high"))
                           .select(F.col("low.v").alias("u"), F.col("high.v").alias("v"), F.col("high.d").alias("d")))
    e1 = oriented.select(F.col("u").alias("x"), F.col("v").alias("y"), F.col("d").alias("dy"))
    e2 = oriented.select(F.col("u").alias("x"), F.col("v").alias("z"), F.col("d").alias("dz"))
    e3 = oriented.select(F.col("u").alias("y"), F.col("v").alias("z"))
    tri = e1.join(e2, "x").where(F.struct("dy", "y") < F.struct("dz", "z")).select("x", "y", "z").join(e3, ["y", "z"])
    per_vertex = (tri.select(F.explode(F.array("x", "y", "z")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (endpoints(edges).join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def core_numbers(edges: DataFrame) -> DataFrame:
    """k-core number of each vertex of the simple undirected graph.

    Distributed h-index iteration: start from the degree, then repeatedly
    set a vertex's value to min(value, h-index of its neighbours' values)
    until nothing changes; the fixed point is the core number.  The h-index
    is read from a per-vertex histogram of neighbour values (one row per
    distinct value), so a hub's neighbour list is never sorted in one task.
    Vertices whose only edge is a self-loop get 0.

    Once few values fall in a round, the next one computes only the vertices
    that lost support: those with a neighbour whose value fell below theirs.
    Tables of all vertices are joined by merging, not through the driver.
    """
    adj = stored(both_directions(simple_undirected(edges)), "neighbours")
    deg = adj.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("core"))
    core = stored(endpoints(edges).join(deg, "id", "left")
                  .select("id", F.coalesce("core", F.lit(0)).alias("core")), "cores")
    few = core.count() // FEW_SHARE
    w = Window.partitionBy("id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    links = adj
    while True:
        nb = (links.join(core.select(F.col("id").alias("dst"), F.col("core").alias("c")).hint("merge"), "dst")
              .groupBy(F.col("src").alias("id"), "c").agg(F.count(F.lit(1)).alias("k")))
        h = (nb.withColumn("atleast", F.sum("k").over(w))
             .groupBy("id").agg(F.max(F.least(F.col("atleast"), F.col("c"))).cast("int").alias("h")))
        fallen = stored(core.join(h.hint("merge"), "id").where("h < core").select("id", F.col("core").alias("was"), F.col("h").alias("now")), "fallen")
        n = fallen.count()
        if n == 0:
            break
        core = stored(core.join(fallen.hint("merge"), "id", "left").select("id", F.coalesce("now", "core").alias("core")), "cores")
        links = adj
        if n <= few:
            unsure = (adj.join(fallen.withColumnRenamed("id", "dst"), "dst")
                      .join(core.withColumnRenamed("id", "src").hint("merge"), "src").where("now < core and core <= was"))
            links = adj.join(stored(unsure.select("src").distinct(), "unsure"), "src", "left_semi")
    return core


def label_propagation(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Communities by weighted label propagation that always settles.

    A vertex wants the label with the most edge weight among its neighbours
    (either direction, self-loops ignored, ties to the smaller label) if that
    is strictly more than its own label has there.  If one of two neighbours
    that want to move is heading for the other's label, only the one with the
    higher hash may go.  Every move then finds the neighbours it counted on,
    each round raises the weight inside communities, and the loop ends by itself.
    """
    s, d, w = F.col("comment_user_id"), F.col("post_user_id"), F.col("number_of_comments")
    adj = (edges.where(s != d).select(s.alias("src"), d.alias("dst"), w.alias("w"))
           .unionByName(edges.where(s != d).select(d.alias("src"), s.alias("dst"), w.alias("w")))).persist()
    labels = stored(vertices.select("id", F.col("id").alias("label")), "labels")
    rounds = 0
    while True:
        rounds += 1
        order = F.xxhash64("id", F.lit(rounds))
        votes = (adj.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("l")), "dst")
                 .groupBy(F.col("src").alias("id"), "l").agg(F.sum("w").alias("sw")))
        ranked = (votes.join(labels, "id").groupBy("id", "label")
                  .agg(F.max(F.struct("sw", (-F.col("l")).alias("l"))).alias("best"),
                       F.coalesce(F.max(F.when(F.col("l") == F.col("label"), F.col("sw"))), F.lit(0)).alias("own")))
        wants = cut_lineage(ranked.where(F.col("best.sw") > F.col("own"))
                            .select("id", "label", (-F.col("best.l")).alias("new_label"), order.alias("order")))
        if wants.isEmpty():
            break
        other = wants.select(F.col("id").alias("dst"), F.col("label").alias("their_label"),
                             F.col("new_label").alias("their_new_label"), F.col("order").alias("rival"))
        rival = (adj.withColumnRenamed("src", "id").join(other, "dst").join(wants, "id")
                 .where("their_label = new_label or label = their_new_label")
                 .groupBy("id").agg(F.max("rival").alias("rival")))
        moves = (wants.join(rival, "id", "left").where("rival is null or order > rival").select("id", "new_label"))
        labels = stored(labels.join(moves, "id", "left").select("id", F.coalesce("new_label", "label").alias("label")), "labels")
    adj.unpersist()
    return labels.select("id", F.col("label").alias("community"))


def reach_estimates(vertices: DataFrame, edges: DataFrame, hops: int = 3, precision: int = 11) -> DataFrame:
    """id, hops and users: about how many vertices each one reaches in at most so many hops, itself included.

    A vertex's set is kept as a HyperLogLog sketch of at most 2^``precision``
    bytes, with a standard error of about 2%.  A round sends the sketches
    backwards along the edges and merges them, so it costs one join however
    large the sets become.
    """
    links = (edges.where(F.col("comment_user_id") != F.col("post_user_id"))
             .select(F.col("comment_user_id").alias("id"), F.col("post_user_id").alias("next")))
    reached = stored(vertices.groupBy("id").agg(F.hll_sketch_agg("id", precision).alias("seen"), F.lit(1.0).alias("users")), "reach-0")
    rounds = []
    for hop in range(1, hops + 1):
        passed = links.join(reached.select(F.col("id").alias("next"), "seen"), "next").select("id", "seen", F.lit(1.0).alias("users"))
        merged = reached.select("id", "seen", "users").union(passed).groupBy("id").agg(
            F.hll_union_agg("seen").alias("seen"), F.max("users").alias("before"))
        reached = stored(merged.select("id", "seen", F.greatest("before", F.hll_sketch_estimate("seen").cast("double")).alias("users")), f"reach-{hop}")
        rounds.append(reached.select("id", F.lit(hop).alias("hops"), "users"))
    return reduce(DataFrame.union, rounds)
