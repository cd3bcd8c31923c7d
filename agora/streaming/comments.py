"""Streaming jobs over a comments feed.

The feed is a folder of Parquet files with the comments schema; files
arrive over time and each run processes what has arrived, resuming from
its checkpoint.  Each job keeps its checkpoint and output under one
folder ``out``: ``out/checkpoint`` and ``out/<table>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agora.functions.times import seconds_between
from agora.operators.graph import comment_edges
from agora.plans.merge import current_edge_weights, merge_edge_weights
from agora.plans.store import BatchStore
from agora.streaming.sinks import (append_batch_once, complete_batch_ids, file_stream, latest_by_key, log_changes,
                                   read_batches, run_to_end)

SESSION_GAP_SECONDS = 30 * 60


def hourly_comment_counts(spark: SparkSession, feed: str, schema: StructType, out: str) -> DataFrame:
    """Comments per clock hour of creation_date; late rows count in their own hour.

    A stateful streaming aggregation (no watermark, so no row is dropped;
    state is one row per hour) emits changed hours each batch; the sink logs
    them and the result takes each hour's latest count.
    """
    counts = (file_stream(spark, feed, schema)
              .groupBy(F.window("creation_date", "1 hour").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("comments")))
    table = f"{out}/hourly"
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: log_changes(df, table, bid, ["window_start"])), f"{out}/checkpoint")
    return latest_by_key(spark, table, "window_start TIMESTAMP_NTZ, comments BIGINT", ["window_start"])


def distinct_comments(spark: SparkSession, feed: str, schema: StructType, out: str) -> DataFrame:
    """Each distinct comments row once, however far apart its repeats arrive.

    Streaming deduplication keeps one key per distinct row in the state
    store (use the RocksDB provider for large state); each batch appends
    only first occurrences.  The key is the SHA-256 of the row's JSON form
    (timestamps as full-precision text, strings escaped, so distinct rows
    have distinct forms): 32 bytes of state per row instead of the whole
    row with its text, and a collision is out of reach (about n^2 / 2^257).
    """
    cols = ["post_id", "score", "text", "creation_date", "user_id"]
    form = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) if c == "creation_date" else F.col(c)
                                for c in cols]))
    rows = (file_stream(spark, feed, schema).select(*cols).withColumn("row_key", F.sha2(form, 256))
            .dropDuplicates(["row_key"]).drop("row_key"))
    table = f"{out}/distinct"
    run_to_end(rows.writeStream.outputMode("append")
               .foreachBatch(lambda df, bid: append_batch_once(df, table, bid)), f"{out}/checkpoint")
    return read_batches(spark, table, "post_id BIGINT, score INT, text STRING, creation_date TIMESTAMP_NTZ, "
                                      "user_id BIGINT").select(*cols)


def commenter_counts(spark: SparkSession, feed: str, schema: StructType, out: str, n: int = 10) -> DataFrame:
    """The ``n`` users (id >= 1) with the most comments so far: rank, user_id, comments.

    Per-user counts are kept as streaming state and logged when they change;
    the ranking is a top-n over each user's latest count.
    """
    counts = (file_stream(spark, feed, schema).where(F.col("user_id") >= 1)
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("comments")))
    table = f"{out}/counts"
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(lambda df, bid: log_changes(df, table, bid, ["user_id"])), f"{out}/checkpoint")
    latest = latest_by_key(spark, table, "user_id BIGINT, comments BIGINT", ["user_id"])
    top = latest.orderBy(F.desc("comments"), "user_id").limit(n)
    w = Window.orderBy(F.desc("comments"), "user_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "comments")


def comment_edge_weights(spark: SparkSession, feed: str, schema: StructType, posts: DataFrame, out: str) -> DataFrame:
    """Comment-graph edge weights kept current as comments arrive.

    Each batch is counted by post and commenter, joined with the static posts
    table for the owners, and its edges are merged into a store under its batch
    id, so a batch that runs again after a restart adds nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_edge_weights(BatchStore(batch.sparkSession, f"{out}/edges"), comment_edges(batch, posts), str(batch_id))

    run_to_end(file_stream(spark, feed, schema).writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return current_edge_weights(BatchStore(spark, f"{out}/edges"))


def _gap_bucket(ts: Column, gap_seconds: int) -> Column:
    """Index of the ``gap_seconds``-long slice of time that ``ts`` falls in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(seconds_between(epoch, ts) / F.lit(gap_seconds))


def _merge_sessions(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge (user_id, s, e, n) intervals whose gap is at most ``gap_seconds``.

    Intervals are first folded into buckets of ``gap_seconds`` of their
    start time: any two times inside one bucket are less than the gap
    apart, so a bucket never splits a session, and folding is a plain
    grouped aggregation (partial on the map side, so a hot user costs
    nothing extra).  The per-user ordering then runs over buckets, of which
    a user has at most (time span / gap), however many comments arrive.
    """
    folded = intervals.groupBy("user_id", _gap_bucket(F.col("s"), gap_seconds).alias("b")).agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
    w = Window.partitionBy("user_id").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = folded.withColumn(
        "new", F.when(prev_end.isNull() | (F.col("s") > prev_end + F.expr(f"INTERVAL {gap_seconds} SECONDS")), 1)
        .otherwise(0))
    grouped = starts.withColumn("g", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy("user_id", "g")
            .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                 F.sum("n").cast("bigint").alias("comments"))
            .drop("g"))


SESSION_LOG_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, comments BIGINT"
RETIRED_LOG_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, written_by BIGINT"


def _ntz(value) -> Column:
    """A zone-less timestamp literal from a Python datetime."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _current_sessions(spark: SparkSession, out: str, before: int | None = None,
                      ends_from: Column | None = None, starts_to: Column | None = None) -> DataFrame:
    """Sessions written by batches (below ``before``) and not retired since,
    optionally only those ending at or after ``ends_from`` and starting at
    or before ``starts_to``.

    Reading starts from the newest complete snapshot taken below ``before``
    and adds the log batches after it, so the rows read follow the number of
    current sessions, not the length of the history.  The time bounds are
    plain filters that reach the Parquet scans; snapshots are sorted by
    session end, so row groups and files outside the bounds are skipped.
    """
    snaps = [i for i in complete_batch_ids(spark, f"{out}/snapshots") if before is None or i < before]
    rows = read_batches(spark, f"{out}/sessions", SESSION_LOG_SCHEMA)
    gone = read_batches(spark, f"{out}/retired", RETIRED_LOG_SCHEMA)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
        gone = gone.where(F.col("batch_id") < before)
    if snaps:
        base = spark.read.parquet(f"{out}/snapshots/batch_id={snaps[-1]}").select(
            "user_id", "session_start", "session_end", "comments", F.col("written_by").alias("batch_id"))
        rows = base.unionByName(rows.where(F.col("batch_id") > snaps[-1]))
        gone = gone.where(F.col("batch_id") > snaps[-1])
    if ends_from is not None:
        rows = rows.where(F.col("session_end") >= ends_from)
    if starts_to is not None:
        rows = rows.where(F.col("session_start") <= starts_to)
        gone = gone.where(F.col("session_start") <= starts_to)
    gone = gone.select("user_id", "session_start", F.col("written_by").alias("batch_id"))
    keys = ["user_id", "session_start", "batch_id"]
    match = F.expr(" AND ".join(f"r.{k} <=> g.{k}" for k in keys))
    return rows.alias("r").join(gone.alias("g"), match, "left_anti")


def _touched_sessions(current: DataFrame, events: DataFrame, gap_seconds: int) -> DataFrame:
    """Stored sessions that lie within ``gap_seconds`` of a new event.

    Each session is listed under every gap-sized bucket from one before its
    start to one after its end, which covers every event time that can
    reach it, and events are matched on (user, bucket) before the exact
    test.  Stored sessions of a user are more than a gap apart, so a bucket
    lists at most a few of them: the join stays bounded for a busy user.
    """
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    listed = current.select(
        "user_id", "session_start", "session_end", "comments", "batch_id",
        F.explode(F.sequence(_gap_bucket(F.col("session_start"), gap_seconds) - 1,
                             _gap_bucket(F.col("session_end"), gap_seconds) + 1)).alias("b"))
    near = events.select("user_id", _gap_bucket(F.col("s"), gap_seconds).alias("b"), "s").alias("ev")
    hit = listed.alias("st").join(
        near, F.col("st.user_id").eqNullSafe(F.col("ev.user_id")) & (F.col("st.b") == F.col("ev.b"))
        & (F.col("ev.s") <= F.col("st.session_end") + gap) & (F.col("st.session_start") <= F.col("ev.s") + gap))
    return hit.select("st.user_id", "st.session_start", "st.session_end", "st.comments", "st.batch_id").distinct()


def commenter_sessions(spark: SparkSession, feed: str, schema: StructType, out: str,
                       gap_seconds: int = SESSION_GAP_SECONDS, snapshot_every: int = 16) -> DataFrame:
    """Sessions per user split by gaps over ``gap_seconds`` (exactly the gap stays).

    The stored sessions are an append-only log plus a log of retired
    sessions.  Each batch finds the stored sessions within a gap of its
    comments, merges them with those comments, appends the merged sessions
    and retires the ones it absorbed; all other sessions stay untouched.
    Stored sessions are more than a gap apart, so a session away from every
    new comment can never join a merged one, and merging is exact whatever
    the arrival order.  The current sessions are the log minus the retired;
    every ``snapshot_every`` batches they are also written whole as a
    snapshot, sorted by session end, from which later batches and readers
    start.  A batch reads only stored sessions that end after its earliest
    comment minus the gap and start before its latest plus the gap, so
    when comments arrive roughly in time order the old history is skipped
    at the scan; out-of-order arrival only widens what is read.
    """
    sessions, retired = f"{out}/sessions", f"{out}/retired"

    def merge(batch: DataFrame, batch_id: int) -> None:
        events = (batch.groupBy("user_id", F.col("creation_date").alias("s"))
                  .agg(F.count(F.lit(1)).alias("n")).withColumn("e", F.col("s")))
        first, last = batch.agg(F.min("creation_date"), F.max("creation_date")).first()
        if first is None:
            current = _current_sessions(spark, out, batch_id)
        else:
            gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
            current = _current_sessions(spark, out, batch_id, _ntz(first) - gap, _ntz(last) + gap)
        touched = _touched_sessions(current, events, gap_seconds).persist()
        prior = touched.select("user_id", F.col("session_start").alias("s"), F.col("session_end").alias("e"),
                               F.col("comments").alias("n"))
        merged = _merge_sessions(events.select("user_id", "s", "e", "n").unionByName(prior), gap_seconds)
        append_batch_once(touched.select("user_id", "session_start", F.col("batch_id").alias("written_by")),
                          retired, batch_id)
        append_batch_once(merged, sessions, batch_id)
        touched.unpersist()
        if (batch_id + 1) % snapshot_every == 0:
            snapshot = (_current_sessions(spark, out, batch_id + 1).withColumnRenamed("batch_id", "written_by")
                        .orderBy("session_end"))
            append_batch_once(snapshot, f"{out}/snapshots", batch_id)

    stream = file_stream(spark, feed, schema).select("user_id", "creation_date")
    run_to_end(stream.writeStream.foreachBatch(merge), f"{out}/checkpoint")
    return _current_sessions(spark, out).select("user_id", "session_start", "session_end", "comments")


def late_arrivals(spark: SparkSession, feed: str, schema: StructType, out: str, chunk_rows: int = 65536) -> DataFrame:
    """Per day of creation_date: rows that arrived after a newer row, and the
    largest such lateness in seconds.

    Arrival order is (batch, file path, row index).  Each batch computes a
    running maximum of earlier creation dates in two levels, per chunk of
    rows and then across the few chunk maxima, seeded with the maximum of
    all earlier batches, so no task ever orders a whole batch.  Each batch
    stores that running maximum, so the next one reads a single value.
    """
    table = f"{out}/late"
    seen_table = f"{out}/seen"

    def measure(batch: DataFrame, batch_id: int) -> None:
        earlier = [i for i in complete_batch_ids(spark, seen_table) if i < batch_id]
        prev_max = spark.read.parquet(f"{seen_table}/batch_id={earlier[-1]}").scalar() if earlier else None
        rows = batch.select("creation_date", "file_path", "row_index",
                            F.floor(F.col("row_index") / chunk_rows).alias("chunk"))
        chunk_max = rows.groupBy("file_path", "chunk").agg(F.max("creation_date").alias("cmax"))
        before = Window.orderBy("file_path", "chunk").rowsBetween(Window.unboundedPreceding, -1)
        chunk_prefix = chunk_max.select("file_path", "chunk", F.max("cmax").over(before).alias("pmax"))
        within = Window.partitionBy("file_path", "chunk").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
        seeded = F.greatest(F.max("creation_date").over(within), F.col("pmax"),
                            F.lit(prev_max).cast("timestamp_ntz"))
        lateness = seconds_between(F.col("creation_date"), seeded)
        measured = rows.join(chunk_prefix, ["file_path", "chunk"]).select(
            F.col("creation_date").cast("date").alias("day"), lateness.alias("late"))
        per_day = (measured.where(F.col("late") > 0).groupBy("day")
                   .agg(F.count(F.lit(1)).alias("late_rows"), F.max("late").cast("bigint").alias("max_lateness_seconds")))
        append_batch_once(per_day, table, batch_id)
        seen = batch.agg(F.greatest(F.max("creation_date"), F.lit(prev_max).cast("timestamp_ntz")).alias("max_seen"))
        append_batch_once(seen, seen_table, batch_id)

    stream = file_stream(spark, feed, schema)
    run_to_end(stream.writeStream.foreachBatch(measure), f"{out}/checkpoint")
    rows = read_batches(spark, table, "day DATE, late_rows BIGINT, max_lateness_seconds BIGINT")
    return rows.groupBy("day").agg(F.sum("late_rows").cast("bigint").alias("late_rows"),
                                   F.max("max_lateness_seconds").alias("max_lateness_seconds"))


HOURLY_COMMENT_COUNTS_SQL = """
SELECT date_trunc('hour', creation_date) AS window_start, COUNT(*) AS comments FROM comments GROUP BY 1
"""

DISTINCT_COMMENTS_SQL = "SELECT DISTINCT post_id, score, text, creation_date, user_id FROM comments"

TOP_COMMENTERS_SO_FAR_SQL = """
SELECT CAST(rank AS INT) AS rank, user_id, comments FROM (
  SELECT user_id, COUNT(*) AS comments, row_number() OVER (ORDER BY COUNT(*) DESC, user_id) AS rank
  FROM comments WHERE user_id >= 1 GROUP BY user_id) r WHERE rank <= 10
"""

COMMENTER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, creation_date,
                  CASE WHEN lag(creation_date) OVER (PARTITION BY user_id ORDER BY creation_date) IS NULL
                         OR creation_date > lag(creation_date) OVER (PARTITION BY user_id ORDER BY creation_date)
                                            + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
           FROM comments),
g AS (SELECT user_id, creation_date, SUM(new) OVER (PARTITION BY user_id ORDER BY creation_date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g FROM e)
SELECT user_id, MIN(creation_date) AS session_start, MAX(creation_date) AS session_end, COUNT(*) AS comments
FROM g GROUP BY user_id, g
"""
