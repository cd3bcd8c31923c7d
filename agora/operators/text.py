"""Text mining over post bodies and question titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.arrays import with_computed
from agora.functions.text import body_words
from agora.session import cut_lineage, stored


def post_body_word_counts(posts: DataFrame) -> DataFrame:
    """Occurrences of each lower-cased word over all bodies, markup removed."""
    return (posts.where(F.col("body").isNotNull())
            .select(F.explode(body_words(F.col("body"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


POST_BODY_WORD_COUNTS_SQL = r"""
SELECT word, COUNT(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(regexp_replace(body, '<[^>]*>', ' ', 'g'), '[\p{L}\p{Nd}]+')) AS w
      FROM posts WHERE body IS NOT NULL) t, LATERAL (SELECT lower(w) AS word) l
GROUP BY word
"""


SHINGLE_WORDS = 3


def shingles(word_array: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct n-word sequences of a word array (empty when shorter than n).

    ``word_array`` should be a plain column (see ``arrays.with_computed``).
    """
    size = F.size(word_array)
    # Not slice(), which copies the whole array each time.
    grams = F.transform(F.sequence(F.lit(0), size - n), lambda i: F.concat_ws(" ", *[F.get(word_array, i + k) for k in range(n)]))
    return F.when(size >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def question_shingles(posts: DataFrame) -> DataFrame:
    """id, words ``w`` and shingles ``sh`` of questions: 3-word sequences of title then body."""
    q = posts.where(F.col("post_type_id") == 1).select("id", "title", "body")
    w = F.concat(body_words(F.coalesce(F.col("title"), F.lit(""))), body_words(F.coalesce(F.col("body"), F.lit(""))))
    return with_computed(q, "w", w).select("id", "w", shingles(F.col("w")).alias("sh"))


def _sharing_rare_shingles(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (rep_a < rep_b) of shingle sets that may reach ``min_similarity``.

    A set of n shingles can lack at most n - ceil(t * n) of a partner's, so two
    similar sets share one of the n - ceil(t * n) + 1 shingles that are rarest
    over all sets.  Phrases common to many questions are never among those, so
    they make no candidates, and no similar pair is missed.  One shuffle brings
    the sets of a shingle together, both to count them and to keep those it is shared by.
    """
    grams = sets.select("rep", F.size("sh").alias("n"), F.explode("sh").alias("s")).select("rep", "n", F.xxhash64("s").alias("h"))
    shared = grams.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("h"))).where("sets > 1")
    own = Window.partitionBy("rep")
    found = shared.select(
        "rep", "n", "h", (F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("sets", "h"))).alias("place"))
    rare = found.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-9) + 1).select("rep", "n", "h")
    a, b = rare.alias("a"), rare.alias("b")
    return (a.join(b, (F.col("a.h") == F.col("b.h")) & (F.col("a.rep") < F.col("b.rep"))
                   & (F.least("a.n", "b.n") >= F.greatest("a.n", "b.n") * min_similarity - 1e-9))
            .select(F.col("a.rep").alias("rep_a"), F.col("b.rep").alias("rep_b")).distinct())


def _similar_sets(posts: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """``members`` (rep, id) and ``similar`` (rep_a, rep_b, similarity) of the questions' shingle sets.

    Questions with identical shingle sets are collapsed to one
    representative per distinct set (keyed by a SHA-256 of the sorted set),
    so a flood of copies is compared once, not once per pair.  Candidates
    share a rare shingle and have sizes that allow the similarity; the exact
    Jaccard index of each candidate decides, so the result is complete and exact.

    Between steps a set travels as its question's words, which hold each word
    once where the shingles hold it three times.  Candidates are stored first
    and only the sets that they name are joined to them.
    """
    sh = question_shingles(posts).where(F.size("w") >= SHINGLE_WORDS)
    keyed = cut_lineage(sh.select("id", "w", F.sha2(F.array_join(F.array_sort("sh"), "|"), 256).alias("set_key")))
    reps = cut_lineage(keyed.groupBy("set_key").agg(F.min("id").alias("rep"), F.min_by("w", "id").alias("w")))
    candidates = stored(_sharing_rare_shingles(with_computed(reps, "sh", shingles(F.col("w"))), min_similarity), "candidates")
    named = candidates.select(F.explode(F.array("rep_a", "rep_b")).alias("rep"))
    chosen = reps.join(named, "rep", "left_semi")
    pairs = (candidates.join(chosen.select(F.col("rep").alias("rep_a"), F.col("w").alias("wa")), "rep_a")
             .join(chosen.select(F.col("rep").alias("rep_b"), F.col("w").alias("wb")), "rep_b"))
    pairs = with_computed(with_computed(pairs, "sa", shingles(F.col("wa"))), "sb", shingles(F.col("wb")))
    similar = (pairs.select("rep_a", "rep_b",
                            (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
               .where(F.col("similarity") >= min_similarity))
    return keyed.join(reps.select("set_key", "rep"), "set_key").select("rep", "id"), similar


def duplicate_question_links(posts: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Links (a, b) that join all questions of at least ``min_similarity``, directly or through others.

    A question is linked to the lowest id with the same shingles, and only
    those lowest ids to each other, so copies never meet pair by pair.
    """
    members, similar = _similar_sets(posts, min_similarity)
    return (members.where("rep != id").select(F.col("rep").alias("a"), F.col("id").alias("b"))
            .unionByName(similar.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))))


def near_duplicate_questions(posts: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Question pairs whose shingle sets have Jaccard index >= ``min_similarity``.

    Pairs of copies are listed at similarity 1.0 within a shingle set and at
    the set pair's similarity across two sets.
    """
    members, similar = _similar_sets(posts, min_similarity)
    ma = members.select(F.col("rep").alias("rep_a"), F.col("id").alias("id_a"))
    mb = members.select(F.col("rep").alias("rep_b"), F.col("id").alias("id_b"))
    across = (similar.join(ma, "rep_a").join(mb, "rep_b")
              .select(F.least("id_a", "id_b").alias("post_a"), F.greatest("id_a", "id_b").alias("post_b"),
                      "similarity"))
    x, y = members.alias("x"), members.alias("y")
    within = (x.join(y, (F.col("x.rep") == F.col("y.rep")) & (F.col("x.id") < F.col("y.id")))
              .select(F.col("x.id").alias("post_a"), F.col("y.id").alias("post_b"),
                      F.lit(1.0).alias("similarity")))
    return (across.unionByName(within)
            .select(F.col("post_a").cast("bigint").alias("post_a"), F.col("post_b").cast("bigint").alias("post_b"),
                    "similarity"))
