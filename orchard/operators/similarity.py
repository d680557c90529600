"""Item-to-item cosine similarity over co-raters.

For items ``a < b`` and the users who rated both, with ``x`` their rating of ``a`` and
``y`` of ``b``: ``score = sum(xy) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))``, sums over those
co-raters only (no mean-centring), null when the denominator is 0.

The full table is a self-join on user: work grows with the sum over users of their
rating count squared.  The join shuffles on ``user_id``; adaptive execution splits the
partition of a heavy user into several tasks (skew join), and the per-pair sums are
combined map-side before the shuffle on the item pair.  Looking up the matches of a
single item does not build the pair table at all: it joins that item's raters with their
other ratings, which costs one pass over the ratings.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.ratings import item_counts, latest_ratings
from orchard.sources.tables import shuffled_over

#: Pairs that one task adds up or sorts.  That takes about 250 MB, which each core of a small executor has.
PAIRS_PER_TASK = 1_000_000


def co_rated_pairs(ratings: DataFrame) -> DataFrame:
    """``(user_id, item1, item2, rating1, rating2)`` for every user and item pair ``item1 < item2``.

    Expects one rating per user and item (see ``latest_ratings``).  The join is a
    sort-merge join on ``user_id`` whatever the input size: each task then emits the pairs
    of a set of whole users, so the per-pair partial sums in the same task combine them
    before the shuffle.  Broadcasting one side instead would let every task see every
    user and ship almost every pair from every task.

    A user with more than ``PAIRS_PER_TASK`` pairs is joined in parts: each part has some of the
    user's ratings as ``item1`` and all of them as ``item2``.  The table of such users is broadcast;
    it has a row per ``PAIRS_PER_TASK`` pairs at most.
    """
    n = F.count(F.lit(1)).cast("double")
    heavy = (ratings.groupBy("user_id").agg(F.ceil(n * n / 2 / PAIRS_PER_TASK).cast("int").alias("parts"))
             .filter("parts > 1"))
    split = ratings.join(F.broadcast(heavy), "user_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    a = split.select("user_id", F.pmod(F.xxhash64("item_id"), "parts").cast("int").alias("part"),
                     F.col("item_id").alias("item1"), F.col("rating").alias("rating1"))
    b = split.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.col("item_id").alias("item2"), F.col("rating").alias("rating2"))
    return a.hint("merge").join(b, ["user_id", "part"]).filter(F.col("item1") < F.col("item2")).drop("part")


def pair_partitions(one: DataFrame) -> int:
    """How many partitions keep a task to ``PAIRS_PER_TASK`` item pairs; expects one rating per user and item.

    One is enough where so few items are rated that all their pairs fit a task.
    """
    items = one.agg(F.approx_count_distinct("item_id")).first()[0]
    if items * (items - 1) / 2 <= PAIRS_PER_TASK:
        return 1
    users = one.filter("user_id is not null").groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # Ratings count, too: users with a single one make no pairs, but are joined.
    total = users.agg(F.sum(F.col("n") * (F.col("n") + 1) / 2)).first()[0]
    return math.ceil((total or 0) / PAIRS_PER_TASK)


def room_for_pairs(one: DataFrame) -> AbstractContextManager[None]:
    """Within this block, queries over the item pairs of ``one`` are dealt over enough tasks for the pairs.

    Few ratings make many pairs, so tasks sized by the ratings they read would hold too many.
    """
    partitions, spark = pair_partitions(one), one.sparkSession
    return shuffled_over(spark, max(partitions, spark.sparkContext.defaultParallelism)) if partitions > 1 else nullcontext()


def cosine(sxy: F.Column, sxx: F.Column, syy: F.Column) -> F.Column:
    """The cosine from its three sums, null where a rating vector has no length."""
    denom = F.sqrt(sxx) * F.sqrt(syy)
    return F.when(denom != 0, sxy / denom)


def _pair_sums(x: F.Column, y: F.Column):
    return (F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"),
            F.count(F.lit(1)).alias("num_pairs"))


def item_pair_sums(one: DataFrame) -> DataFrame:
    """``(item1, item2, sxy, sxx, syy, num_pairs)`` over co-raters; expects one rating per user and item."""
    pairs = co_rated_pairs(one.select("user_id", "item_id", F.col("rating").cast("bigint").alias("rating")))
    return pairs.groupBy("item1", "item2").agg(*_pair_sums(F.col("rating1"), F.col("rating2")))


def item_cosine_similarity(ratings: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(item1, item2, score, num_pairs)`` for every item pair with at least one co-rater.

    With ``dedupe`` the latest rating per user and item is kept first.
    """
    sums = item_pair_sums(latest_ratings(ratings) if dedupe else ratings)
    return sums.select("item1", "item2", cosine(*(F.col(name).cast("double") for name in ("sxy", "sxx", "syy"))).alias("score"), "num_pairs")


def save_similarities(sims: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a similarity table ordered by item pair (range-partitioned, sorted files)."""
    sims.orderBy("item1", "item2").write.mode("overwrite").format(fmt).save(path)


def _of_users(ratings: DataFrame, users: DataFrame, dedupe: bool) -> DataFrame:
    """The ratings of ``users`` only, so that no other rating is shuffled to find the latest."""
    theirs = ratings.join(users, "user_id", "left_semi")
    one = latest_ratings(theirs) if dedupe else theirs
    return one.select("user_id", "item_id", F.col("rating").cast("bigint").alias("rating"))


def saved_matches(similarities: DataFrame, item_id: int) -> DataFrame:
    """``item_matches`` of one item from a saved similarity table."""
    has = (F.col("item1") == F.lit(item_id)) | (F.col("item2") == F.lit(item_id))
    other = F.when(F.col("item1") == F.lit(item_id), F.col("item2")).otherwise(F.col("item1"))
    return similarities.filter(has).select(other.alias("other_id"), "score", "num_pairs")


def item_matches(ratings: DataFrame, item_id: int, dedupe: bool = True) -> DataFrame:
    """Cosine score and co-rater count of ``item_id`` with every co-rated item.

    Returns ``(other_id, score, num_pairs)``; the same values as the rows of the full
    table holding ``item_id`` on either side, without building that table.
    """
    raters = ratings.filter(F.col("item_id") == F.lit(item_id)).select("user_id").distinct()
    one = _of_users(ratings, raters, dedupe)
    raters = one.filter(F.col("item_id") == F.lit(item_id)).select("user_id", F.col("rating").alias("x"))
    others = one.filter(F.col("item_id") != F.lit(item_id)).select(
        "user_id", F.col("item_id").alias("other_id"), F.col("rating").alias("y"))
    return (raters.join(others, "user_id")
            .groupBy("other_id").agg(*_pair_sums(F.col("x"), F.col("y")))
            .select("other_id",
                    cosine(F.col("sxy").cast("double"), F.col("sxx").cast("double"),
                            F.col("syy").cast("double")).alias("score"),
                    "num_pairs"))


def similar_items(ratings: DataFrame, titles: DataFrame, item_id: int, score_above: float = 0.97,
                  pairs_above: int = 50, k: int = 10, dedupe: bool = True) -> DataFrame:
    """The ``k`` items most similar to ``item_id`` with both thresholds strict, with titles.

    Best first by score, then co-rater count, then item id.  Zero rows is a valid answer.
    """
    return best_matches(item_matches(ratings, item_id, dedupe), titles, score_above, pairs_above, k)


def best_matches(matches: DataFrame, titles: DataFrame, score_above: float = 0.97, pairs_above: int = 50,
                 k: int = 10) -> DataFrame:
    """The ``k`` best of ``item_matches`` or ``saved_matches`` above both thresholds, with titles."""
    best = (matches
            .filter((F.col("score") > F.lit(score_above)) & (F.col("num_pairs") > F.lit(pairs_above)))
            .orderBy(F.desc("score"), F.desc("num_pairs"), "other_id").limit(k))
    names = titles.select(F.col("item_id").alias("other_id"), "title")
    return (best.join(names, "other_id", "left")
            .select(F.col("other_id").alias("item_id"), "title", "score", "num_pairs")
            .orderBy(F.desc("score"), F.desc("num_pairs"), "item_id"))


def matches_of_every_item(similarities: DataFrame, titles: DataFrame, score_above: float = 0.97, pairs_above: int = 50,
                          k: int = 10) -> DataFrame:
    """``(item_id, rank, match_id, match_title, score, num_pairs)``: the ``k`` best matches of
    each item in a saved similarity table.

    Scores are rounded to 10 decimals first, so equal ratings give equal scores.  Both
    thresholds are strict; better means score, then co-raters, then the smaller id.
    """
    good = (similarities.withColumn("score", F.round("score", 10))
            .filter((F.col("score") > F.lit(score_above)) & (F.col("num_pairs") > F.lit(pairs_above))))
    sides = F.array(F.struct(F.col("item1").alias("item_id"), F.col("item2").alias("match_id")),
                    F.struct(F.col("item2").alias("item_id"), F.col("item1").alias("match_id")))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.desc("num_pairs"), "match_id")
    ranked = (good.select(F.inline(sides), "score", "num_pairs")
              .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
    names = titles.select(F.col("item_id").alias("match_id"), F.col("title").alias("match_title"))
    return ranked.join(names, "match_id", "left").select("item_id", "rank", "match_id", "match_title", "score", "num_pairs")


def item_matches_among(ratings: DataFrame, query_items: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(query_id, other_id, score, num_pairs)`` for each item of ``query_items(item_id)``.

    Like ``item_matches`` for items that are only known as a table, such as the result
    of a ranking.  ``query_items`` must be size-bounded (for example by a ``limit``); it
    is broadcast to pick the query items' raters, and only those users' other ratings are
    joined, so the pair table is never built.
    """
    queries = F.broadcast(query_items.select(F.col("item_id").alias("query_id")).distinct())
    raters = ratings.join(queries, ratings["item_id"] == queries["query_id"], "left_semi").select("user_id").distinct()
    one = _of_users(ratings, raters, dedupe)
    raters = (one.join(queries, one["item_id"] == queries["query_id"])
              .select("user_id", "query_id", F.col("rating").alias("x")))
    others = one.select("user_id", F.col("item_id").alias("other_id"), F.col("rating").alias("y"))
    return (raters.join(others, "user_id")
            .filter(F.col("other_id") != F.col("query_id"))
            .groupBy("query_id", "other_id").agg(*_pair_sums(F.col("x"), F.col("y")))
            .select("query_id", "other_id",
                    cosine(F.col("sxy").cast("double"), F.col("sxx").cast("double"),
                            F.col("syy").cast("double")).alias("score"),
                    "num_pairs"))


def similar_items_to_most_rated(ratings: DataFrame, titles: DataFrame, score_above: float = 0.97,
                                pairs_above: int = 50, k: int = 10, dedupe: bool = True) -> DataFrame:
    """``similar_items`` for the item with the most rating rows (ties: smaller id).

    The item is found by a distributed count and a top-1, and stays a one-row table that
    the match search broadcasts; nothing passes through the driver.  Returns
    ``(query_id, item_id, title, score, num_pairs)``, best first.
    """
    top = item_counts(ratings).orderBy(F.desc("n"), "item_id").limit(1).select("item_id")
    order = [F.desc("score"), F.desc("num_pairs"), "other_id"]
    best = (item_matches_among(ratings, top, dedupe)
            .filter((F.col("score") > F.lit(score_above)) & (F.col("num_pairs") > F.lit(pairs_above)))
            .orderBy(*order).limit(k))
    names = titles.select(F.col("item_id").alias("other_id"), "title")
    return (best.join(names, "other_id", "left")
            .select("query_id", F.col("other_id").alias("item_id"), "title", "score", "num_pairs")
            .orderBy(F.desc("score"), F.desc("num_pairs"), "item_id"))
