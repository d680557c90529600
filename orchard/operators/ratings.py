"""Rating statistics: histograms, popularity, top items and the one-rating-per-pair rule."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.numeric import ratio_rounded
from orchard.sources.tables import staged

# Offsets packing a bigint ts (null lowest) and an int rating into one exact decimal key.
_TS_OFFSET = Decimal(2 ** 63 + 1)
_RATING_OFFSET = Decimal(2 ** 31)
_RATING_SPAN = Decimal(2 ** 32)


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per ``(user_id, item_id)``: the latest ``ts`` wins, a null ``ts`` is the
    oldest, and among equal ``ts`` the highest rating wins.

    A hash aggregate with a map-side partial step.  ``max(ts)`` is the winning ``ts``
    (null only when every ``ts`` is null); the winning rating comes from ``max`` over one
    exact ``decimal(38,0)`` key ordering rows by ``ts`` (null lowest), then rating.  Both
    buffers are fixed-width, unlike a struct, so no sort-based aggregation is needed.
    """
    dec = "decimal(38,0)"
    ts_rank = F.coalesce(F.col("ts").cast(dec) + F.lit(_TS_OFFSET), F.lit(Decimal(0))).cast(dec)
    key = (ts_rank * F.lit(_RATING_SPAN) + (F.col("rating").cast(dec) + F.lit(_RATING_OFFSET))).cast(dec)
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.max(key).alias("_key"), F.max("ts").alias("ts"))
            .select("user_id", "item_id",
                    (F.pmod(F.col("_key"), F.lit(_RATING_SPAN)) - F.lit(_RATING_OFFSET)).cast("int").alias("rating"),
                    "ts"))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of rating rows per rating value, ordered by value."""
    return (ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def item_counts(ratings: DataFrame) -> DataFrame:
    """Unordered ``(item_id, n)``: rating rows per item, repeats included."""
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Rating rows per item, least rated first (ties by item id)."""
    return item_counts(ratings).orderBy("n", "item_id")


def item_popularity_with_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Rating count per item with its catalogue title (null when unknown), least rated first.

    Items are counted first, so the join sees one row per item; the planner broadcasts
    the catalogue only when its measured size is under the broadcast threshold.
    """
    names = titles.select("item_id", "title")
    return (item_counts(ratings).join(names, "item_id", "left")
            .select("item_id", "title", "n")
            .orderBy("n", "item_id"))


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated items, ties by smaller item id (a top-k, not a full sort)."""
    return item_counts(ratings).orderBy(F.desc("n"), "item_id").limit(k)


def genre_charts(ratings: DataFrame, titles: DataFrame, k: int = 10, weight: int = 25) -> DataFrame:
    """``(genre, rank, item_id, title, n_ratings, score)``: the ``k`` best-rated items of every genre.

    A score is the mean of an item's ratings and of ``weight`` imagined ones that all equal the mean
    over every item, so a handful of ratings moves it little.  Each user counts once an item.
    Ties go to the item with more ratings, then to the smaller id.
    """
    items = staged(latest_ratings(ratings).groupBy("item_id")
                   .agg(F.sum(F.col("rating").cast("bigint")).alias("s"), F.count(F.lit(1)).alias("n_ratings")), "item-sums")
    total = items.agg(F.coalesce(F.sum("s"), F.lit(0)).alias("s"), F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n")).first()
    score = ratio_rounded(F.col("s") * F.lit(Decimal(total.n)) + F.lit(Decimal(weight * total.s)),
                          (F.col("n_ratings") + weight) * F.lit(Decimal(total.n)), 6)
    genre = F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre")
    listed = items.withColumn("score", score).join(titles.select("item_id", "title", genre).filter("genre <> ''"), "item_id")
    best = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("n_ratings"), "item_id")
    return (listed.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("genre", "rank", "item_id", "title", "n_ratings", "score"))
