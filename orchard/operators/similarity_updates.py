"""Keeping a saved item similarity table up to date without recomputing it.

The saved table holds, besides score and co-rater count, the three sums that the score is made of.
New ratings change these sums only for pairs that hold a re-rated or newly rated item of the same
user, so an update joins the changed ratings with those users' other ratings and adds the
differences.  All sums are of whole numbers, so the table equals a full computation exactly.
The new version is written in one pass over the saved pairs, and keeps beside every pair that the
update touched what it was before, so the report is read from it without another join.

Every update writes a new version of both tables under the folder and then records it; a run that
fails half-way leaves the last recorded version in force, and its successor writes over the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.ratings import latest_ratings
from orchard.operators.similarity import cosine, item_pair_sums, room_for_pairs
from orchard.sources.tables import read_if_present, staged, write_table

SUMS = ("sxy", "sxx", "syy", "num_pairs")


def _scored(sums: DataFrame) -> DataFrame:
    return sums.withColumn("score", cosine(*(F.col(name).cast("double") for name in SUMS[:3])))


def _record(spark: SparkSession, folder: str, version: int, ratings: DataFrame, pairs: DataFrame) -> None:
    write_table(ratings, f"{folder}/ratings/version={version}")
    # Sorted files let a search for one item skip most of the table; an order across files would cost another shuffle.
    write_table(_scored(pairs).sortWithinPartitions("item1", "item2"), f"{folder}/pairs/version={version}")
    write_table(spark.range(version, version + 1).toDF("version").coalesce(1), f"{folder}/versions", "append" if version else "errorifexists")


def saved_version(spark: SparkSession, folder: str) -> int | None:
    """The latest version of the saved table; None if ``folder`` has none."""
    versions = read_if_present(spark, f"{folder}/versions", "version long")
    return versions.agg(F.max("version")).first()[0]


def start_similarities(ratings: DataFrame, folder: str) -> None:
    """Compute the pair table of ``ratings`` and save it, with the ratings in force, in a new ``folder``."""
    one = staged(latest_ratings(ratings), "ratings")
    with room_for_pairs(one):
        _record(ratings.sparkSession, folder, 0, one, item_pair_sums(one))


def saved_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """The saved table in its latest version: ``(item1, item2, score, num_pairs)``."""
    return spark.read.parquet(f"{folder}/pairs/version={saved_version(spark, folder)}").select("item1", "item2", "score", "num_pairs")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What the changed ratings add to the sums of each pair: ``(item1, item2, sxy, sxx, syy, num_pairs)``.

    A pair of which both items changed is taken from the side of the smaller item only.
    """
    old = before.select("user_id", "item_id", F.col("rating").cast("long").alias("old"))
    rated = staged(after.select("user_id", "item_id", F.col("rating").cast("long").alias("new")).join(old, ["user_id", "item_id"], "left")
                   .withColumn("changed", ~F.col("new").eqNullSafe(F.col("old"))), "rated")
    changed = rated.filter("changed")
    theirs = rated.join(changed.select("user_id").distinct(), "user_id", "left_semi")
    mine = changed.select("user_id", F.col("item_id").alias("item"), F.struct("item_id", "new", "old").alias("a"))
    pairs = (mine.join(theirs.select("user_id", "item_id", "changed", F.struct("item_id", "new", "old").alias("b")), "user_id")
             .filter("item <> item_id and (not changed or item < item_id)")
             .select(F.when(F.col("item") < F.col("item_id"), F.struct(F.col("a").alias("x"), F.col("b").alias("y")))
                     .otherwise(F.struct(F.col("b").alias("x"), F.col("a").alias("y"))).alias("p")))
    both = F.col("p.x.old").isNotNull() & F.col("p.y.old").isNotNull()

    def gained(one: str, other: str) -> Column:
        product = lambda time: F.col(f"p.{one}.{time}") * F.col(f"p.{other}.{time}")
        return F.sum(product("new") - F.when(both, product("old")).otherwise(0))

    return (pairs.groupBy(F.col("p.x.item_id").alias("item1"), F.col("p.y.item_id").alias("item2"))
            .agg(gained("x", "y").alias("sxy"), gained("x", "x").alias("sxx"), gained("y", "y").alias("syy"),
                 F.sum(F.when(both, 0).otherwise(1)).alias("num_pairs")))


def update_similarities(ratings: DataFrame, folder: str) -> DataFrame:
    """Add new ratings to a saved table and report every pair that they touch.

    ``(item1, item2, old_score, old_num_pairs, score, num_pairs)``: pairs that some user rated both
    items of and whose rating of one of them is new or has another value now.  The old score is
    null, with 0 co-raters, if the pair did not exist.  Ratings may arrive in any order and repeat:
    for a user and item the latest one counts, as everywhere.
    """
    spark = ratings.sparkSession
    version = saved_version(spark, folder)
    before = spark.read.parquet(f"{folder}/ratings/version={version}")
    pairs = spark.read.parquet(f"{folder}/pairs/version={version}")
    columns = ["user_id", "item_id", "rating", "ts"]
    after = staged(latest_ratings(before.select(columns).unionByName(ratings.select(columns))), "ratings")
    with room_for_pairs(after):
        old, gained = pairs.select("item1", "item2", *SUMS).alias("old"), _changes(before, after).alias("gained")
        none, touched = F.lit(0).cast("long"), F.col("gained.num_pairs").isNotNull()
        _record(spark, folder, version + 1, after, old.join(gained, ["item1", "item2"], "full").select(
            "item1", "item2", *((F.coalesce(f"old.{name}", none) + F.coalesce(f"gained.{name}", none)).alias(name) for name in SUMS),
            F.when(touched, cosine(*(F.col(f"old.{name}").cast("double") for name in SUMS[:3]))).alias("old_score"),
            F.when(touched, F.coalesce("old.num_pairs", none)).alias("old_num_pairs")))
    return (spark.read.parquet(f"{folder}/pairs/version={version + 1}").filter("old_num_pairs is not null")
            .select("item1", "item2", "old_score", "old_num_pairs", "score", "num_pairs"))
