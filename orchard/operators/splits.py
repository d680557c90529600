"""Evaluation splits: per-user hold-out, contiguous k-fold and a keyed random split.

None of them uses an unpartitioned window over the fact table.  Global positions come
from a distributed range sort plus per-partition offsets; per-user positions are only
given to the few rows of each user that can be test rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import ensure_checkpoint_dir


def _rating_order() -> list[Column]:
    """A user's rows in time order (null ``ts`` last), then by item and rating."""
    return [F.asc_nulls_last("ts"), F.asc("item_id"), F.asc("rating")]


def global_positions(df: DataFrame, order: list[Column], col: str = "pos") -> DataFrame:
    """Add ``col``, the 1-based position of each row in ``order``, and ``_total``, the row count.

    The rows are range-partitioned and sorted by Spark; each row is tagged with its
    partition and its index inside it, and the tagged rows are checkpointed so the layout
    is fixed.  The per-partition counts (one row per partition, so their size is bounded
    by the partition count) are turned into offsets and broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
                            F.sum("_cnt").over(every).alias("_total"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(col, F.col("_off") + F.col("_idx") + 1)
            .drop("_part", "_idx", "_off"))


def k_fold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Assign each row to one of ``k`` contiguous folds of the order ``ts`` (nulls last),
    ``user_id``, ``item_id``, ``rating``.

    The first ``N mod k`` folds hold ``ceil(N/k)`` rows, the others ``floor(N/k)``.
    """
    order = [F.asc_nulls_last("ts"), F.asc("user_id"), F.asc("item_id"), F.asc("rating")]
    numbered = global_positions(ratings.select("user_id", "item_id", "rating", "ts"), order)
    n, pos = F.col("_total"), F.col("pos")
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    fold = (F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((pos - big - 1) / F.nullif(q, F.lit(0))) + 1))
    return numbered.select("user_id", "item_id", "rating", "ts", fold.cast("int").alias("fold"))


def per_user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Mark each user's rows numbered ``start``..``stop`` (order: ``ts`` nulls last,
    ``item_id``, ``rating``) as test rows; all others train.  With ``max_test > 0`` only the
    first ``max_test`` test rows in the order ``user_id``, position stay test.

    Each task passes on at most ``stop`` rows a user for the numbering, so a very active user
    is no burden.  The test rows found are then counted together with all rows, by all
    columns: of ``n`` equal rows, as many are marked as there are equal test rows.
    """
    rows = ratings.select("user_id", "item_id", "rating", "ts")
    number = F.row_number().over(Window.partitionBy("user_id").orderBy(*_rating_order()))
    tests = rows.withColumn("_number", number).filter((F.col("_number") <= stop) & (F.col("_number") >= start))
    if max_test > 0:
        tests = global_positions(tests, [F.asc("user_id"), F.asc("_number")], "_rank").filter(F.col("_rank") <= max_test)
    counted = (rows.withColumns({"_row": F.lit(1), "_test": F.lit(0)})
               .unionByName(tests.select(*rows.columns, F.lit(0).alias("_row"), F.lit(1).alias("_test")))
               .groupBy(*rows.columns).agg(F.sum("_row").alias("_rows"), F.sum("_test").alias("_tests")))
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_rows")))
            .select(*rows.columns, (F.col("_copy") <= F.col("_tests")).alias("is_test")))


def hash_bucket(key: Column, seed: int) -> Column:
    """A uniform 32-bit bucket of ``key`` and ``seed`` from the first 8 hex digits of md5.

    Depends only on the key and seed, so it is independent of partitioning and order.
    """
    text = F.concat(key.cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def train_test_split(df: DataFrame, key: str, train_fraction: float = 0.5, seed: int = 0) -> DataFrame:
    """Add ``is_test``: a row is test when its key's hash bucket falls above the training share."""
    cut = int(train_fraction * 2 ** 32)
    return df.withColumn("is_test", hash_bucket(F.col(key), seed) >= F.lit(cut))
