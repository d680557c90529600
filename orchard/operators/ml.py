"""Matrix-factorisation recommendations and elastic-net regression with Spark MLlib."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.ratings import latest_ratings
from orchard.operators.splits import global_positions, k_fold_split, per_user_holdout
from orchard.sources.tables import staged, write_table

#: A model has a user and an item block for so many ratings, and at least ``LEAST_BLOCKS`` of each.
RATINGS_PER_BLOCK, LEAST_BLOCKS = 2_000_000, 10


def als_blocks(ratings: DataFrame) -> int:
    """How many blocks to train with: more data get more tasks, whatever the cluster."""
    return max(LEAST_BLOCKS, -(-ratings.count() // RATINGS_PER_BLOCK))


def _als(rank: int, max_iter: int, reg: float, seed: int, blocks: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
               userCol="user", itemCol="item", ratingCol="rating",
               numUserBlocks=blocks, numItemBlocks=blocks,
               implicitPrefs=False, coldStartStrategy="drop", nonnegative=False)


def _als_input(ratings: DataFrame) -> DataFrame:
    """ALS needs 32-bit ids; ids outside that range fail instead of silently wrapping."""
    return ratings.select(F.col("user_id").cast("int").alias("user"),
                          F.col("item_id").cast("int").alias("item"),
                          F.col("rating").cast("float").alias("rating"))


def train_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
              seed: int = 0, blocks: int | None = None) -> ALSModel:
    """Fit explicit-feedback ALS on ``(user_id, item_id, rating)`` rows.

    The initial factors depend on ``blocks`` (user and item blocks alike, by default as many as
    ``als_blocks`` finds right) and on nothing of the cluster: the same data and seed give the
    same model.
    """
    return _als(rank, max_iter, reg, seed, blocks or als_blocks(ratings)).fit(_als_input(ratings))


def als_recommendations(ratings: DataFrame, users: DataFrame, titles: DataFrame, k: int = 10,
                        rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 0,
                        blocks: int | None = None) -> DataFrame:
    """Top-``k`` predicted items for each requested user, with titles.

    ``recommend`` for the users in ``users`` (column ``user_id``), in order.  Items the user already
    rated may appear; unknown users give no rows.
    """
    return recommend(ratings, titles, users, k, rank, max_iter, reg, seed, blocks).orderBy("user_id", "rank")


def numbered_ids(df: DataFrame, column: str) -> DataFrame:
    """``(column, number)``: each distinct id with its place in the order of ids.

    ALS takes 32-bit ids only; numbers stay in that range for up to two billion ids, however
    large the ids themselves are.
    """
    return staged(global_positions(df.select(column).distinct(), [F.asc(column)], "number").select(column, "number"), "numbers")


def with_numbers(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """``ratings`` with each user and item id replaced by its number; other columns stay."""
    return (ratings.join(users, "user_id").withColumn("user_id", F.col("number")).drop("number")
            .join(items, "item_id").withColumn("item_id", F.col("number")).drop("number"))


def recommend(ratings: DataFrame, titles: DataFrame, wanted: DataFrame | None = None, k: int = 10, rank: int = 10,
              max_iter: int = 5, reg: float = 0.01, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """``(user_id, rank, item_id, title, score)``: ``k`` items for every user with a rating, or
    for those in ``wanted`` (column ``user_id``).

    The latest rating per user and item trains the model; ids may be of any size.  Unknown users
    give no rows.
    """
    latest = staged(latest_ratings(ratings), "latest-ratings")
    users, items = numbered_ids(latest, "user_id"), numbered_ids(latest, "item_id")
    model = train_als(with_numbers(latest, users, items), rank, max_iter, reg, seed, blocks or als_blocks(latest))
    if wanted is None:
        found = model.recommendForAllUsers(k)
    else:
        chosen = users.join(wanted.select("user_id").distinct(), "user_id", "left_semi")
        found = model.recommendForUserSubset(chosen.select(F.col("number").cast("int").alias("user")), k)
    rows = (found.select("user", F.posexplode("recommendations").alias("pos", "rec"))
            .select("user", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.item").alias("item"),
                    F.col("rec.rating").cast("double").alias("score")))
    named = items.join(titles.select("item_id", "title"), "item_id", "left").withColumnRenamed("number", "item")
    return (rows.join(named, "item").join(users.withColumnRenamed("number", "user"), "user")
            .select("user_id", "rank", "item_id", "title", "score"))


def tune_regularisation(ratings: DataFrame, out: str, candidates: tuple[float, ...] = (0.01, 0.1, 1.0), folds: int = 5,
                        rank: int = 10, max_iter: int = 5, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """``(reg, n_scored, rmse, baseline_rmse, is_chosen)`` per candidate, by cross-validation.

    Every fold is scored by a model that never saw it, where user and item both occur in that
    model's ratings.  The baseline predicts the mean of those ratings.  The model with the
    lowest error (the smaller ``reg`` among equals) is trained again on all ratings and saved
    to ``out/model``; ``out/users`` and ``out/items`` translate its ids.  Only one row of sums
    per model reaches the driver.
    """
    latest = staged(latest_ratings(ratings), "latest-ratings")
    users, items = numbered_ids(latest, "user_id"), numbered_ids(latest, "item_id")
    split = staged(with_numbers(k_fold_split(latest, folds), users, items), "folds")
    blocks = blocks or als_blocks(latest)
    sums = {reg: [0, 0.0, 0.0] for reg in candidates}
    for fold in range(1, folds + 1):
        train, test = split.filter(F.col("fold") != fold), split.filter(F.col("fold") == fold)
        mean = train.agg(F.avg("rating")).first()[0]
        if mean is None:
            continue
        for reg in candidates:
            scored = train_als(train, rank, max_iter, reg, seed, blocks).transform(_als_input(test))
            off = F.col("prediction").cast("double") - F.col("rating")
            row = scored.agg(F.count(F.lit(1)), F.sum(off * off), F.sum(F.pow(F.col("rating") - F.lit(mean), 2))).first()
            sums[reg] = [a + (b or 0) for a, b in zip(sums[reg], row)]
    rmse = {reg: (n, math.sqrt(e / n), math.sqrt(b / n)) if n else (0, None, None) for reg, (n, e, b) in sums.items()}
    chosen = min((reg for reg in candidates if rmse[reg][0]), key=lambda reg: (rmse[reg][1], reg), default=None)
    if chosen is not None:
        train_als(split, rank, max_iter, chosen, seed, blocks).write().overwrite().save(f"{out}/model")
        write_table(users, f"{out}/users")
        write_table(items, f"{out}/items")
    return ratings.sparkSession.createDataFrame([(reg, *rmse[reg], reg == chosen) for reg in candidates],
                                                "reg double, n_scored bigint, rmse double, baseline_rmse double, is_chosen boolean")


def als_training_rmse(model: ALSModel, ratings: DataFrame) -> DataFrame:
    """One row ``rmse``: the model's error over ``ratings``."""
    scored = model.transform(_als_input(ratings))
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))


def holdout_split(ratings: DataFrame, holdout: int = 10) -> DataFrame:
    """The latest rating per user and item, with ``is_test`` on each user's first ``holdout``."""
    return per_user_holdout(latest_ratings(ratings), start=1, stop=holdout)


def als_holdout_rmse(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
                     seed: int = 0, blocks: int | None = None, holdout: int = 10) -> DataFrame:
    """Train on each user's non-held-out ratings, score the first ``holdout`` of each user.

    Test rows whose user or item never occurs in training are not scored.  Returns one
    row ``(n_scored, rmse)``.
    """
    return als_split_rmse(holdout_split(ratings, holdout), rank, max_iter, reg, seed, blocks)


def als_split_rmse(split: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
                   seed: int = 0, blocks: int | None = None) -> DataFrame:
    """``(n_scored, rmse)`` of ALS trained on the rows of ``split`` without ``is_test`` and
    scored on those with it.

    Ids may be of any size.  ``split`` is read several times; pass a written table so it is
    computed once.
    """
    users, items = numbered_ids(split, "user_id"), numbered_ids(split, "item_id")
    split = staged(with_numbers(split, users, items), "numbered-split")
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    model = train_als(train, rank, max_iter, reg, seed, blocks)
    scored = model.transform(_als_input(test))
    err = F.pow(F.col("prediction").cast("double") - F.col("rating").cast("double"), 2)
    return scored.agg(F.count(F.lit(1)).alias("n_scored"),
                      F.coalesce(F.sqrt(F.avg(err)), F.lit(0.0)).alias("rmse"))


def assemble_features(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def elastic_net_predictions(train: DataFrame, test: DataFrame, feature_cols: list[str],
                            label: str = "label", reg: float = 0.3, l1_ratio: float = 0.8,
                            max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """Fit elastic-net linear regression on ``train`` and add ``prediction`` to ``test``."""
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter, tol=tol,
                          fitIntercept=True, standardization=True)
    model = lr.fit(assemble_features(train, feature_cols))
    return model.transform(assemble_features(test, feature_cols)).drop("features")


def regression_error(predictions: DataFrame, label: str = "label") -> float:
    """Root mean squared error of a prediction table (an evaluation helper for callers)."""
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse").evaluate(predictions)
