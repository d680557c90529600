"""Recommendation and regression jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ml as ops
from orchard.operators.splits import train_test_split
from orchard.plans._io import table, written
from orchard.plans.ratings import _ratings
from orchard.session import staging_path

SEED = 0
REQUESTED_USERS = (1, 2, 3)


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return als_recommendations_for(spark, data_dir, REQUESTED_USERS)


def als_recommendations_for(spark: SparkSession, data_dir: str, user_ids: Iterable[int]) -> DataFrame:
    """Top ten items for the given users."""
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id bigint")
    return ops.als_recommendations(_ratings(spark, data_dir), users, table(spark, data_dir, "titles"),
                                   k=10, rank=10, max_iter=5, reg=0.01, seed=SEED)


def recommend(spark: SparkSession, data_dir: str, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Top ten items for the given users, by default for every user with a rating."""
    users = None if user_ids is None else spark.createDataFrame([(u,) for u in user_ids], "user_id bigint")
    return ops.recommend(_ratings(spark, data_dir), table(spark, data_dir, "titles"), users, seed=SEED)


def als_recommendations_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend(spark, data_dir)


def tune_regularisation(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Compare regularisations and save the best model with its id tables under ``out``."""
    return ops.tune_regularisation(_ratings(spark, data_dir), out, seed=SEED)


def recommender_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tune_regularisation`` with a model that lasts as long as the session."""
    return tune_regularisation(spark, data_dir, staging_path(spark, "recommender"))


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-user hold-out split once, then train on it and score its test rows."""
    split = written(ops.holdout_split(_ratings(spark, data_dir), holdout=10), "als-holdout-split")
    return ops.als_split_rmse(split, rank=10, max_iter=5, reg=0.01, seed=SEED)


def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    points = table(spark, data_dir, "regression_points").select("point_id", "label", "x")
    split = train_test_split(points, "point_id", train_fraction=0.5, seed=SEED)
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    predicted = ops.elastic_net_predictions(train, test, ["x"], label="label", reg=0.3, l1_ratio=0.8,
                                            max_iter=100, tol=1e-6)
    return predicted.select("point_id", "label", "x", F.col("prediction").cast("double"))


# The one-feature elastic-net solution in closed form over the training half.
LINEAR_REGRESSION_PREDICTIONS_SQL = """
WITH split AS (
  SELECT point_id, label, x,
         CAST(('0x' || substr(md5(CAST(point_id AS VARCHAR) || ':0'), 1, 8)) AS BIGINT) >= 2147483648 AS is_test
  FROM regression_points),
stats AS (
  SELECT corr(x, label) AS r, stddev_pop(x) AS sx, stddev_pop(label) AS sy, avg(x) AS mx, avg(label) AS my
  FROM split WHERE NOT is_test),
coef AS (
  SELECT sign(r) * greatest(abs(r) - 0.3 * 0.8 / sy, 0) / (1 + 0.3 * (1 - 0.8) / sy) * sy / sx AS slope, mx, my
  FROM stats)
SELECT point_id, label, x, (my - slope * mx) + slope * x AS prediction
FROM split, coef WHERE is_test
"""
