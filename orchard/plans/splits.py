"""Evaluation-split jobs over ``ratings`` and ``regression_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import splits as ops
from orchard.plans._io import table
from orchard.plans.ratings import _ratings


def per_user_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.per_user_holdout(_ratings(spark, data_dir), start=1, stop=10, max_test=0)


def k_fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.k_fold_split(_ratings(spark, data_dir), k=5)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    points = table(spark, data_dir, "regression_points").select("point_id", "label", "x")
    return ops.train_test_split(points, "point_id", train_fraction=0.5, seed=0)


PER_USER_HOLDOUT_SQL = """
SELECT user_id, item_id, rating, ts,
       row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, item_id, rating) BETWEEN 1 AND 10 AS is_test
FROM ratings
"""

K_FOLD_SPLIT_SQL = """
WITH total AS (SELECT count(*) AS n FROM ratings),
ordered AS (SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, user_id, item_id, rating) AS pos FROM ratings)
SELECT user_id, item_id, rating, ts,
       CAST(CASE WHEN pos <= (n % 5) * (n // 5 + 1) THEN (pos - 1) // (n // 5 + 1) + 1
                 ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1) - 1) // (n // 5) + 1 END AS INTEGER) AS fold
FROM ordered, total
"""

# a row is test when the first 8 hex digits of md5('<point_id>:<seed>') reach half of 2^32
TRAIN_TEST_SPLIT_SQL = """
SELECT point_id, label, x,
       CAST(('0x' || substr(md5(CAST(point_id AS VARCHAR) || ':0'), 1, 8)) AS BIGINT) >= 2147483648 AS is_test
FROM regression_points
"""
