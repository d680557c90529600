"""Rating-statistics jobs over the ``ratings`` and ``titles`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import ratings as ops
from orchard.plans._io import table
from orchard.sources.text import RATING_SCHEMA


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings table read with its declared schema (no inference)."""
    return spark.read.schema(RATING_SCHEMA).parquet(f"{data_dir.rstrip('/')}/ratings.parquet")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rating_histogram(_ratings(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_popularity(_ratings(spark, data_dir))


def item_popularity_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_popularity_with_titles(_ratings(spark, data_dir), table(spark, data_dir, "titles"))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_items(_ratings(spark, data_dir), k=10)


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated items of every genre; few ratings count little."""
    return ops.genre_charts(_ratings(spark, data_dir), table(spark, data_dir, "titles"))


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating
"""

ITEM_POPULARITY_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n, item_id
"""

ITEM_POPULARITY_WITH_TITLES_SQL = """
SELECT c.item_id, t.title, c.n
FROM (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id) c
LEFT JOIN titles t ON t.item_id = c.item_id
ORDER BY c.n, c.item_id
"""

TOP_ITEMS_SQL = """
SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id ORDER BY n DESC, item_id LIMIT 10
"""

GENRE_CHARTS_SQL = """
WITH one AS (
  SELECT item_id, rating FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1),
items AS (
  SELECT item_id, count(*) AS n_ratings, round((sum(rating) + 25 * (SELECT avg(rating) FROM one)) / (count(*) + 25), 6) AS score
  FROM one GROUP BY item_id),
listed AS (SELECT DISTINCT item_id, title, unnest(string_split(genres, '|')) AS genre FROM titles)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, n_ratings DESC, item_id) AS rank, item_id, title, n_ratings, score
FROM items JOIN listed USING (item_id) WHERE genre <> '' QUALIFY rank <= 10
"""
