"""Item-similarity jobs over ``ratings`` and ``titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from orchard.operators import similarity as ops
from orchard.operators import similarity_updates as updates
from orchard.operators.ratings import latest_ratings
from orchard.plans._io import table, written
from orchard.plans.ratings import _ratings
from orchard.session import staging_path
from orchard.sources.tables import staged

QUERY_ITEM = 1
#: 1 December 2020, UTC: ratings from then on are the month's new ones.
NEW_SINCE = 1606780800


def item_similarity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full pair table, ordered by ``item1, item2``, and return it."""
    one = staged(latest_ratings(_ratings(spark, data_dir)), "ratings")
    with ops.room_for_pairs(one):
        return written(ops.item_cosine_similarity(one, dedupe=False), "item-similarity", order=["item1", "item2"])


def similar_items_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's ten best matches, listed from the written pair table."""
    return ops.matches_of_every_item(item_similarity_table(spark, data_dir), table(spark, data_dir, "titles"))


def saved_similar_items(spark: SparkSession, data_dir: str, pairs: str, item_id: int, score_above: float = 0.97,
                        pairs_above: int = 50, k: int = 10) -> DataFrame:
    """Best matches of ``item_id`` from a pair table saved at ``pairs``, without the ratings."""
    matches = ops.saved_matches(spark.read.parquet(pairs), item_id)
    return ops.best_matches(matches, table(spark, data_dir, "titles"), score_above, pairs_above, k)


def similar_items_for(spark: SparkSession, data_dir: str, item_id: int, score_above: float = 0.97,
                      pairs_above: int = 50, k: int = 10) -> DataFrame:
    """Best matches of ``item_id`` with titles (the standalone entry point's job)."""
    return ops.similar_items(_ratings(spark, data_dir), table(spark, data_dir, "titles"), item_id,
                             score_above=score_above, pairs_above=pairs_above, k=k)


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_items_for(spark, data_dir, QUERY_ITEM)


def similar_items_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best matches of the most-rated item, with the default thresholds."""
    return ops.similar_items_to_most_rated(_ratings(spark, data_dir), table(spark, data_dir, "titles"))


def similar_items_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster variant: more than a thousand co-raters, fifty best matches."""
    return similar_items_for(spark, data_dir, QUERY_ITEM, score_above=0.97, pairs_above=1000, k=50)


def refresh_saved(spark: SparkSession, ratings: str, saved: str) -> DataFrame:
    """Add the ratings at a path to the pair table saved in ``saved`` and report the pairs they change.

    If nothing is saved there yet, the table is started with no ratings, so every pair is reported.
    """
    new = spark.read.parquet(ratings).select("user_id", "item_id", "rating", "ts")
    if updates.saved_version(spark, saved) is None:
        updates.start_similarities(new.limit(0), saved)
    return updates.update_similarities(new, saved)


def similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pair table of the ratings before ``NEW_SINCE``, add the later ones and report the pairs they touch."""
    ratings, folder = _ratings(spark, data_dir), staging_path(spark, "similarities")
    new = F.coalesce(F.col("ts") >= NEW_SINCE, F.lit(False))
    updates.start_similarities(ratings.filter(~new), folder)
    return updates.update_similarities(ratings.filter(new), folder)


_PAIRS = """
WITH latest AS (
  SELECT user_id, item_id, CAST(rating AS BIGINT) AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings) WHERE rn = 1),
sums AS (
  SELECT a.item_id AS item1, b.item_id AS item2,
         sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy,
         count(*) AS num_pairs
  FROM latest a JOIN latest b ON a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY a.item_id, b.item_id),
sims AS (
  SELECT item1, item2,
         CASE WHEN sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE)) <> 0
              THEN CAST(sxy AS DOUBLE) / (sqrt(CAST(sxx AS DOUBLE)) * sqrt(CAST(syy AS DOUBLE))) END AS score,
         num_pairs
  FROM sums)
"""

ITEM_SIMILARITY_TABLE_SQL = _PAIRS + "SELECT item1, item2, score, num_pairs FROM sims ORDER BY item1, item2"


def _similar_sql(item_id: int, score_above: float, pairs_above: int, k: int) -> str:
    return _PAIRS + f"""
, matches AS (
  SELECT CASE WHEN item1 = {item_id} THEN item2 ELSE item1 END AS item_id, score, num_pairs
  FROM sims WHERE (item1 = {item_id} OR item2 = {item_id}) AND score > {score_above} AND num_pairs > {pairs_above})
SELECT m.item_id, t.title, m.score, m.num_pairs
FROM matches m LEFT JOIN titles t ON t.item_id = m.item_id
ORDER BY m.score DESC, m.num_pairs DESC, m.item_id LIMIT {k}
"""


SIMILAR_ITEMS_SQL = _similar_sql(QUERY_ITEM, 0.97, 50, 10)

SIMILAR_ITEMS_CLUSTER_SQL = _similar_sql(QUERY_ITEM, 0.97, 1000, 50)

SIMILAR_ITEMS_MOST_RATED_SQL = _PAIRS + """
, top AS (SELECT item_id FROM ratings GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
matches AS (
  SELECT top.item_id AS query_id, CASE WHEN item1 = top.item_id THEN item2 ELSE item1 END AS item_id,
         score, num_pairs
  FROM sims, top
  WHERE (item1 = top.item_id OR item2 = top.item_id) AND score > 0.97 AND num_pairs > 50)
SELECT m.query_id, m.item_id, t.title, m.score, m.num_pairs
FROM matches m LEFT JOIN titles t ON t.item_id = m.item_id
ORDER BY m.score DESC, m.num_pairs DESC, m.item_id LIMIT 10
"""

SIMILAR_ITEMS_CATALOGUE_SQL = _PAIRS + """
, good AS (SELECT item1, item2, round(score, 10) AS score, num_pairs FROM sims
           WHERE round(score, 10) > 0.97 AND num_pairs > 50),
  ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, num_pairs DESC, match_id) AS INTEGER) AS rank
    FROM (SELECT item1 AS item_id, item2 AS match_id, score, num_pairs FROM good
          UNION ALL SELECT item2, item1, score, num_pairs FROM good))
SELECT r.item_id, r.rank, r.match_id, t.title AS match_title, r.score, r.num_pairs
FROM ranked r LEFT JOIN titles t ON t.item_id = r.match_id WHERE rank <= 10
"""

_VERSIONS = " UNION ALL ".join(f"""
  SELECT '{name}' AS version, user_id, item_id, CAST(rating AS BIGINT) AS rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
    FROM ratings WHERE {rows}) WHERE rn = 1""" for name, rows in (("old", f"ts IS NULL OR ts < {NEW_SINCE}"), ("new", "true")))

SIMILARITY_REFRESH_SQL = f"""
WITH rated AS ({_VERSIONS}),
touched AS (
  SELECT n.user_id, n.item_id, o.rating IS DISTINCT FROM n.rating AS changed
  FROM (SELECT * FROM rated WHERE version = 'new') n
  LEFT JOIN (SELECT * FROM rated WHERE version = 'old') o ON o.user_id = n.user_id AND o.item_id = n.item_id),
pairs AS (
  SELECT DISTINCT a.item_id AS item1, b.item_id AS item2
  FROM touched a JOIN touched b ON a.user_id = b.user_id AND a.item_id < b.item_id WHERE a.changed OR b.changed),
sims AS (
  SELECT a.version, a.item_id AS item1, b.item_id AS item2, count(*) AS num_pairs,
         CAST(sum(a.rating * b.rating) AS DOUBLE) / nullif(sqrt(CAST(sum(a.rating * a.rating) AS DOUBLE)) * sqrt(CAST(sum(b.rating * b.rating) AS DOUBLE)), 0) AS score
  FROM rated a JOIN rated b ON a.version = b.version AND a.user_id = b.user_id AND a.item_id < b.item_id
  GROUP BY ALL)
SELECT p.item1, p.item2, o.score AS old_score, coalesce(o.num_pairs, 0) AS old_num_pairs, n.score, n.num_pairs
FROM pairs p JOIN sims n ON n.version = 'new' AND n.item1 = p.item1 AND n.item2 = p.item2
LEFT JOIN sims o ON o.version = 'old' AND o.item1 = p.item1 AND o.item2 = p.item2
"""
