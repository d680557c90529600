"""Spend and sales jobs over the ``purchases`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import baskets
from orchard.operators import retail as ops
from orchard.plans._io import table


def total_spent_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_spent_by_customer(table(spark, data_dir, "purchases"))


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customers_by_spend(table(spark, data_dir, "purchases"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_category(table(spark, data_dir, "purchases"))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product categories lead customers to another, as rules for promotions."""
    return baskets.basket_rules(table(spark, data_dir, "purchases"), min_support=0.05, min_confidence=0.5)


def top_urban_population_from_csv(spark: SparkSession, csv_path: str, k: int = 1) -> DataFrame:
    """The indicator top-k over CSV text at ``csv_path``."""
    return ops.top_urban_population(ops.read_indicator_csv(spark, csv_path), k=k)


TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT cust_id, CAST(round(sum(CAST(amount AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_spent
FROM purchases GROUP BY cust_id
"""

CUSTOMERS_BY_SPEND_SQL = """
SELECT cust_id, CAST(round(sum(CAST(amount AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_spent
FROM purchases GROUP BY cust_id ORDER BY total_spent NULLS LAST, cust_id
"""

SALES_BY_CATEGORY_SQL = """
SELECT category, CAST(round(sum(CAST(amount AS DECIMAL(28,8))), 2) AS DOUBLE) AS total_sales
FROM purchases GROUP BY category ORDER BY category
"""

BASKET_RULES_SQL = r"""
WITH bought AS (
  SELECT DISTINCT cust_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS c FROM purchases WHERE amount > 0 AND cust_id <> 0),
b AS (SELECT * FROM bought WHERE c <> ''),
total AS (SELECT count(DISTINCT cust_id) AS n FROM b),
sets AS (
  SELECT [c] AS items, count(*) AS n FROM b GROUP BY c
  UNION ALL SELECT [x.c, y.c], count(*) FROM b x JOIN b y ON x.cust_id = y.cust_id AND x.c < y.c GROUP BY x.c, y.c
  UNION ALL SELECT [x.c, y.c, z.c], count(*) FROM b x JOIN b y ON x.cust_id = y.cust_id AND x.c < y.c
  JOIN b z ON x.cust_id = z.cust_id AND y.c < z.c GROUP BY x.c, y.c, z.c),
rules AS (
  SELECT list_filter(items, lambda i: i <> consequent) AS antecedent, consequent, n
  FROM (SELECT items, sets.n, unnest(items) AS consequent FROM sets, total WHERE len(items) > 1 AND sets.n / total.n >= 0.05))
SELECT antecedent, consequent, rules.n AS n_customers, rules.n / a.n AS confidence, rules.n / a.n / (c.n / total.n) AS lift
FROM rules JOIN sets a ON a.items = antecedent JOIN sets c ON c.items = [consequent], total WHERE rules.n / a.n >= 0.5
"""
