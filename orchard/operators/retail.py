"""Customer spend, category sales and the indicator top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.numeric import exact_money, round_money


def total_spent_by_customer(purchases: DataFrame) -> DataFrame:
    """Exact total of non-null amounts per customer, to the cent, as a double.

    Amounts are summed as decimals, so the total does not depend on row order or
    partitioning; refunds count negative; all-null customers get a null total.
    """
    return (purchases.groupBy("cust_id")
            .agg(F.sum(exact_money("amount")).alias("total"))
            .select("cust_id", round_money(F.col("total")).alias("total_spent")))


def customers_by_spend(purchases: DataFrame) -> DataFrame:
    """All customers from lowest to highest total spend (ties by id, null totals last)."""
    return total_spent_by_customer(purchases).orderBy(F.asc_nulls_last("total_spent"), "cust_id")


def sales_by_category(purchases: DataFrame) -> DataFrame:
    """Exact total of non-null amounts per category text (compared exactly)."""
    return (purchases.groupBy("category")
            .agg(F.sum(exact_money("amount")).alias("total"))
            .select("category", round_money(F.col("total")).alias("total_sales"))
            .orderBy("category"))


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """Indicator CSV text: country in field 0, urban population text in field 10.

    Quote-aware, so ``"1,234,567"`` is one field; other fields are ignored.
    """
    schema = ", ".join(["country string"] + [f"f{i} string" for i in range(1, 10)]
                       + ["urban_population_text string"])
    return (spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
            .option("quote", '"').csv(path)
            .select("country", "urban_population_text"))


def top_urban_population(indicators: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` rows with the largest urban population, ties by country.

    Thousands separators are stripped; an empty or unparsable value counts as 0.
    """
    value = F.regexp_replace(F.col("urban_population_text"), ",", "").try_cast("bigint")
    return (indicators.select("country", F.coalesce(value, F.lit(0).cast("bigint")).alias("urban_population"))
            .orderBy(F.desc("urban_population"), F.asc_nulls_last("country"))
            .limit(k))
