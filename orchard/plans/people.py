"""People jobs over the ``people`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import people as ops
from orchard.plans._io import table


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_names(table(spark, data_dir, "people"))


def people_under_21(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_younger_than(table(spark, data_dir, "people"), age=21)


def people_age_in_ten_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_age_in_years(table(spark, data_dir, "people"), years=10)


def people_teenagers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_age_between_sql(table(spark, data_dir, "people"), lo=13, hi=19)


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.people_count_by_age(table(spark, data_dir, "people"))


def avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_friends_by_age(table(spark, data_dir, "people"), scale=2)


def truncated_avg_friends_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.truncated_avg_friends_by_age(table(spark, data_dir, "people"))


PEOPLE_NAMES_SQL = "SELECT name FROM people"

PEOPLE_UNDER_21_SQL = "SELECT person_id, name, age, friends FROM people WHERE age < 21"

PEOPLE_AGE_IN_TEN_YEARS_SQL = "SELECT name, CAST(age + 10 AS INTEGER) AS age_plus_years FROM people"

PEOPLE_TEENAGERS_SQL = "SELECT person_id, name, age, friends FROM people WHERE age BETWEEN 13 AND 19"

PEOPLE_COUNT_BY_AGE_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age ORDER BY age NULLS LAST"

# mean rounded half away from zero to 2 decimals, in exact integer arithmetic
AVG_FRIENDS_BY_AGE_SQL = """
SELECT age,
       CASE WHEN count(friends) > 0 THEN
         CAST(sign(sum(friends)) * ((200 * abs(sum(friends)) + count(friends)) // (2 * count(friends))) AS DOUBLE) / 100.0
       END AS friends_avg
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""

TRUNCATED_AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, CAST(sum(friends) // count(friends) AS BIGINT) AS friends_avg
FROM people WHERE age IS NOT NULL AND friends IS NOT NULL
GROUP BY age ORDER BY friends_avg, age
"""
