"""Projections, filters and per-age aggregates over people records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.numeric import ratio_rounded


def people_names(people: DataFrame) -> DataFrame:
    """The name of every record, duplicates and nulls kept."""
    return people.select("name")


def people_younger_than(people: DataFrame, age: int = 21) -> DataFrame:
    """Records with ``age`` strictly below the limit; null ages excluded."""
    return people.filter(F.col("age") < F.lit(age))


def people_age_in_years(people: DataFrame, years: int = 10) -> DataFrame:
    """Each record's name and its age ``years`` from now."""
    return people.select("name", (F.col("age") + F.lit(years)).cast("int").alias("age_plus_years"))


def people_age_between_sql(people: DataFrame, lo: int = 13, hi: int = 19,
                           view: str = "people") -> DataFrame:
    """Records with ``lo <= age <= hi``, selected with SQL over a temporary view."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        f"SELECT * FROM {view} WHERE age BETWEEN :lo AND :hi", args={"lo": lo, "hi": hi})


def people_count_by_age(people: DataFrame) -> DataFrame:
    """Number of records per age, ordered by age; null age forms its own group, last."""
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy(F.asc_nulls_last("age"))


def avg_friends_by_age(people: DataFrame, scale: int = 2) -> DataFrame:
    """Mean friend count per non-null age, rounded half away from zero, ordered by age.

    The mean is rounded from the exact integer sum and count, so it does not depend on
    the order partial sums are combined.
    """
    return (people.filter(F.col("age").isNotNull())
            .groupBy("age")
            .agg(F.sum("friends").alias("s"), F.count("friends").alias("c"))
            .select("age", ratio_rounded(F.col("s"), F.col("c"), scale).alias("friends_avg"))
            .orderBy("age"))


def truncated_avg_friends_by_age(people: DataFrame) -> DataFrame:
    """Integer-division mean friend count per age, ordered by that mean, then age."""
    return (people.filter(F.col("age").isNotNull() & F.col("friends").isNotNull())
            .groupBy("age")
            .agg(F.expr("sum(friends) div count(friends)").alias("friends_avg"))
            .orderBy("friends_avg", "age"))
