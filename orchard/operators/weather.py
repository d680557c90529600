"""Per-station temperature extremes from daily observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.numeric import tenths_celsius_to_fahrenheit


def _usable(obs: DataFrame, element: str) -> DataFrame:
    """Rows of one element that carry a value and passed quality checks."""
    return obs.filter((F.col("element") == element) & F.col("value").isNotNull()
                      & F.col("qflag").isNull())


def min_temperature_by_station(obs: DataFrame) -> DataFrame:
    """Lowest ``TMIN`` per station in degrees Fahrenheit, ordered by station.

    The minimum is taken in the stored unit and converted once per station.
    """
    return (_usable(obs, "TMIN").groupBy("station_id").agg(F.min("value").alias("m"))
            .select("station_id", tenths_celsius_to_fahrenheit(F.col("m")).alias("temp_f"))
            .orderBy("station_id"))


def max_temperature_by_station(obs: DataFrame) -> DataFrame:
    """Highest ``TMAX`` per station in degrees Fahrenheit, ordered by station."""
    return (_usable(obs, "TMAX").groupBy("station_id").agg(F.max("value").alias("m"))
            .select("station_id", tenths_celsius_to_fahrenheit(F.col("m")).alias("temp_f"))
            .orderBy("station_id"))
