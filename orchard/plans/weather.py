"""Temperature jobs over the ``weather_obs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import weather as ops
from orchard.plans._io import table


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.min_temperature_by_station(table(spark, data_dir, "weather_obs"))


def max_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.max_temperature_by_station(table(spark, data_dir, "weather_obs"))


MIN_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, CAST(min(value) * 0.18 + 32 AS DOUBLE) AS temp_f
FROM weather_obs WHERE element = 'TMIN' AND value IS NOT NULL AND qflag IS NULL
GROUP BY station_id ORDER BY station_id
"""

MAX_TEMPERATURE_BY_STATION_SQL = """
SELECT station_id, CAST(max(value) * 0.18 + 32 AS DOUBLE) AS temp_f
FROM weather_obs WHERE element = 'TMAX' AND value IS NOT NULL AND qflag IS NULL
GROUP BY station_id ORDER BY station_id
"""
