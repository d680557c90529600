"""Helpers shared by the jobs: table binding and written outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orchard.session import ensure_checkpoint_dir, scratch_path
from orchard.sources.tables import read_table, staged


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def written(df: DataFrame, label: str, order: list | None = None) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and return it read back.

    With ``order`` the table is written range-partitioned and sorted on those columns,
    so its files are in that order.  The table lasts as long as the session.
    """
    return staged(df.orderBy(*order) if order else df, label)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet at ``path`` and return its row count.

    The count is an observed metric of the write itself, so no second job reads the
    table back.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def kpi_report(spark: SparkSession, source: DataFrame, kpis: dict[str, Callable[[DataFrame], DataFrame]],
               label: str) -> DataFrame:
    """Write ``source`` once, compute every KPI from that table and write each result.

    Returns ``(kpi, rows, path)``, one row per KPI, in the order of ``kpis``.
    """
    ensure_checkpoint_dir(spark)
    root = scratch_path(spark, label)
    table = staged(source, f"{label}-source")
    report = []
    for name, kpi in kpis.items():
        path = f"{root}/{name}"
        report.append((name, write_counted(kpi(table), path), path))
    return spark.createDataFrame(report, "kpi string, rows bigint, path string")
