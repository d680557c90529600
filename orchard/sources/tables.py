"""Loading the Parquet tables of a data folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orchard.session import staging_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as Parquet; the caller reads it back to cut lineage."""
    df.write.mode(mode).parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as an intermediate table in the shared folder and return it read back.

    Cuts lineage in a way that survives lost executors: later steps read files, not the
    memory or disks of the machines that made them.
    """
    spark = df.sparkSession
    path = staging_path(spark, label)
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def brief_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Within this block the shuffle files of a query go when it ends.

    Spark otherwise keeps them until the driver collects its garbage, those of every round of a loop.
    """
    kept = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, kept)


@contextmanager
def shuffled_over(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Within this block every shuffle of a query has this many partitions, however few bytes they hold.

    For queries that make far more rows than they read: Spark otherwise merges partitions by what their
    tasks read, and one task then has to hold what all of them make.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    kept = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


class StagedState:
    """An intermediate table that a loop writes anew in every round, with no more than two versions on disk."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label, self.path = spark, label, None

    def update(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the last version, remove that version and return the new one."""
        last, self.path = self.path, staging_path(self.spark, self.label)
        with brief_shuffle_files(self.spark):
            df.write.option("compression", "zstd").parquet(self.path)
        if last:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(self.path)
