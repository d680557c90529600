"""Following a folder of web-server logs into tables.

Each batch of new files is parsed once and adds one part to three tables: ``requests`` has
the parsed lines, ``unparsable`` the text of all others, ``hourly`` the batch's totals.  A
batch that is repeated after a failure replaces its own part, so no line is lost or counted
twice.  Totals are kept per batch rather than in a windowed state, so no line is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.access_log import LOG_COLUMNS, parse_access_log
from orchard.streaming.sinks import epoch_writer, read_epochs, read_stream, run_stream

HOURLY_SCHEMA = "hour timestamp, status int, n bigint, bytes bigint"


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """``(hour, status, n, bytes)`` per UTC hour and status.

    Lines without a valid time count as unparsable: they form one row with null hour and
    status and no bytes.
    """
    valid = F.col("ts").isNotNull()
    hour = F.when(valid, F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600))
    size = F.when(valid, F.col("content_size"))
    return (parsed.groupBy(hour.alias("hour"), F.when(valid, F.col("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")))


def ingest_logs(spark: SparkSession, source: str, state: str, out: str, interval: str | None = None) -> DataFrame:
    """Load every new text file of ``source`` into the tables under ``out``; returns the hourly
    traffic of all files so far.

    ``state`` remembers which files are done, so the same call later carries on from there.
    With ``interval`` the job looks for new files at that pace until it is stopped.
    """
    requests, unparsable, hourly = (epoch_writer(f"{out}/{name}") for name in ("requests", "unparsable", "hourly"))

    def load(lines: DataFrame, batch: int) -> None:
        parsed = parse_access_log(lines, "value", keep_line=True).persist()
        requests(parsed.filter("ts is not null").select(*LOG_COLUMNS), batch)
        unparsable(parsed.filter("ts is null").select("line"), batch)
        hourly(hourly_traffic(parsed), batch)
        parsed.unpersist()

    run_stream(read_stream(spark, source, "value string", "text"), "append", state, load, interval)
    return (read_epochs(spark, f"{out}/hourly", HOURLY_SCHEMA).groupBy("hour", "status")
            .agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")))
