"""All-time request count per HTTP status over a stream of access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.sources.access_log import parse_access_log
from orchard.streaming.sinks import epoch_writer, latest_epoch, read_epochs, read_stream, run_stream


def status_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Count per parsed status (unparsed lines under null); batch or streaming input."""
    return (parse_access_log(lines, line_col).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n")))


def run_status_counts(spark: SparkSession, source: str, checkpoint: str, output: str, fmt: str = "parquet",
                      line_col: str = "line", interval: str | None = None) -> DataFrame:
    """Process every new file of lines in ``source`` and return the counts.

    ``fmt`` is ``parquet`` (with the lines in ``line_col``) or ``text`` for plain log files.
    With ``interval`` the job runs until stopped; otherwise it ends with the present files.

    The aggregation state lives in ``checkpoint``, so a later run resumes where the last
    stopped: files already processed are not counted again and new files add to the
    totals.  Each trigger writes the complete table (complete output mode).
    """
    lines = read_stream(spark, source, "value string" if fmt == "text" else f"{line_col} string", fmt)
    counts = status_counts(lines, "value" if fmt == "text" else line_col)
    run_stream(counts, "complete", checkpoint, epoch_writer(output), interval)
    return latest_epoch(read_epochs(spark, output, "status int, n bigint"))
