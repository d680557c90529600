"""The leading hashtags of any stretch of hours, told from one small summary per hour.

A summary keeps at most ``SIZE`` tags.  Where an hour has more, the count of the first tag left out
is taken off all others (the method of Misra and Gries).  However often a summary is added to, a
count is then at most the hour's occurrences divided by ``SIZE`` too low, and so is the sum over any
hours.  Hours with no more than ``SIZE`` tags are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.streaming.hashtags import extract_hashtags
from orchard.streaming.sinks import epoch_writer, read_epochs, read_stream, run_stream

SIZE = 1000
SUMMARY = "hour timestamp, hashtag string, n long"


def summarise(counts: DataFrame, size: int = SIZE) -> DataFrame:
    """The summary of counts ``(hour, hashtag, n)``, which may hold a tag several times."""
    order = Window.partitionBy("hour").orderBy(F.desc("n"), "hashtag")
    placed = (counts.groupBy("hour", "hashtag").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size + 1))
    first_out = F.max(F.when(F.col("place") > size, F.col("n"))).over(Window.partitionBy("hour"))
    return (placed.withColumn("first_out", F.coalesce(first_out, F.lit(0))).filter(F.col("place") <= size)
            .select("hour", "hashtag", F.greatest(F.col("n") - F.col("first_out"), F.lit(0)).cast("long").alias("n")))


def saved_summaries(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Each hour's summary as of its last batch; with ``before`` only earlier batches count."""
    parts = read_epochs(spark, out, SUMMARY)
    parts = parts if before is None else parts.filter(F.col("epoch") < before)
    return parts.join(F.broadcast(parts.groupBy("hour").agg(F.max("epoch").alias("epoch"))), ["hour", "epoch"]).drop("epoch")


def follow_summaries(spark: SparkSession, source: str, state: str, out: str, size: int = SIZE, interval: str | None = None) -> DataFrame:
    """Add every new file of messages in ``source`` to the hourly summaries under ``out`` and return them.

    Late and repeated messages count like any other.  A repeated batch replaces its own part.
    """
    def add(messages: DataFrame, batch: int) -> None:
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
        new = extract_hashtags(messages.select("ts", "text")).groupBy(hour.alias("hour"), "hashtag").agg(F.count(F.lit(1)).alias("n")).persist()
        old = saved_summaries(spark, out, before=batch).join(F.broadcast(new.select("hour").distinct()), "hour", "left_semi")
        epoch_writer(out)(summarise(new.unionByName(old), size), batch)
        new.unpersist()

    run_stream(read_stream(spark, source, "tweet_id bigint, ts timestamp, text string"), "append", state, add, interval)
    return saved_summaries(spark, out)


def leaders(summaries: DataFrame, ranges: list[tuple[str, str]], k: int = 10) -> DataFrame:
    """``(range_start, range_end, rank, hashtag, n)``: the ``k`` leading tags between whole UTC hours.

    A range includes its first hour and not its last.  ``k`` should be well below the summaries' size.
    """
    asked = summaries.sparkSession.createDataFrame(sorted(set(ranges)), "first string, last string")
    asked = asked.select(F.to_timestamp(F.concat("first", F.lit("Z"))).alias("range_start"), F.to_timestamp(F.concat("last", F.lit("Z"))).alias("range_end"))
    total = (summaries.join(F.broadcast(asked), F.expr("hour >= range_start and hour < range_end"))
             .groupBy("range_start", "range_end", "hashtag").agg(F.greatest(F.sum("n"), F.lit(1)).alias("n")))
    best = Window.partitionBy("range_start", "range_end").orderBy(F.desc("n"), "hashtag")
    return (total.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("range_start", "range_end", "rank", "hashtag", "n"))
