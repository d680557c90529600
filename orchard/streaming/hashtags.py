"""Hashtags of a message stream: extraction, totals and sliding event-time windows.

Sliding windows are counted from one-slide "panes": the stream keeps one count per
(pane, hashtag) in checkpointed state, bounded by a watermark, instead of expanding every
message into all the windows that cover it.  Window counts then come from a running sum
of pane arrivals and departures per hashtag and time block, so a very frequent tag is
spread over many bounded tasks and no pane is copied into every window it belongs to.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.streaming.sinks import epoch_writer, read_epochs, read_stream, run_stream

PANE_SCHEMA = "pane_start timestamp, hashtag string, n bigint"


def extract_hashtags(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per space-separated token starting with ``#``, exactly as written.

    Case, trailing punctuation, repeats within a message and a bare ``#`` are kept; null
    texts give nothing.  Stateless, so it serves batch and streaming input alike.
    """
    others = [c for c in messages.columns if c != text_col]
    return (messages.filter(F.col(text_col).isNotNull())
            .select(*others, F.explode(F.split(F.col(text_col), " ", -1)).alias("hashtag"))
            .filter(F.col("hashtag").startswith("#")))


def hashtag_totals(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each exact hashtag over all messages."""
    return (extract_hashtags(messages, text_col).groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("n")))


def pane_counts(tags: DataFrame, slide_seconds: int, ts_col: str = "ts") -> DataFrame:
    """Count per (slide-sized epoch-aligned pane, hashtag)."""
    pane = F.window(F.col(ts_col), f"{slide_seconds} seconds")
    return (tags.groupBy(pane.alias("pane"), "hashtag").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("pane.start").alias("pane_start"), "hashtag", "n"))


def windows_from_panes(panes: DataFrame, window_seconds: int, slide_seconds: int,
                       block_seconds: int = 3600) -> DataFrame:
    """Sliding-window counts ``(window_start, window_end, hashtag, n)`` from pane counts.

    Windows are ``[s, s + window)`` for every epoch-aligned multiple ``s`` of the slide.
    Only windows with at least one occurrence appear.

    A pane starting at ``p`` adds its count to the windows starting in
    ``[p - window + slide, p + slide)``.  Instead of copying the pane into each of those
    windows, it adds ``+n`` at the first start and ``-n`` after the last, and a running
    sum over the starts gives every window's count.  The sums run per hashtag and time
    block of ``block_seconds`` (raised to at least one window), each pane's interval being
    clipped to the at most two blocks it touches; a block holds at most two events per
    slide, so even the busiest hashtag is spread over bounded tasks.  Consecutive starts
    with the same count form one segment, and only segments with a positive count are
    expanded into rows, so the work follows the size of the result.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    block = -(-max(block_seconds, window_seconds) // slide_seconds) * slide_seconds
    pane = F.unix_seconds(F.col("pane_start"))
    lo = pane - F.lit(window_seconds - slide_seconds)
    hi = pane + F.lit(slide_seconds)
    spans = panes.select("hashtag", "n", lo.alias("_lo"), hi.alias("_hi"),
                         F.explode(F.sequence(F.floor(lo / block), F.floor((hi - 1) / block))).alias("_blk"))
    first = F.greatest(F.col("_lo"), F.col("_blk") * block)
    after = F.least(F.col("_hi"), (F.col("_blk") + 1) * block)
    events = spans.select("hashtag", "_blk", F.explode(F.array(
        F.struct(first.alias("s"), F.col("n").alias("d")),
        F.struct(after.alias("s"), (-F.col("n")).alias("d")))).alias("_e"))
    deltas = (events.repartition("hashtag", "_blk")
              .groupBy("hashtag", "_blk", F.col("_e.s").alias("s")).agg(F.sum(F.col("_e.d")).alias("d")))
    order = Window.partitionBy("hashtag", "_blk").orderBy("s")
    segments = deltas.select(
        "hashtag", "s",
        F.sum("d").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_c"),
        F.lead("s").over(order).alias("_next"))
    starts = F.sequence(F.col("s"), F.col("_next") - F.lit(slide_seconds), F.lit(slide_seconds).cast("bigint"))
    return (segments.filter(F.col("_c") > 0)
            .select(F.explode(starts).alias("_s"), "hashtag", "_c")
            .select(F.timestamp_seconds("_s").alias("window_start"),
                    F.timestamp_seconds(F.col("_s") + F.lit(window_seconds)).alias("window_end"),
                    "hashtag", F.col("_c").cast("bigint").alias("n")))


def trending(window_counts: DataFrame, k: int = 10, closed_before=None) -> DataFrame:
    """The ``k`` most frequent hashtags of each window, ties by hashtag, ranked 1..k.

    With ``closed_before`` (a timestamp), only windows ending at or before it are ranked.
    Each window holds few distinct tags, so ranking within a window is a bounded task.
    """
    counts = window_counts
    if closed_before is not None:
        counts = counts.filter(F.col("window_end") <= F.lit(closed_before))
    order = Window.partitionBy("window_start").orderBy(F.desc("n"), F.asc("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k)
            .select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "hashtag", "n"))


class PaneRun(NamedTuple):
    """Pane counts so far, the time before which no row can still count, and the rows
    that came too late to count."""

    panes: DataFrame
    closed_before: str | None
    late_rows: int


def run_pane_counts(spark: SparkSession, source: str, checkpoint: str, output: str, slide_seconds: int = 1,
                    lateness: str = "15 minutes", interval: str | None = None) -> PaneRun:
    """Stream the message files in ``source`` into pane counts.

    Messages are read as a stream (``tweet_id, ts, text``); the pane counts live in
    checkpointed state that a watermark of ``lateness`` bounds, so rows arriving up to
    that late still count.  Later ones do not: they are counted in ``late_rows`` and
    logged.  Update mode writes changed panes each trigger; a pane's final count is the one
    from its latest trigger.  A later run resumes from the checkpoint.  With ``interval``
    the job runs until stopped.
    """
    messages = read_stream(spark, source, "tweet_id bigint, ts timestamp, text string")
    tags = extract_hashtags(messages).withWatermark("ts", lateness)
    query = run_stream(pane_counts(tags, slide_seconds), "update", checkpoint, epoch_writer(output), interval)
    progress = query.recentProgress
    late = sum(s.numRowsDroppedByWatermark for p in progress for s in p.stateOperators)
    if late:
        logging.getLogger(__name__).warning("%d hashtag counts came over %s late and were left out", late, lateness)
    closed = progress[-1].eventTime.get("watermark") if progress else None
    return PaneRun(final_panes(read_epochs(spark, output, PANE_SCHEMA)), closed, late)


def final_panes(updates: DataFrame) -> DataFrame:
    """The count of each (pane, hashtag) from the latest epoch that updated it."""
    latest = F.max_by(F.col("n"), F.col("epoch")).alias("n")
    return updates.groupBy("pane_start", "hashtag").agg(latest)
