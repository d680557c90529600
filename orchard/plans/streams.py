"""Log and message jobs: access-log parsing, status counts and hashtag windows.

The streaming jobs read the table's Parquet files as a stream.  Run over a finished table they
keep state and output in a temporary place under the session's shared checkpoint folder;
``follow_status_counts`` and ``follow_trending`` take lasting folders and resume from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.plans._io import table
from orchard.session import staging_path
from orchard.sources.access_log import ACCESS_LOG_PATTERN
from orchard.sources.access_log import parse_access_log as parse_lines
from orchard.streaming import hashtags as tags_ops
from orchard.streaming.leaders import follow_summaries, leaders
from orchard.streaming.status_counts import run_status_counts

WINDOW_SECONDS = 300
SLIDE_SECONDS = 1
#: Stretches of whole UTC hours whose leading hashtags are listed by default.
LEADER_RANGES = [("2023-03-01 00:00:00", "2023-03-01 06:00:00"), ("2023-03-01 01:00:00", "2023-03-01 03:00:00"),
                 ("2023-03-01 05:00:00", "2023-03-01 06:00:00")]


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(table(spark, data_dir, "access_lines"))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = staging_path(spark, "status-counts")
    return run_status_counts(spark, f"{data_dir}/access_lines.parquet", f"{root}/checkpoint", f"{root}/out")


def follow_status_counts(spark: SparkSession, source: str, state: str, out: str, fmt: str = "text",
                         interval: str | None = None) -> DataFrame:
    """Status counts of a folder of logs, resumed from ``state``; see ``run_status_counts``."""
    return run_status_counts(spark, source, state, out, fmt, interval=interval)


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags_ops.extract_hashtags(table(spark, data_dir, "tweets").select("tweet_id", "ts", "text"))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags_ops.hashtag_totals(table(spark, data_dir, "tweets").select("text"))


def _streamed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    root = staging_path(spark, "hashtag-panes")
    run = tags_ops.run_pane_counts(spark, f"{data_dir}/tweets.parquet", f"{root}/checkpoint", f"{root}/out", SLIDE_SECONDS)
    return tags_ops.windows_from_panes(run.panes, WINDOW_SECONDS, SLIDE_SECONDS)


def windowed_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_windows(spark, data_dir)


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top tags of every window of a finished table: at its end all windows are closed."""
    return tags_ops.trending(_streamed_windows(spark, data_dir), k=10)


def follow_trending(spark: SparkSession, source: str, state: str, out: str, lateness: str = "15 minutes",
                    interval: str | None = None, k: int = 10) -> DataFrame:
    """Top tags of the closed windows of a folder that still receives messages.

    A window is closed once no row that is less than ``lateness`` late can fall into it.
    """
    run = tags_ops.run_pane_counts(spark, source, state, out, SLIDE_SECONDS, lateness, interval)
    windows = tags_ops.windows_from_panes(run.panes, WINDOW_SECONDS, SLIDE_SECONDS)
    closed = F.to_timestamp(F.lit(run.closed_before or "1970-01-01T00:00:00.000Z"))
    return tags_ops.trending(windows, k, closed_before=closed)


def hashtag_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the messages by the hour and list the leading tags of a few stretches of hours."""
    root = staging_path(spark, "hashtag-summaries")
    return leaders(follow_summaries(spark, f"{data_dir}/tweets.parquet", f"{root}/state", f"{root}/out"), LEADER_RANGES, k=10)


def _log_sql_pattern() -> str:
    return ACCESS_LOG_PATTERN.replace("'", "''")


_PARSED_LOG = f"""
WITH m AS (
  SELECT line, regexp_matches(line, '{_log_sql_pattern()}') AS ok FROM access_lines),
parsed AS (
  SELECT
    CASE WHEN ok THEN regexp_extract(line, '{_log_sql_pattern()}', 1) END AS host,
    CASE WHEN ok THEN strptime(regexp_extract(line, '{_log_sql_pattern()}', 2), '%d/%b/%Y:%H:%M:%S %z') END AS ts,
    CASE WHEN ok THEN regexp_extract(line, '{_log_sql_pattern()}', 3) END AS method,
    CASE WHEN ok THEN regexp_extract(line, '{_log_sql_pattern()}', 4) END AS endpoint,
    CASE WHEN ok AND regexp_extract(line, '{_log_sql_pattern()}', 5) <> ''
         THEN regexp_extract(line, '{_log_sql_pattern()}', 5) END AS protocol,
    CASE WHEN ok THEN CAST(regexp_extract(line, '{_log_sql_pattern()}', 6) AS INTEGER) END AS status,
    CASE WHEN ok AND regexp_extract(line, '{_log_sql_pattern()}', 7) <> '-'
         THEN CAST(regexp_extract(line, '{_log_sql_pattern()}', 7) AS BIGINT) END AS content_size
  FROM m)
"""

PARSE_ACCESS_LOG_SQL = _PARSED_LOG + "SELECT * FROM parsed"

STREAM_STATUS_COUNTS_SQL = _PARSED_LOG + "SELECT status, count(*) AS n FROM parsed GROUP BY status"

_TAGS = """
WITH tags AS (
  SELECT tweet_id, ts, tag AS hashtag
  FROM (SELECT tweet_id, ts, unnest(string_split(text, ' ')) AS tag FROM tweets WHERE text IS NOT NULL)
  WHERE starts_with(tag, '#'))
"""

EXTRACT_HASHTAGS_SQL = _TAGS + "SELECT tweet_id, ts, hashtag FROM tags"

HASHTAG_TOTALS_SQL = _TAGS + "SELECT hashtag, count(*) AS n FROM tags GROUP BY hashtag"

_WINDOWS = _TAGS + """
, secs AS (SELECT CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) AS sec, hashtag FROM tags),
windows AS (
  SELECT to_timestamp(s) AS window_start, to_timestamp(s + 300) AS window_end, hashtag, count(*) AS n
  FROM (SELECT unnest(range(sec - 299, sec + 1)) AS s, hashtag FROM secs)
  GROUP BY s, hashtag)
"""

WINDOWED_HASHTAG_COUNTS_SQL = _WINDOWS + "SELECT window_start, window_end, hashtag, n FROM windows"

TRENDING_HASHTAGS_SQL = _WINDOWS + """
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS rank FROM windows)
WHERE rank <= 10
"""

HASHTAG_LEADERS_SQL = _TAGS + f"""
, ranges AS (SELECT CAST(r[1] || '+00' AS TIMESTAMPTZ) AS range_start, CAST(r[2] || '+00' AS TIMESTAMPTZ) AS range_end
             FROM (SELECT unnest({[list(r) for r in LEADER_RANGES]}) AS r)),
ranked AS (
  SELECT range_start, range_end, hashtag, count(*) AS n,
         CAST(row_number() OVER (PARTITION BY range_start, range_end ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
  FROM tags JOIN ranges ON ts >= range_start AND ts < range_end GROUP BY range_start, range_end, hashtag)
SELECT range_start, range_end, rank, hashtag, n FROM ranked WHERE rank <= 10
"""
