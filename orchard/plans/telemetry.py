"""Set-top-box jobs over the ``box_lines`` telemetry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import telemetry as ops
from orchard.plans._io import kpi_report, table, written
from orchard.session import staging_path
from orchard.sources.tables import staged, write_table
from orchard.sources.telemetry import extract_event_attributes as with_attributes
from orchard.sources.telemetry import parse_device_events as parse_lines
from orchard.sources.text import field_count_profile as profile_fields
from orchard.streaming.viewing import follow_sales, follow_sessions


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(table(spark, data_dir, "box_lines"))


def _with_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_attributes(_events(spark, data_dir))


def parse_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the telemetry lines into fields and write them as a table."""
    return written(_events(spark, data_dir), "device-events")


def extract_event_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_attrs(spark, data_dir)


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_fields(table(spark, data_dir, "box_lines"), sep="^")


def live_tv_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.live_tv_event_count(_events(spark, data_dir))


def power_state_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.power_state_event_count(_events(spark, data_dir))


def bad_block_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bad_block_event_count(_events(spark, data_dir))


def duration_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duration_extremes(_with_attrs(spark, data_dir))


def devices_by_button(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.devices_by_button(_with_attrs(spark, data_dir))


def button_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.button_device_counts(_with_attrs(spark, data_dir))


def program_duration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.program_duration_counts(_with_attrs(spark, data_dir))


def durations_by_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.durations_by_program(_with_attrs(spark, data_dir))


def once_frequency_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.once_frequency_by_device(_with_attrs(spark, data_dir))


def top_devices_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_devices_by_duration(_with_attrs(spark, data_dir), k=5)


def top_channels_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_channels_by_duration(_with_attrs(spark, data_dir), k=5)


def top_offers_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_offers_by_price(_with_attrs(spark, data_dir), k=5)


def load_channel_audience(lines: DataFrame, out: str) -> DataFrame:
    """Load telemetry lines into ``out`` and return the daily audience per channel.

    ``out/audience`` is partitioned by day; ``out/unreadable`` holds the event 100 lines that
    have no valid date or payload.  A repeated load replaces both.
    """
    records = staged(ops.tuning_records(lines), "tuning-records")
    write_table(records.filter("day is null").select("line"), f"{out}/unreadable")
    audience = ops.channel_audience(records)
    audience.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/audience")
    return lines.sparkSession.read.schema(audience.schema).parquet(f"{out}/audience").select(audience.columns)


def channel_audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_channel_audience(table(spark, data_dir, "box_lines"), staging_path(spark, "channel-audience"))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry lines into viewing sessions that close after two hours without a record."""
    root = staging_path(spark, "viewing-sessions")
    return follow_sessions(spark, f"{data_dir}/box_lines.parquet", f"{root}/state", f"{root}/out", gap=7200)


def sales_by_watched_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and their revenue by the channel watched at most two hours before."""
    root = staging_path(spark, "channel-sales")
    return follow_sales(spark, f"{data_dir}/box_lines.parquet", f"{root}/state", f"{root}/out", within=7200)


def device_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines once, then compute and write every KPI.

    The parsed events with their attribute maps are written once as a columnar table;
    each KPI reads only the columns it needs from it and is written to its own folder.
    Returns ``(kpi, rows, path)``, one row per KPI.
    """
    return kpi_report(spark, _with_attrs(spark, data_dir), ops.DEVICE_KPIS, "device-kpis")


# Fields of each line, and whether its payload is well-formed name/value XML.
_EVENTS = """
WITH ev AS (
  SELECT coalesce(string_split(line, '^')[1], '') AS server_id,
         coalesce(string_split(line, '^')[2], '') AS request_type,
         coalesce(string_split(line, '^')[3], '') AS event_id,
         coalesce(string_split(line, '^')[4], '') AS ts,
         coalesce(string_split(line, '^')[5], '') AS payload,
         coalesce(string_split(line, '^')[6], '') AS device_id,
         coalesce(string_split(line, '^')[7], '') AS secondary_ts
  FROM box_lines),
wf AS (
  SELECT *, regexp_full_match(payload, '<d>(<nv( n="[^"]*")?( v="[^"]*")?/>)*</d>') AS ok FROM ev)
"""


def _attr(name: str) -> str:
    """The last value of attribute ``name`` in the payload, '' when its v is absent."""
    return f"""list_extract(regexp_extract_all(payload, '<nv n="{name}"(?: v="([^"]*)")?/>', 1), -1)"""


def _int0(expr: str) -> str:
    return f"coalesce(TRY_CAST({expr} AS BIGINT), 0)"


PARSE_DEVICE_EVENTS_SQL = _EVENTS + """
SELECT server_id, request_type, event_id, ts, payload, device_id, secondary_ts FROM ev
"""

FIELD_COUNT_PROFILE_SQL = """
SELECT CAST(len(string_split(regexp_replace(line, '\\^+$', ''), '^')) AS INTEGER) AS n_fields,
       count(*) AS n_lines
FROM box_lines GROUP BY 1 ORDER BY 1
"""

LIVE_TV_EVENT_COUNT_SQL = _EVENTS + """
SELECT count(*) AS n_records, count(DISTINCT device_id) AS n_devices
FROM ev WHERE event_id = '100' AND contains(payload, 'LiveTVMediaChannel')
"""

POWER_STATE_EVENT_COUNT_SQL = _EVENTS + """
SELECT count(*) AS n_records, count(DISTINCT device_id) AS n_devices
FROM ev WHERE event_id = '101' AND contains(payload, 'PowerState')
"""

BAD_BLOCK_EVENT_COUNT_SQL = _EVENTS + """
SELECT count(*) AS n_records, count(DISTINCT device_id) AS n_devices
FROM ev WHERE event_id = '0' AND contains(payload, 'BadBlocks')
"""

DURATION_EXTREMES_SQL = _EVENTS + f"""
SELECT min({_int0(_attr('DurationSecs'))}) AS min_secs, max({_int0(_attr('DurationSecs'))}) AS max_secs
FROM wf WHERE event_id = '118' AND ok
"""

DEVICES_BY_BUTTON_SQL = _EVENTS + f"""
SELECT {_attr('ButtonName')} AS button_name, list_sort(list(device_id)) AS device_ids
FROM wf WHERE event_id = '107' AND ok GROUP BY 1
"""

BUTTON_DEVICE_COUNTS_SQL = _EVENTS + f"""
SELECT {_attr('ButtonName')} AS button_name, device_id, count(*) AS n
FROM wf WHERE event_id = '107' AND ok GROUP BY 1, 2
"""

PROGRAM_DURATION_COUNTS_SQL = _EVENTS + f"""
SELECT {_attr('ProgramId')} AS program_id, {_int0(_attr('DurationSecs'))} AS duration, count(*) AS n
FROM wf WHERE event_id IN ('115', '118') AND ok AND contains(payload, '<d>') GROUP BY 1, 2
"""

DURATIONS_BY_PROGRAM_SQL = _EVENTS + f"""
SELECT {_attr('ProgramId')} AS program_id, list_sort(list({_int0(_attr('DurationSecs'))})) AS durations
FROM wf WHERE event_id IN ('115', '118') AND ok AND contains(payload, '<d>') GROUP BY 1
"""

ONCE_FREQUENCY_BY_DEVICE_SQL = _EVENTS + f"""
SELECT device_id, count(*) AS n
FROM wf WHERE event_id IN ('115', '118') AND ok AND {_attr('Frequency')} = 'Once'
GROUP BY device_id ORDER BY n DESC, device_id
"""

TOP_DEVICES_BY_DURATION_SQL = _EVENTS + f"""
SELECT device_id, max({_int0(_attr('Duration'))}) AS max_duration
FROM wf WHERE event_id = '100' AND ok GROUP BY device_id ORDER BY max_duration DESC, device_id LIMIT 5
"""

TOP_CHANNELS_BY_DURATION_SQL = _EVENTS + f"""
SELECT {_int0(_attr('ChannelNumber'))} AS channel, max({_int0(_attr('Duration'))}) AS max_duration
FROM wf WHERE event_id = '100' AND ok GROUP BY 1 ORDER BY max_duration DESC, channel LIMIT 5
"""

TOP_OFFERS_BY_PRICE_SQL = _EVENTS + f"""
SELECT {_attr('OfferId')} AS offer_id, max(coalesce(TRY_CAST({_attr('Price')} AS DOUBLE), 0.0)) AS max_price
FROM wf WHERE event_id IN ('102', '113') AND ok GROUP BY 1
ORDER BY max_price DESC, offer_id NULLS LAST LIMIT 5
"""


def _whole0(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN {_int0(expr)} ELSE 0 END"


CHANNEL_AUDIENCE_DAILY_SQL = _EVENTS.replace("FROM box_lines", "FROM (SELECT DISTINCT line FROM box_lines)") + f"""
SELECT TRY_CAST(ts[:10] AS DATE) AS day, {_whole0(_attr('ChannelNumber'))} AS channel,
       count(DISTINCT nullif(device_id, '')) AS n_devices, CAST(sum({_whole0(_attr('Duration'))}) AS BIGINT) AS total_secs
FROM wf WHERE event_id = '100' AND ok AND regexp_full_match(ts[:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND TRY_CAST(ts[:10] AS DATE) IS NOT NULL
GROUP BY 1, 2
"""

_TIMED = _EVENTS.replace("FROM box_lines", "FROM (SELECT DISTINCT line FROM box_lines)") + f"""
, timed AS (
  SELECT event_id, device_id, TRY_CAST(ts AS TIMESTAMP) AS ts, {_whole0(_attr('ChannelNumber'))} AS channel, {_whole0(_attr('Duration'))} AS secs,
         coalesce(TRY_CAST({_attr('Price')} AS DECIMAL(28, 8)), 0) AS price
  FROM wf WHERE ok AND device_id <> '' AND TRY_CAST(ts AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{3}}'))
"""

VIEWING_SESSIONS_SQL = _TIMED + """
, opened AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 2 HOUR THEN 0 ELSE 1 END AS opens
  FROM timed WHERE event_id = '100' WINDOW w AS (PARTITION BY device_id ORDER BY ts)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM opened)
SELECT device_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_records, count(DISTINCT channel) AS n_channels,
       CAST(sum(secs) AS BIGINT) AS total_secs
FROM numbered GROUP BY device_id, session
"""

SALES_BY_WATCHED_CHANNEL_SQL = _TIMED + """
, views AS (SELECT device_id, ts, max(channel) AS channel FROM timed WHERE event_id = '100' GROUP BY device_id, ts),
credited AS (
  SELECT CASE WHEN p.ts - v.ts <= INTERVAL 2 HOUR THEN v.channel END AS channel, p.price
  FROM timed p ASOF LEFT JOIN views v ON v.device_id = p.device_id AND v.ts <= p.ts WHERE p.event_id IN ('102', '113'))
SELECT channel, count(*) AS n_purchases, CAST(round(sum(price), 2) AS DOUBLE) AS revenue FROM credited GROUP BY channel
"""
