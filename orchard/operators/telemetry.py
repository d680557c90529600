"""Set-top-box KPIs over parsed telemetry events.

Counting KPIs test the raw payload text and need no XML parsing; attribute KPIs read the
``attrs`` map produced once by ``orchard.sources.telemetry.extract_event_attributes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.numeric import decimal_or_zero, int_or_zero, whole_or_zero
from orchard.sources.telemetry import extract_event_attributes, parse_device_events


def _event_record_count(events: DataFrame, event_id: str, marker: str) -> DataFrame:
    """Records of one event whose raw payload contains ``marker``, and their devices."""
    return (events.filter((F.col("event_id") == event_id) & F.col("payload").contains(marker))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("device_id").alias("n_devices")))


def live_tv_event_count(events: DataFrame) -> DataFrame:
    """Event ``100`` records mentioning ``LiveTVMediaChannel``, and their devices."""
    return _event_record_count(events, "100", "LiveTVMediaChannel")


def power_state_event_count(events: DataFrame) -> DataFrame:
    """Event ``101`` records mentioning ``PowerState``, and their devices."""
    return _event_record_count(events, "101", "PowerState")


def bad_block_event_count(events: DataFrame) -> DataFrame:
    """Event ``0`` records mentioning ``BadBlocks``, and their devices."""
    return _event_record_count(events, "0", "BadBlocks")


def _with_attrs(events: DataFrame, *event_ids: str) -> DataFrame:
    return events.filter(F.col("event_id").isin(*event_ids) & F.col("attrs").isNotNull())


def _attr(name: str) -> F.Column:
    return F.try_element_at(F.col("attrs"), F.lit(name))


def duration_extremes(events: DataFrame) -> DataFrame:
    """Smallest and largest ``DurationSecs`` of event ``118`` (absent or bad counts as 0)."""
    secs = int_or_zero(_attr("DurationSecs"))
    return (_with_attrs(events, "118")
            .agg(F.min(secs).alias("min_secs"), F.max(secs).alias("max_secs")))


def _repeat_sorted_list(counted: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``, the sorted list of ``value`` with each value repeated ``n`` times.

    Takes counts per ``(key, value)``, so the list is collected from distinct values with
    counts rather than from raw lines.
    """
    collected = counted.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n").alias("n")))).alias("_vs"))
    return collected.select(
        key, F.flatten(F.transform("_vs", lambda e: F.array_repeat(e["v"], e["n"].cast("int")))).alias(out))


def button_device_counts(events: DataFrame) -> DataFrame:
    """``(button_name, device_id, n)``: lines of event ``107`` per button and device.

    The long form of ``devices_by_button``: one row per distinct pair, so no key's values
    have to fit in one row, however many devices press a button.
    """
    pressed = _with_attrs(events, "107").select(_attr("ButtonName").alias("button_name"), "device_id")
    return pressed.groupBy("button_name", "device_id").agg(F.count(F.lit(1)).alias("n"))


def devices_by_button(events: DataFrame) -> DataFrame:
    """Per ``ButtonName`` of event ``107``: every pressing device id, one per line, sorted."""
    return _repeat_sorted_list(button_device_counts(events), "button_name", "device_id", "device_ids")


def program_duration_counts(events: DataFrame) -> DataFrame:
    """``(program_id, duration, n)``: lines of events ``115``/``118`` with a ``<d>`` payload
    per programme and duration (absent or bad duration is 0); the long form of
    ``durations_by_program``."""
    programs = (_with_attrs(events, "115", "118")
                .filter(F.col("payload").contains("<d>"))
                .select(_attr("ProgramId").alias("program_id"),
                        int_or_zero(_attr("DurationSecs")).alias("duration")))
    return programs.groupBy("program_id", "duration").agg(F.count(F.lit(1)).alias("n"))


def durations_by_program(events: DataFrame) -> DataFrame:
    """Per ``ProgramId`` of events ``115``/``118`` with a ``<d>`` payload: all durations, sorted."""
    return _repeat_sorted_list(program_duration_counts(events), "program_id", "duration", "durations")


def once_frequency_by_device(events: DataFrame) -> DataFrame:
    """Per device, events ``115``/``118`` scheduled with ``Frequency`` exactly ``Once``."""
    return (_with_attrs(events, "115", "118")
            .filter(_attr("Frequency") == "Once")
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "device_id"))


def top_devices_by_duration(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` devices with the longest single event-``100`` ``Duration``."""
    return (_with_attrs(events, "100")
            .groupBy("device_id").agg(F.max(int_or_zero(_attr("Duration"))).alias("max_duration"))
            .orderBy(F.desc("max_duration"), "device_id").limit(k))


def top_channels_by_duration(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` channels (absent channel is 0) with the longest single ``Duration``."""
    return (_with_attrs(events, "100")
            .select(int_or_zero(_attr("ChannelNumber")).alias("channel"),
                    int_or_zero(_attr("Duration")).alias("duration"))
            .groupBy("channel").agg(F.max("duration").alias("max_duration"))
            .orderBy(F.desc("max_duration"), "channel").limit(k))


def top_offers_by_price(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` offers of events ``102``/``113`` with the highest ``Price`` (bad price is 0)."""
    return (_with_attrs(events, "102", "113")
            .select(_attr("OfferId").alias("offer_id"), decimal_or_zero(_attr("Price")).alias("price"))
            .groupBy("offer_id").agg(F.max("price").alias("max_price"))
            .orderBy(F.desc("max_price"), F.asc_nulls_last("offer_id")).limit(k))


def tuning_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct event-``100`` lines as ``(line, day, channel, device_id, secs)``.

    ``day`` is the date that ``ts`` starts with, as written.  It is null if there is no such
    date or the payload is not well-formed; such a line is unreadable.  A channel or duration
    that is absent or not an integer is 0.
    """
    text = F.col(line_col)
    own = lines.filter(F.get(F.split(text, r"\^", -1), F.lit(2)) == "100").select(text.alias("line")).distinct()
    events = extract_event_attributes(parse_device_events(own, keep_line=True))
    day = F.substring("ts", 1, 10)
    day = F.when(F.col("attrs").isNotNull() & day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day).try_cast("date")
    return events.select("line", day.alias("day"), whole_or_zero(_attr("ChannelNumber")).alias("channel"),
                         "device_id", whole_or_zero(_attr("Duration")).alias("secs"))


def channel_audience(records: DataFrame) -> DataFrame:
    """``(day, channel, n_devices, total_secs)`` of readable ``tuning_records``.

    Records are first added up per device, so a channel or device with a large share of them
    is combined in many tasks.
    """
    by_device = records.filter("day is not null").groupBy("day", "channel", "device_id").agg(F.sum("secs").alias("secs"))
    return by_device.groupBy("day", "channel").agg(F.count_if(F.col("device_id") != "").alias("n_devices"),
                                                   F.sum("secs").alias("total_secs"))


# Every KPI computed from one parse of the lines, by output name.
DEVICE_KPIS = {
    "live_tv_event_count": live_tv_event_count,
    "power_state_event_count": power_state_event_count,
    "bad_block_event_count": bad_block_event_count,
    "duration_extremes": duration_extremes,
    "button_device_counts": button_device_counts,
    "program_duration_counts": program_duration_counts,
    "once_frequency_by_device": once_frequency_by_device,
    "top_devices_by_duration": top_devices_by_duration,
    "top_channels_by_duration": top_channels_by_duration,
    "top_offers_by_price": top_offers_by_price,
}
