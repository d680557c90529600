"""Set-top-box telemetry lines: caret-separated fields and XML name/value payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.xml import nothing_after_root

EVENT_FIELDS = ("server_id", "request_type", "event_id", "ts", "payload", "device_id", "secondary_ts")

_CORRUPT = "_corrupt_record"

#: The usual payload, one element and nothing after it; others take the longer ``nothing_after_root``.
_ONE_ELEMENT = r"(?s)^\s*(?:<\?[^>]*>\s*)?<([^\s/>]+)(?:[^<]*+(?<=/>)|(?>.*?</\1\s*>))\s*$"


def parse_device_events(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Split each line at every ``^`` into the seven event fields, as text.

    No trimming or type conversion; a field missing because the line is short becomes
    the empty string, and fields after the seventh are ignored.  With ``keep_line`` the whole
    line follows as ``line``.
    """
    parts = F.split(F.col(line_col), r"\^", -1)
    return lines.select(*[F.coalesce(F.get(parts, i), F.lit("")).alias(name)
                          for i, name in enumerate(EVENT_FIELDS)],
                        *([F.col(line_col).alias("line")] if keep_line else []))


def _payload_doc(payload: F.Column, child: str) -> F.Column:
    schema = f"{child} array<struct<_n:string,_v:string>>, {_CORRUPT} string"
    return F.from_xml(payload, schema, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                                          "ignoreSurroundingSpaces": "false"})


def _attributes_from_doc(payload: F.Column, doc: F.Column, child: str) -> F.Column:
    named = F.filter(F.coalesce(doc[child], F.array()), lambda e: e["_n"].isNotNull())
    # keep an entry only if no later entry carries the same name: the last one wins
    last_wins = F.filter(
        named,
        lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named) - i - 1),
                               lambda later: later["_n"] == e["_n"]))
    entries = F.transform(last_wins, lambda e: F.struct(e["_n"].alias("key"),
                                                        F.coalesce(e["_v"], F.lit("")).alias("value")))
    return (F.when(payload.isNull() | ~(payload.rlike(_ONE_ELEMENT) | nothing_after_root(payload)) | doc.isNull() | doc[_CORRUPT].isNotNull(), F.lit(None))
            .otherwise(F.map_from_entries(entries)))


def extract_event_attributes(events: DataFrame, child: str = "nv") -> DataFrame:
    """Parsed events plus ``attrs``: the ``n`` -> ``v`` map of the payload root's ``child``
    elements.

    The later of two children with the same name wins, a child without ``n`` is skipped
    and a missing ``v`` gives ``''``.  Entities are decoded and spaces kept.  A payload that is not
    well-formed XML (truncated, empty) gives a null map and the row is kept.

    The payload is parsed once per row, inside a one-row generator.  A filter on
    ``attrs`` (``attrs['Frequency'] = 'Once'``) cannot be pushed below a generator, so
    the optimizer does not inline the XML parse into every reference of such a filter;
    filters on the plain fields (``event_id``) still reach the scan.
    """
    columns = events.columns
    doc = _payload_doc(F.col("payload"), child)
    parsed = events.select(*columns, F.inline(F.array(F.struct(doc.alias("_doc")))))
    return parsed.select(*columns, _attributes_from_doc(F.col("payload"), F.col("_doc"), child).alias("attrs"))
