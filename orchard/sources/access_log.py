"""Web-server access log lines (common or combined format) to structured columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD ENDPOINT[ PROTOCOL]" status size-or-dash
# Anything after the size (referrer, user agent) is ignored.
ACCESS_LOG_PATTERN = (
    r'^(\S+) \S+ \S+ \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)(?:\s|$)'
)

LOG_COLUMNS = ("host", "ts", "method", "endpoint", "protocol", "status", "content_size")


def parse_access_log(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """One row per line with host, ts, method, endpoint, protocol, status, content_size.

    ``ts`` is the instant with the line's UTC offset applied.  A missing protocol or a
    ``-`` size is null.  A line that does not match keeps its row with null in every
    column.  With ``keep_line`` the text itself follows as ``line``.  Works on batch and
    streaming DataFrames alike.

    The pattern runs once per line: one replacement rewrites a matching line into its
    seven groups joined by single spaces (no group but the time stamp can hold a space,
    and it holds exactly one), and any other line into empty groups.  A match is thus a
    non-empty host, and the fields come from one split.
    """
    whole_line = f"(?s)^(?:{ACCESS_LOG_PATTERN.removeprefix('^')})?.*$"
    groups = F.regexp_replace(F.col(line_col), whole_line, "$1 $2 $3 $4 $5 $6 $7")
    parts = F.col("_parts")

    def part(i: int) -> F.Column:
        return F.get(parts, i)

    ok = part(0) != ""
    stamp = F.concat_ws(" ", part(1), part(2))
    protocol, size = part(5), part(7)
    text = [F.col(line_col).alias("line")] if keep_line else []
    return lines.select(F.split(groups, " ", -1).alias("_parts"), *text).select(
        F.when(ok, part(0)).alias("host"),
        F.when(ok, F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))).alias("ts"),
        F.when(ok, part(3)).alias("method"),
        F.when(ok, part(4)).alias("endpoint"),
        F.when(ok & (protocol != ""), protocol).alias("protocol"),
        F.when(ok, part(6).try_cast("int")).alias("status"),
        F.when(ok & (size != "-"), size.try_cast("bigint")).alias("content_size"),
        *(["line"] if keep_line else []),
    )
