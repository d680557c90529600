"""Q&A site dumps: one ``<row .../>`` element per line to typed post records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.text import blank_trimmed
from orchard.functions.xml import nothing_after_root

# (output column, XML attribute, type) for every attribute a post row may carry
POST_ATTRIBUTES = (
    ("id", "Id", "bigint"),
    ("post_type_id", "PostTypeId", "int"),
    ("parent_id", "ParentId", "bigint"),
    ("accepted_answer_id", "AcceptedAnswerId", "bigint"),
    ("creation_date", "CreationDate", "timestamp_ntz"),
    ("last_activity_date", "LastActivityDate", "timestamp_ntz"),
    ("score", "Score", "int"),
    ("view_count", "ViewCount", "int"),
    ("answer_count", "AnswerCount", "int"),
    ("comment_count", "CommentCount", "int"),
    ("owner_user_id", "OwnerUserId", "bigint"),
    ("title", "Title", "string"),
    ("tags", "Tags", "string"),
    ("body", "Body", "string"),
)

_CORRUPT = "_corrupt_record"

#: The usual ``<row>`` element with nothing after it; others take the longer ``nothing_after_root``.
_ONE_ROW = r"""(?s)^<row(?:\s++[^\s=<>"']++\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+'))*+\s*+(?:/>|>[^<]*+</row\s*+>)\s*+$"""


def parse_posts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Post rows of a dump, typed.

    Lines whose text, stripped of spaces and tabs, starts with ``<row`` are parsed as XML
    elements; prolog and wrapper lines drop, and a line that is cut off, not well-formed or
    has more after the element yields no row.  Absent attributes are null, entities are decoded and dates are read
    as written, without a time zone, to the millisecond.

    Each line is parsed once, inside a one-row generator: filters on the parsed fields
    (the well-formedness test here, ``post_type_id = 1`` in a caller) cannot be pushed
    below a generator, so the optimizer does not inline the XML parse into each of them.
    """
    text = blank_trimmed(F.col(line_col))
    schema = ", ".join(f"_{attr} string" for _, attr, _ in POST_ATTRIBUTES) + f", {_CORRUPT} string"
    doc = F.from_xml("text", schema, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                                   "ignoreSurroundingSpaces": "false"})
    rows = (lines.select(text.alias("text"))
            .filter(F.col("text").startswith("<row") & (F.col("text").rlike(_ONE_ROW) | nothing_after_root(F.col("text"))))
            .select(F.inline(F.array(F.struct(doc.alias("doc")))))
            .filter(F.col("doc").isNotNull() & F.col(f"doc.{_CORRUPT}").isNull()))
    return rows.select(*[F.col(f"doc._{attr}").try_cast(kind).alias(name)
                         for name, attr, kind in POST_ATTRIBUTES])
