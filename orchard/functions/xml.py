"""Testing whether a text is one XML element.

Spark's XML reader stops at the end of the root element, so it says nothing about what follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTSIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<!DOCTYPE[^>\[]*(?:\[[^\]]*\]\s*)?>"
_TAG = r"""<(?:[^<>"']|"[^"]*"|'[^']*')*+>"""


def nothing_after_root(text: Column) -> Column:
    """Whether a text begins with an element that only white space and comments follow.

    Counts how deep each tag lies, so an element may hold others of its own name.  Whether the
    element itself is well-formed is for the XML reader to say.
    """
    plain = F.regexp_replace(text, _OUTSIDE, "")
    steps = F.transform(F.regexp_extract_all(plain, F.lit(_TAG), F.lit(0)), lambda tag: F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1))
    zero = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))

    def count(seen: Column, step: Column) -> Column:
        depth = seen["depth"] + step
        return F.struct(depth.alias("depth"), (seen["roots"] + F.when(depth == 0, 1).otherwise(0)).alias("roots"))

    end = F.aggregate(steps, zero, count)
    return plain.rlike(r"\A\s*<") & plain.rlike(_TAG + r"\s*\z") & (end["depth"] == 0) & (end["roots"] == 1)
