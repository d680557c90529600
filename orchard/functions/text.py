"""Tokenising rules shared by the word-count and hashtag jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII letters, ASCII digits and underscore.  Accented and
# other non-ASCII letters are separators, as with the ASCII-only ``\W`` class.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def blank_trimmed(col: Column) -> Column:
    """Remove leading and trailing spaces and tabs (Spark's ``trim`` leaves tabs)."""
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+$", "")


def space_tokens(text: Column) -> Column:
    """Non-empty tokens of a text split at every single space and every newline."""
    return F.filter(F.split(text, "[ \n]"), lambda t: t != "")


def normalized_words(text: Column) -> Column:
    """Lower-cased non-empty tokens of a text split at runs of non-word characters."""
    pieces = F.filter(F.split(text, NON_WORD_RUN), lambda t: t != "")
    return F.transform(pieces, lambda t: F.lower(t))
