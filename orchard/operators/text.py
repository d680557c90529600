"""Line and word counts over document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.text import normalized_words, space_tokens


def document_line_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Total lines over all texts: a text with m newlines has m + 1 lines; null has none."""
    pieces = F.size(F.split(F.col(text_col), "\n", -1))
    return (docs.filter(F.col(text_col).isNotNull())
            .agg(F.coalesce(F.sum(pieces.cast("bigint")), F.lit(0).cast("bigint")).alias("n")))


def word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each token split at single spaces (and line breaks), exact text.

    Tokens are counted with a partial aggregate in each task before the shuffle, so
    frequent words do not concentrate raw rows in one task.
    """
    return (docs.select(F.explode(space_tokens(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def normalized_word_count(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each lower-cased token split at runs of non-word characters."""
    return (docs.select(F.explode(normalized_words(F.col(text_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def words_by_frequency(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The whole normalised vocabulary from rarest to most frequent, ties by word."""
    return normalized_word_count(docs, text_col).orderBy("n", "word")
