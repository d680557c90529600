"""Line and word-count jobs over the ``documents`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators import text as ops
from orchard.plans._io import table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("text")


def line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.document_line_count(_docs(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count(_docs(spark, data_dir))


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalized_word_count(_docs(spark, data_dir))


def words_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.words_by_frequency(_docs(spark, data_dir))


LINE_COUNT_SQL = """
SELECT CAST(coalesce(sum(len(string_split(text, chr(10)))), 0) AS BIGINT) AS n
FROM documents WHERE text IS NOT NULL
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\n]')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

NORMALIZED_WORD_COUNT_SQL = """
SELECT lower(word) AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[^A-Za-z0-9_]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY lower(word)
"""

WORDS_BY_FREQUENCY_SQL = NORMALIZED_WORD_COUNT_SQL.strip() + "\nORDER BY n, word"
