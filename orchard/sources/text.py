"""Delimited text readers: CSV with or without header, rating dumps and item catalogues.

All readers take a declared schema (no inference pass over the data) and read
permissively, so surplus fields are ignored and unparsable fields become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RATING_SCHEMA = "user_id bigint, item_id bigint, rating int, ts bigint"
PEOPLE_SCHEMA = "person_id bigint, name string, age int, friends int"

#: Stands for an unquoted empty field while reading, so that quoted ones stay apart from it.
_ABSENT = "\u0001"


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
                   header: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Headerless (or header) delimited records typed by ``schema``.

    Fields beyond the schema are ignored, missing or unparsable fields are null.  Quotes
    are honoured, so a quoted field may contain the separator and doubled quotes.  An empty
    field is null, a quoted empty one is an empty text.
    """
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .option("encoding", encoding)
            .option("enforceSchema", "true")
            .option("escape", '"')
            .option("nullValue", _ABSENT)
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the values (costs an extra scan)."""
    return (spark.read.option("header", "true").option("inferSchema", "true").option("escape", '"')
            .option("nullValue", _ABSENT).csv(path))


def read_people_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """People records ``person_id,name,age,friends`` with a declared schema."""
    return read_delimited(spark, path, PEOPLE_SCHEMA, sep=",", header=header)


def read_ratings_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Rating lines ``user_id<sep>item_id<sep>rating<sep>ts`` into typed rows.

    ``sep`` may be a tab or the two-character ``::``.  Works on any Hadoop file system
    URI (local, ``hdfs://``, ``s3a://``).  An empty or non-integer field becomes null and
    fields past the fourth are ignored.
    """
    lines = spark.read.text(path)
    fields = F.split(F.col("value"), _literal_pattern(sep), -1)
    return lines.select(
        F.get(fields, 0).try_cast("bigint").alias("user_id"),
        F.get(fields, 1).try_cast("bigint").alias("item_id"),
        F.get(fields, 2).try_cast("int").alias("rating"),
        F.get(fields, 3).try_cast("bigint").alias("ts"),
    )


def read_item_titles(spark: SparkSession, path: str, sep: str = "|",
                     encoding: str = "ISO-8859-1") -> DataFrame:
    """First two fields of an item catalogue in a legacy charset: ``(item_id, title)``.

    Lines with fewer than two fields, a non-integer id or an empty title are skipped;
    the title keeps its spaces and accents.
    """
    schema = StructType([StructField("raw_id", StringType()), StructField("title", StringType())])
    df = (spark.read.schema(schema)
          .option("sep", sep)
          .option("header", "false")
          .option("mode", "PERMISSIVE")
          .option("encoding", encoding)
          .option("quote", "\u0000")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return (df.select(F.col("raw_id").try_cast(LongType()).alias("item_id"), "title")
            .filter(F.col("item_id").isNotNull() & F.col("title").isNotNull() & (F.col("title") != "")))


def line_count(lines: DataFrame) -> DataFrame:
    """Number of lines of a text DataFrame (column ``value``): one row ``n``."""
    return lines.agg(F.count(F.lit(1)).alias("n"))


def field_count_profile(lines: DataFrame, sep: str = "^", line_col: str = "line") -> DataFrame:
    """How many ``sep``-separated fields each line holds, as ``(n_fields, n_lines)``.

    Trailing separators are stripped first and no quoting is honoured; an empty line has
    one field.  The sum of ``n_lines`` equals the number of lines.
    """
    pattern = _literal_pattern(sep)
    stripped = F.regexp_replace(F.col(line_col), f"(?:{pattern})+$", "")
    return (lines.select(F.size(F.split(stripped, pattern, -1)).alias("n_fields"))
            .groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))
            .orderBy("n_fields"))


def _literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
