"""A word index over documents, and ranked answers to searches of several words.

The index has three tables.  ``postings`` holds one row per word and document, in folders by a hash
of the word and sorted by word, so a search reads the rows of its own words and little else.
``documents`` holds what is shown of a document, sorted by its number, and ``totals`` the number of
documents and their mean length.  Documents are ranked with BM25.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.text import normalized_words
from orchard.operators.splits import global_positions
from orchard.sources.tables import staged, write_table

#: Folders that the words are spread over.
BUCKETS = 64
#: How soon repeats of a word stop to count, and how much a document's length does.
SATURATION, LENGTH = 1.2, 0.75


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def write_index(documents: DataFrame, folder: str, text: tuple[str, ...] = ("title", "body"), shown: tuple[str, ...] = ("id", "title")) -> None:
    """Index the distinct rows of ``documents`` by the words of their ``text`` columns.

    Documents are numbered in the order of all columns, nulls first, which settles ties later.
    Nulls count as empty.
    """
    numbered = staged(global_positions(documents.distinct(), [F.asc(c) for c in documents.columns], "doc"), "documents")
    words = normalized_words(F.concat_ws(" ", *text))
    # A generator of one row, so that a text is split and counted once and not again for each of its words.
    split = numbered.select("doc", F.inline(F.array(F.struct(F.size(words).alias("length"), words.alias("words")))))
    found = split.select("doc", "length", F.explode("words").alias("word"))
    postings = found.groupBy("word", "doc", "length").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", _bucket(F.col("word")))
    # Sorting by range also splits a word that most documents hold over many files.
    (postings.repartitionByRange("bucket", "word", "doc").sortWithinPartitions("bucket", "word", "doc")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/postings"))
    write_table(numbered.select("doc", *shown).orderBy("doc"), f"{folder}/documents")
    write_table(numbered.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size(words)).alias("mean_length")), f"{folder}/totals")


def search_index(spark: SparkSession, folder: str, searches: list[str], k: int = 10) -> DataFrame:
    """``(search, rank, ..., score)``: the ``k`` best documents for each search, with their shown columns.

    A document is found if it has one of the search's words; each word counts once.  Scores are
    rounded to 6 decimals and ties go to the document that comes first in the index.  Searches
    without a word or a match give no rows.
    """
    asked = (spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
             .select("search", F.explode(F.array_distinct(normalized_words(F.col("search")))).alias("word")))
    words = sorted({r.word for r in asked.select("word").distinct().collect()})
    buckets = [r.b for r in spark.createDataFrame([(w,) for w in words], "word string").select(_bucket(F.col("word")).alias("b")).distinct().collect()]
    postings = spark.read.parquet(f"{folder}/postings").filter(F.col("bucket").isin(buckets) & F.col("word").isin(words))
    totals = spark.read.parquet(f"{folder}/totals").first()
    holding = {r.word: r.n for r in postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = [(w, math.log(1 + (totals.documents - n + 0.5) / (n + 0.5))) for w, n in holding.items()]
    terms = asked.join(F.broadcast(spark.createDataFrame(weights, "word string, weight double")), "word")

    relative = F.col("length") / F.lit(totals.mean_length)
    part = F.col("weight") * F.col("n") * (SATURATION + 1) / (F.col("n") + SATURATION * (1 - LENGTH) + SATURATION * LENGTH * relative)
    scored = (postings.join(F.broadcast(terms), "word").groupBy("search", "doc").agg(F.round(F.sum(part), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "doc")
    ranked = staged(scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k), "ranked")
    # At most k documents per search are looked up, by number, so most of the table is skipped.
    numbers = [r.doc for r in ranked.select("doc").distinct().collect()]
    shown = spark.read.parquet(f"{folder}/documents").filter(F.col("doc").isin(numbers))
    return ranked.join(F.broadcast(shown), "doc").select("search", "rank", *(c for c in shown.columns if c != "doc"), "score")
