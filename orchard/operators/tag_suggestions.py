"""Learning which tags fit a text, and suggesting tags for new texts.

The model is two tables.  ``weights`` says how much likelier a word makes a tag, for words that make
it clearly likelier; ``tags`` holds how common each tag is.  Common words fit every tag equally and
get no row, so suggesting joins each text with few rows, and the model grows with the
vocabulary, not with the number of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions.text import normalized_words
from orchard.sources.tables import staged, write_table

#: As many imagined texts with a tag hold its words as often as any text does, so rare tags need evidence.
SMOOTHING = 5.0
#: Log-likelihood ratios up to this are left out.
LEAST_WEIGHT = 0.1


def tag_list(tags: Column) -> Column:
    """The distinct non-empty texts between ``<`` and the next ``>``; none for null."""
    found = F.array_distinct(F.regexp_extract_all(F.coalesce(tags, F.lit("")), F.lit("<([^>]*)>"), F.lit(1)))
    return F.filter(found, lambda t: t != "")


def _words(questions: DataFrame, *others: str) -> DataFrame:
    """One row per question and distinct word of its title and body."""
    return questions.select(*others, F.explode(F.array_distinct(normalized_words(F.concat_ws(" ", "title", "body")))).alias("word"))


def train_tag_model(questions: DataFrame, folder: str) -> None:
    """Learn from ``questions(title, body, tags)`` and save the model in ``folder``; untagged ones teach nothing."""
    known = staged(questions.select("title", "body", tag_list(F.col("tags")).alias("tags")).filter(F.size("tags") > 0), "tagged")
    total = known.count()
    tags = staged(known.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag")), "tags")
    words = _words(known, "tags")
    common = words.groupBy("word").agg((F.count(F.lit(1)) / F.lit(float(max(total, 1)))).alias("share"))
    together = words.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count(F.lit(1)).alias("n"))
    given_tag = (F.col("n") + SMOOTHING * F.col("share")) / (F.col("n_tag") + SMOOTHING)
    weights = together.join(tags, "tag").join(common, "word").select("word", "tag", F.log(given_tag / F.col("share")).alias("weight"))
    write_table(weights.filter(F.col("weight") > LEAST_WEIGHT), f"{folder}/weights")
    write_table(tags.select("tag", "n_tag", F.log(F.col("n_tag") / F.lit(float(max(total, 1)))).alias("prior")), f"{folder}/tags")


def suggest_tags(spark: SparkSession, folder: str, questions: DataFrame, k: int = 3) -> DataFrame:
    """``(id, rank, tag)``: the ``k`` tags of the saved model that fit each of ``questions(id, title, body)`` best.

    Every question gets ``k`` different tags, or all if the model knows fewer: where its words
    point to none, the most common tags follow.  Ties go to the smaller tag.
    """
    tags = spark.read.parquet(f"{folder}/tags")
    usual = [r.tag for r in tags.orderBy(F.desc("n_tag"), "tag").limit(k).collect()]
    evidence = _words(questions, "id").join(spark.read.parquet(f"{folder}/weights"), "word").select("id", "tag", "weight")
    always = questions.select("id", F.explode(F.array(*map(F.lit, usual)).cast("array<string>")).alias("tag"), F.lit(0.0).alias("weight"))
    scored = (evidence.union(always).groupBy("id", "tag").agg(F.sum("weight").alias("weight")).join(tags, "tag")
              .select("id", "tag", F.round(F.col("weight") + F.col("prior"), 6).alias("score")))
    best = Window.partitionBy("id").orderBy(F.desc("score"), "tag")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("id", "rank", "tag")
