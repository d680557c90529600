"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and is written before the next
starts.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules
from orchard.llm.queries import good_labels, tokenizer_path
from orchard.sources.tables import read_table, staged

#: Items with fewer words must occur whole and unchanged, as any text may resemble them.
EDITABLE_WORDS = 8
#: Items with fewer words are too common to be told from any other text.
LEAST_WORDS = 2


#: Text that Python workers receive at a time; the default of 64 MB costs each worker several times that.
BATCH_BYTES = 4 << 20


def small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make the session hand texts to Python in batches of ``BATCH_BYTES`` from this stage on."""
    @wraps(stage)
    def bounded(spark: SparkSession, *args, **options) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, *args, **options)
    return bounded


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns]


@small_batches
def keep_well_formed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the current web policy's quality rules reject, null and empty texts among them."""
    whole = docs.select(F.struct(*_columns(docs)).alias("document"), "text")
    return quality_rules.ledger(whole).filter(quality_rules.accepted("web-2")).select("document.*")


@small_batches
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers think more likely bad or toxic than good.

    Without labels of both kinds all documents stay.
    """
    whole = docs.select(F.struct(*_columns(docs)).alias("document"), "doc_id", "text", "source", "lang", "n_chars")
    return quality_classifier.score_quality(whole, good_labels(spark, data_dir)).filter("score >= 0.5").select("document.*")


@small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat both id and text one stays.  An id that stands for several texts
    stays if one of them is its group's first, and documents without an id stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs).filter("doc_id is not null")
    ids = staged(groups.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("first"), F.count(F.lit(1)).alias("n"))
                 .filter("not first or n > 1"), "ids")
    kept = docs.join(ids.filter("not first"), "doc_id", "left_anti")
    repeated = ids.filter("first")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(_columns(docs))


@small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str, editable_words: int = EDITABLE_WORDS,
                         least_words: int = LEAST_WORDS) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Items of ``editable_words`` or more words count in edited copies, too; shorter ones only word
    for word.  Items of fewer than ``least_words`` words are not searched: a single word, such as
    the answer "yes", does not show that a document holds the benchmark.  With 1 and 1 every item is
    searched and edited copies of each count.

    Documents are told apart by their text's hash, so missing and repeated ids play no role.  The
    leaked hashes are written first: Spark then knows their size and, unless they are many, compares
    them where the documents lie instead of shuffling whole texts.
    """
    key, items = F.xxhash64("text"), read_table(spark, data_dir, "benchmark")
    n_words = F.size(F.filter(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda word: word != ""))
    found = decontamination.find_contamination(docs.select(key.alias("key"), "text"), items.filter(n_words >= least_words), id="key",
                                               least_score=F.when(n_words >= editable_words, 0.6).otherwise(1.0))
    leaked = staged(found.select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, key == F.col("_leaked"), "left_anti")


@small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences, one row per piece."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_well_formed),
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
