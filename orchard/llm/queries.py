"""Ready queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (decontamination, fill_in_middle, language_id, license_scan, near_duplicates, packing, quality_classifier, quality_rules,
                         sharding, toxicity, url_filter, warc)
from orchard.sources.tables import read_table

SHARD_BYTES = 32 << 20


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents: good means of high quality and not toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC files and read back: what its record says of the payload."""
    records = warc.archive_round_trip(read_table(spark, data_dir, "pages"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document from co-trained text and metadata classifiers."""
    scored = quality_classifier.score_quality(read_table(spark, data_dir, "documents"), good_labels(spark, data_dir))
    return scored.select("doc_id", "text_score", "metadata_score", "score", (F.col("score") >= 0.5).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens, one row per piece."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with no shard over 32 MB of text."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARD_BYTES)
    return shards.select("doc_id", "shard_id", "shard_bits", "shard_bytes")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or edited."""
    return decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the web policy's verdict for every document."""
    ledger = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return ledger.select("doc_id", *(f"quality.{m}" for m in measures), (~quality_rules.accepted("base-1")).alias("base_failed"),
                         quality_rules.accepted("web-2").alias("kept"), "quality.failures")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every page by URL rules, and by URL language models where none fits."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    places, base = F.col("license.places"), F.array_distinct("license.places.label")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select("doc_id", "license.n_words", F.size(places).cast("long").alias("n_base"),
                        F.array_min("license.places.word").alias("first_word"), F.array_max("license.places.word").alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.array_union(base, "license.template_labels")).alias("labels"),
                        "license.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is never learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(3)) == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training: its cuts, and digests of the output and of the text rebuilt from it."""
    found = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    output, form = F.col("fim.output"), F.col("fim.form")
    return found.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", F.sha2(output, 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restore(output, form), 256).alias("restored_sha256"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of a quarter of the ids are never learned from.

    ``toxic`` applies the threshold calibrated for the document's language, ``predicted`` a common one.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"), "lang")
            .select("doc_id", "held_out", "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
                    model.is_toxic("score", "lang").alias("toxic")))
