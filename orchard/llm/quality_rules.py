"""Quality rules as a bitmask ledger.

``ledger`` measures every document once and stores, beside the measurements, one integer
whose bit ``i`` says that rule ``i`` failed.  A policy is a named, versioned set of rules;
applying one, comparing two, or asking what a rule costs needs only that integer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orchard.llm.textruns import SPACED, Run, byte_class, mix, ngrams, runs, spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_small_letters")

#: Rule name -> SQL condition under which a document fails it.  The position is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 60 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "n_capitals > n_small_letters",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "base-1": ("few_words", "repeated_phrases"),
    "web-1": ("few_words", "repeated_phrases", "symbols", "duplicate_lines", "capitals"),
    "web-2": tuple(RULES),
}

_LINE = ~byte_class((0x0A, 0x0A))
_SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_CAPITALS, _SMALL = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A))
_CODE_POINT_START = ~byte_class((0x80, 0xBF))


def _per_document(run: Run, docs: np.ndarray) -> np.ndarray:
    return np.bincount(docs, minlength=len(run))


def _measure_run(run: Run) -> list[np.ndarray]:
    words, lines = spans(run, SPACED), spans(run, _LINE)
    worded = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_docs = lines.doc[worded]
    keys = mix(lines.hash[worded] + line_docs.astype(np.uint64))
    distinct = line_docs[np.unique(keys, return_index=True)[1]]

    triples, first = ngrams(words, 3)
    keys = mix(triples + words.doc[first].astype(np.uint64))
    _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for k in range(3):
        repeated[first[size[group] > 1] + k] = True

    n_lines = _per_document(run, line_docs)
    return [_per_document(run, words.doc),
            run.sums(SPACED[run.data] & _CODE_POINT_START[run.data]),
            run.sums(_SYMBOLS[run.data]),
            n_lines - _per_document(run, distinct),
            _per_document(run, words.doc[repeated]),
            n_lines,
            run.sums(_CAPITALS[run.data]),
            run.sums(_SMALL[run.data])]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measure(texts: pa.Array) -> pa.Array:
    parts = [_measure_run(run) for run in runs(texts)]
    columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(MEASURES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: every measurement and the bitmask ``failures``.

    Words are separated by white space, a line counts if it has a word, and repeated words
    are those inside a three-word window that occurs more than once.  A null text measures
    as empty.  Rows keep their columns; a column already named ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", _measure.asNondeterministic()(F.col(text)))
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for name in MEASURES:
            condition = condition.replace(name, f"quality.{name}")
        failures = failures + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0))
    return measured.withColumn("quality", F.col("quality").withField("failures", failures))


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def accepted(policy: str, failures: str = "quality.failures") -> Column:
    """Whether a policy keeps the document."""
    return F.col(failures).bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only_this) per rule of a policy: documents that fail the rule, and
    those that would be kept if the policy lacked it.

    Documents are first counted per failure mask, so the rest works on a few rows however
    large the ledger is.
    """
    counts = (ledger.groupBy(F.col("quality.failures").bitwiseAND(F.lit(mask(policy))).alias("failures"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask_).cast("long").alias("bit"))
                      for rule, mask_ in ((r, 1 << list(RULES).index(r)) for r in POLICIES[policy])))
    has = F.col("failures").bitwiseAND(F.col("r.bit")) != 0
    return (counts.select("failures", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(has, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this")))
