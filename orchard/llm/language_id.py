"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  Document frequencies cover all
texts that may be learned from; the weights are trained with follow-the-regularised-leader
(FTRL-proximal) and elastic-net penalties on a bounded sample per language, and a temperature
fitted on the sample's held-back part turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from orchard.llm.textruns import mix

FEATURES = 1 << 12
GRAMS = (1, 2, 3)
#: Distinct labelled texts per language that the weights are fitted on.
ROWS_PER_LANGUAGE = 600
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
PASSES = 3
UNDETERMINED = "und"
_RUN_CHARS = 1 << 17


def _counts(texts: list[str]) -> np.ndarray:
    """Occurrences of each hashed character n-gram, one row per text."""
    small = [t.lower() for t in texts]
    chars = np.frombuffer("".join(small).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    doc = np.repeat(np.arange(len(small)), [len(t) for t in small])
    out = np.zeros(len(small) * FEATURES)
    value = np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        size = max(len(chars) - n + 1, 0)
        value = value[:size] * np.uint64(0x110000) + chars[n - 1:]
        same = doc[:size] == doc[n - 1:]
        if n in GRAMS:
            place = (mix(value[same] + np.uint64(n << 60)) % np.uint64(FEATURES)).astype(np.int64)
            out += np.bincount(doc[:size][same] * FEATURES + place, minlength=len(out))
    return out.reshape(-1, FEATURES)


def _long_counts(text: str) -> np.ndarray:
    """``_counts`` of one text, piece by piece.

    Neighbouring pieces share one character less than the longest n-gram has; n-grams within
    that overlap were counted twice and are taken out again.
    """
    small, lap = text.lower(), max(GRAMS) - 1
    total = np.zeros((1, FEATURES))
    for at in range(0, len(small), _RUN_CHARS):
        total += _counts([small[at:at + _RUN_CHARS + lap]])
        if at:
            total -= _counts([small[at:at + lap]])
    return total


def _profiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """``_counts`` of a whole column, in blocks of bounded size."""
    held, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        if len(text) > _RUN_CHARS:
            if held:
                yield _counts(held)
            yield _long_counts(text)
            held, chars = [], 0
            continue
        held.append(text)
        chars += len(held[-1])
        if chars >= _RUN_CHARS or len(held) == 256:
            yield _counts(held)
            held, chars = [], 0
    if held:
        yield _counts(held)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = counts * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(x: np.ndarray, y: np.ndarray, classes: int) -> np.ndarray:
    """Weights (features x classes); L1 leaves a feature at exactly 0 until it has earned a weight."""
    z, n = np.zeros((x.shape[1], classes)), np.zeros((x.shape[1], classes))
    order = np.random.default_rng(0)

    def weights(at) -> np.ndarray:
        active = np.abs(z[at]) > L1
        return np.where(active, -(z[at] - np.sign(z[at]) * L1) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2), 0.0)
    for _ in range(PASSES):
        for i in order.permutation(len(x)):
            at = np.flatnonzero(x[i])
            w = weights(at)
            error = _softmax(x[i, at] @ w)
            error[y[i]] -= 1
            gradient = np.outer(x[i, at], error)
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / RATE
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the scores that makes the right languages most likely."""
    grid = np.geomspace(0.01, 10, 61)
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(y)), y], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    """A fitted model; ``predict`` gives a struct (lang, score) for a text column."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> Column:
        languages, idf, weights = np.array([*self.languages, UNDETERMINED]), self.idf, self.weights / self.temperature

        @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
        def predict(texts: pa.Array) -> pa.Array:
            lettered = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool)
            best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            if len(languages) > 1:
                p = np.concatenate([_softmax(_weighted(c, idf) @ weights) for c in _profiles(texts)] or [np.zeros((0, 1))])
                best[lettered], score[lettered] = p.argmax(axis=1)[lettered], p.max(axis=1)[lettered]
            return pa.StructArray.from_arrays([pa.array(languages[best].tolist(), pa.string()), pa.array(score)], ["lang", "score"])
        return predict.asNondeterministic()(F.col(text))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``labelled`` whose language is not null.

    Without such rows the model answers ``und`` with score 0, as it does for a text that is
    null or has no letter.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).filter("lang is not null and text is not null")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for counts in _profiles(batch.column(0)):
                seen += (counts > 0).sum(axis=0)
                n += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.concatenate(([n], seen)))], ["feature", "docs"])

    seen = dict(rows.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature").agg(F.sum("docs")).collect())
    total = seen.get(-1, 0)
    idf = np.log((1 + total) / (1 + np.array([seen.get(i, 0) for i in range(FEATURES)]))) + 1
    # The sample is drawn from distinct texts, so its share has to be one of distinct texts, too.
    sizes = dict(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)

    @F.arrow_udf(BinaryType())
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for c in _profiles(texts) for row in c.astype(np.float32)], pa.binary())

    shares = F.create_map(*(F.lit(v) for k in languages for v in (k, min(1.0, ROWS_PER_LANGUAGE / sizes[k]))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)
    # Copies of one text are drawn together, so each text counts once: a text that repeats a lot cannot swell the sample.
    sample = rows.filter(drawn).distinct().select("lang", profile("text").alias("x")).toArrow()
    x = _weighted(np.stack([np.frombuffer(v.as_py(), np.float32) for v in sample["x"]]), idf) if len(sample) else np.zeros((0, FEATURES))
    y = np.array([languages.index(v) for v in sample["lang"].to_pylist()], np.int64)
    order = np.random.default_rng(1).permutation(len(y))
    held = order[:len(y) // 5]
    weights = train_ftrl(x[order[len(held):]], y[order[len(held):]], len(languages))
    temperature = fit_temperature(x[held] @ weights, y[held]) if len(held) else 1.0
    return LanguageModel(languages, idf, weights, temperature)
