"""Scoring documents with two classifiers that teach each other (co-training).

One classifier sees only the text: which words occur, and coarse shares of symbols, capitals
and repeated words.  The other sees only metadata such as source, language and length.  In
each round either one labels the documents it is surest about, among all without a label,
for the other to learn from.  Both are then calibrated on held-back labels and combined as
independent evidence.

The labelled documents that the models are fitted on are a bounded sample; every document is
scored on its whole text, in each round and at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from orchard.llm.textruns import ALPHANUMERIC, SPACED, byte_class, mix, runs, spans, word_hash

#: Most labelled documents that the models are fitted on.
LABELLED_ROWS = 6000
ROUNDS, PER_ROUND, CONFIDENT = 3, 200, 0.95
#: Features a model may use, and how significant a word's difference between classes must be.
MOST_FEATURES, LEAST_Z = 300, 4.0

#: Steps into which each share is divided.
LEVELS = 32
_CAPITALS, _LETTERS = byte_class((0x41, 0x5A)), byte_class((0x41, 0x5A), (0x61, 0x7A))
_SYMBOLS = byte_class((0x21, 0x2B), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _text_features(texts: pa.Array):
    """Per run: its number of documents, and (document, feature) pairs without repeats."""
    for run in runs(texts):
        words = spans(run, ALPHANUMERIC, fold=True)
        _, once = np.unique(mix(words.hash + words.doc.astype(np.uint64)), return_index=True)
        n_words = np.maximum(np.bincount(words.doc, minlength=len(run)), 1)
        shares = (run.sums(_SYMBOLS[run.data]) / np.maximum(run.sums(SPACED[run.data]), 1),
                  run.sums(_CAPITALS[run.data]) / np.maximum(run.sums(_LETTERS[run.data]), 1),
                  np.bincount(words.doc[once], minlength=len(run)) / n_words)
        docs, features = [words.doc[once]], [words.hash[once].view(np.int64)]
        for k, share in enumerate(shares):
            docs.append(np.arange(len(run)))
            features.append(k * LEVELS + np.minimum((share * LEVELS).astype(np.int64), LEVELS - 1))
        yield len(run), np.concatenate(docs), np.concatenate(features)


def _features(texts: pa.Array) -> pa.Array:
    """The text features of each document as a list."""
    out = []
    for n, docs, features in _text_features(texts):
        order = np.argsort(docs, kind="stable")
        out += np.split(features[order], np.searchsorted(docs[order], np.arange(1, n)))
    return pa.array(out, pa.list_(pa.int64()))


_feature_lists = F.arrow_udf(_features, ArrayType(LongType()))


def metadata_features(docs: DataFrame, columns: tuple[str, ...]) -> Column:
    """Each column as a ``name=value`` string; numbers count by their power of two."""
    kinds, parts = dict(docs.dtypes), []
    for name in columns:
        value = F.col(f"`{name}`")
        if kinds[name] in ("int", "bigint", "double", "float", "smallint"):
            value = F.floor(F.log2(F.greatest(value, F.lit(1))))
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(""))))
    return F.array(*parts) if parts else F.array().cast("array<string>")


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(15):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


@dataclass
class View:
    """A linear model over sparse yes-or-no features."""

    features: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, rows: list[np.ndarray], good: np.ndarray, least_z: float) -> View:
        names, at = np.unique(np.concatenate(rows), return_inverse=True)
        label = np.repeat(good, [len(r) for r in rows])
        on, off = (np.bincount(at, weights=w, minlength=len(names)) for w in (label, 1 - label))
        n_on, n_off = max(good.sum(), 1), max((1 - good).sum(), 1)
        share = (on + off) / len(rows)
        z = np.abs(on / n_on - off / n_off) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_on + 1 / n_off))
        features = names[np.sort(np.argsort(-z, kind="stable")[:min(MOST_FEATURES, int((z >= least_z).sum()))])]
        return cls(features, _logistic(_matrix(rows, features), good))

    def raw(self, rows: list[np.ndarray]) -> np.ndarray:
        return _matrix(rows, self.features) @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, rows: list[np.ndarray], good: np.ndarray) -> None:
        """Fit slope and shift so that scores read as log-odds."""
        self.slope, self.shift = _logistic(self.raw(rows)[:, None], good, ridge=1e-3)

    def table(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Features, calibrated weights and intercept."""
        return self.features, self.weights[:-1] * self.slope, float(self.weights[-1] * self.slope + self.shift)


def _known(features: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are among the sorted ``features``, and where."""
    at = np.searchsorted(features, found)
    known = np.flatnonzero(np.append(features, 0)[at] == found)
    known = known[at[known] < len(features)]
    return known, at[known]


def _matrix(rows: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), len(features)))
    for i, row in enumerate(rows):
        out[i, _known(features, row)[1]] = 1
    return out


def _scorer(text_view: View, meta_view: View) -> Callable[[pa.Array, pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function of texts and metadata features that gives either view's log-odds of being good."""
    features, weights, text_base = text_view.table()
    names, meta_weights, meta_base = meta_view.table()
    by_name = dict(zip(names.tolist(), meta_weights.tolist()))

    def evidence(n: int, docs: np.ndarray, found: np.ndarray) -> np.ndarray:
        known, at = _known(features, found)
        return np.bincount(docs[known], weights=weights[at], minlength=n)

    def score(texts: pa.Array, metas: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        by_text = np.concatenate([evidence(*run) for run in _text_features(texts)] or [np.zeros(0)]) + text_base
        hashes, place = np.unique(np.array([x or "" for x in metas.flatten().to_pylist()], object), return_inverse=True)
        found = np.array([by_name.get(h, 0.0) for h in word_hash(hashes.tolist()).view(np.int64).tolist()])
        by_meta = found[place].reshape(len(metas), -1).sum(axis=1) + meta_base if len(hashes) else np.full(len(metas), meta_base)
        return by_text, by_meta
    return score


def _surest(pool: DataFrame, views: list[View], used: set[int]) -> list[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """(view, label, key, text features, metadata features) of the documents either view is surest about.

    ``pool`` has ``_key``, ``_text`` and ``_meta``; equal documents share a key and count once.
    """
    score, taken, least = _scorer(*views), np.array(sorted(used), np.int64), np.log(CONFIDENT / (1 - CONFIDENT))
    kinds = [(view, label) for view in (0, 1) for label in (1, 0)]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0))] * len(kinds)
        for batch in batches:
            keys, odds = batch.column(0).to_numpy(), score(batch.column(1), batch.column(2))
            free = ~np.isin(keys, taken)
            for kind, (view, label) in enumerate(kinds):
                sure = odds[view] if label else -odds[view]
                at = free & (sure >= least)
                key, once = np.unique(np.concatenate((top[kind][0], keys[at])), return_index=True)
                sure = np.concatenate((top[kind][1], sure[at]))[once]
                first = np.lexsort((key, -sure))[:PER_ROUND]
                top[kind] = key[first], sure[first]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(kinds)), [len(k) for k, _ in top])),
                                          *(pa.array(np.concatenate(column)) for column in zip(*top))], ["kind", "key", "sure"])

    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.desc("sure"), "key"))
    chosen = (pool.select("_key", "_text", "_meta").mapInArrow(best, "kind long, key long, sure double")
              .groupBy("kind", "key").agg(F.max("sure").alias("sure"))
              .withColumn("place", place).filter(F.col("place") <= PER_ROUND).orderBy("kind", "place").collect())
    if not chosen:
        return []

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column(0).to_pylist()
            fresh = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
            if fresh:
                found = batch.take(pa.array(fresh))
                yield pa.RecordBatch.from_arrays([found.column(0), _features(found.column(1)), found.column(2)], ["_key", "text", "_meta"])

    rows = (pool.select("_key", "_text", "_meta").filter(F.col("_key").isin(sorted({r.key for r in chosen})))
            .mapInArrow(once, "_key long, text array<long>, _meta array<string>").dropDuplicates(["_key"]).toArrow())
    features = dict(zip(rows["_key"].to_pylist(), zip(_text_rows(rows["text"]), _meta_rows(rows["_meta"]))))
    return [(*kinds[r.kind], r.key, *features[r.key]) for r in chosen]


def _text_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(v.values) for v in column]


def _meta_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.unique(word_hash(v.as_py()).view(np.int64)) for v in column]


def co_train(text: list[np.ndarray], meta: list[np.ndarray], good: np.ndarray, surest: Callable) -> tuple[View, View, float]:
    """Fit both views to labelled rows; ``good`` is 1 or 0.  Returns them and the prior log-odds.

    ``surest`` takes the views and the keys already used, and answers like ``_surest``.
    """
    order = np.random.default_rng(0).permutation(len(good))
    held, own = order[:len(order) // 5], order[len(order) // 5:]
    pick = lambda rows, at: [rows[i] for i in at]
    sides = [(rows, z, pick(rows, own), good[own].tolist()) for rows, z in ((text, LEAST_Z), (meta, 0.0))]
    used: set[int] = set()
    for turn in range(ROUNDS + 1):
        views = [View.fit(known, np.array(labels, float), z) for _, z, known, labels in sides]
        for view, (rows, *_) in zip(views, sides):
            if len(set(good[held])) == 2:
                view.calibrate(pick(rows, held), good[held].astype(float))
        found = surest(views, used) if turn < ROUNDS else []
        if not found:
            break
        for view, label, key, *features in found:
            if key not in used:
                used.add(key)
                sides[1 - view][2].append(features[1 - view])
                sides[1 - view][3].append(label)
    share = np.clip(good.mean(), 0.01, 0.99)
    return *views, float(np.log(share / (1 - share)))


def score_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                  metadata: tuple[str, ...] = ("source", "lang", "n_chars"), good: str = "good") -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score`` and ``score``: probabilities of being good.

    ``labels`` has the ids of some documents and a boolean ``good``; null ids and labels are
    ignored, and of contradictory labels the bad one counts.  If the labelled documents are
    not of both kinds there is nothing to tell apart and every score is 1.  A null text
    counts as empty.  Columns already named like the new ones are replaced.
    """
    present = docs.select(F.col(id).cast("long").alias("_id")).distinct()
    known = (labels.select(F.col(id).cast("long").alias("_id"), F.col(good).cast("boolean").cast("int").alias("_good"))
             .filter("_id is not null and _good is not null").groupBy("_id").agg(F.min("_good").alias("_good"))
             .join(present, "_id", "left_semi").orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS))
    known = docs.sparkSession.createDataFrame(known.toArrow(), known.schema)
    described = docs.withColumn("_meta", metadata_features(docs, metadata))
    slim = described.select(F.col(id).cast("long").alias("_id"), F.col(text).alias("_text"), "_meta")
    sample = slim.join(F.broadcast(known), "_id").select(F.col("_good").alias("good"), _feature_lists("_text").alias("text"), "_meta").toArrow()
    labelled = np.array(sample["good"].to_pylist(), np.int64)
    new = ("text_score", "metadata_score", "score")
    if not {0, 1} <= set(labelled.tolist()):
        return docs.drop(*new).withColumns({name: F.lit(1.0) for name in new})
    pool = slim.join(F.broadcast(known), "_id", "left_anti").withColumn("_key", F.xxhash64("_text", "_meta"))
    text_view, meta_view, prior = co_train(_text_rows(sample["text"]), _meta_rows(sample["_meta"]), labelled,
                                           lambda views, used: _surest(pool, views, used))
    log_odds = _scorer(text_view, meta_view)

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in new]))
    def score(texts: pa.Array, metas: pa.Array) -> pa.Array:
        by_text, by_meta = log_odds(texts, metas)
        return pa.StructArray.from_arrays([pa.array(_sigmoid(z)) for z in (by_text, by_meta, by_text + by_meta - prior)], list(new))

    scored = described.drop(*new).withColumn("_scores", score.asNondeterministic()(F.col(text), F.col("_meta")))
    return scored.select(*(F.col(f"`{c}`") for c in docs.columns if c not in new), "_scores.*")
