"""Toxicity scores from a convolutional text classifier.

Words become vectors by hashing: a word's vector is the sum of those of the whole word and of its
first letters, so that forms of one stem are alike.  Filters of several widths slide over the
words, each keeps its highest answer anywhere in the text, and a logistic unit weighs these.  One
offensive passage therefore counts the same in a short text and a very long one.

The network learns from every labelled text.  These are dealt into parts of bounded size; in each
pass every part trains its own copy of the network in numpy, and Spark averages what they changed.
Every text is read whole, in training as in scoring.  Only texts that have a label are shuffled, and
they are compressed for it, so that training needs less disk than the documents themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from orchard.llm.textruns import ALPHANUMERIC, Run, mix, runs, spans
from orchard.sources.tables import brief_shuffle_files

#: Labelled texts that one copy of the network is trained on, and the parameters that are averaged together.
PART_ROWS, PIECE = 4000, 4096
SLOTS, DIMENSIONS = 1 << 14, 16
#: Bytes of a word's beginning that have a vector of their own, besides the whole word.
STEMS = (4, 6)
WIDTHS, FILTERS = (1, 2, 3), 8
PASSES, BATCH, RATE, DROPPED = 7, 32, 0.01, 0.2
#: The score from which a text is toxic where a language has too few labels for a threshold of its own.
THRESHOLD, LEAST_LABELS = 0.3, 20
#: Steps of log-odds in which scores are counted for calibration.
STEP = 0.05
#: Words that are scored at a time.
_BLOCK = 1 << 13
#: Bits that tell which documents may have a label, and texts that are unpacked at a time.
MARKS, _UNPACKED = 1 << 25, 256

_OFFSETS = [(width, place) for width in WIDTHS for place in range(width)]


def word_slots(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Per word the slots of its vectors, and the document it belongs to."""
    words = spans(run, ALPHANUMERIC, fold=True)
    slots, stem = [words.hash], np.zeros(len(words), np.uint64)
    length = words.end - words.start
    for i in range(max(STEMS)):
        letter = run.data[np.minimum(words.start + i, len(run.data) - 1)] if len(run.data) else np.zeros(0, np.uint8)
        letter = np.where((letter >= 0x41) & (letter <= 0x5A), letter + 0x20, letter).astype(np.uint64)
        stem = stem * np.uint64(257) + np.where(i < length, letter + np.uint64(1), np.uint64(0))
        if i + 1 in STEMS:
            slots.append(mix(stem + np.uint64(i << 56)))
    return (np.stack(slots, axis=1) % np.uint64(SLOTS)).astype(np.uint16), words.doc


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Network:
    """Word vectors, filters (one matrix per width and word of its window) and output weights."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray

    @classmethod
    def new(cls) -> Network:
        draw = np.random.default_rng(0)
        n = FILTERS * len(WIDTHS)
        scale = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        return cls(scale(SLOTS, DIMENSIONS), scale(len(_OFFSETS), DIMENSIONS, FILTERS) * 3, np.zeros(n, np.float32), scale(n), np.zeros(1, np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.base]

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([p.ravel() for p in self.parameters()])

    def moved(self, change: np.ndarray) -> Network:
        """A new network whose parameters differ from these by ``change``."""
        values = self.flat() + change
        ends = np.cumsum([p.size for p in self.parameters()])
        return Network(*(part.reshape(p.shape).copy() for part, p in zip(np.split(values, ends[:-1]), self.parameters())))

    def products(self, words: np.ndarray) -> np.ndarray:
        """Word vectors times every matrix of the filters, side by side."""
        return words @ self.filters.transpose(1, 0, 2).reshape(DIMENSIONS, -1)

    def answers(self, parts: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """What each filter says at each word, from per-word products with the filters' matrices.

        Beyond the end of a document a filter sees nothing.
        """
        out = np.tile(self.bias, (len(parts), 1))
        for i, (width, place) in enumerate(_OFFSETS):
            columns = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
            part = parts[place:, i * FILTERS:(i + 1) * FILTERS]
            same = (doc[place:] == doc[:len(doc) - place])[:, None]
            out[:len(doc) - place, columns] += part * same
        return out


def strongest(net: Network, slots: np.ndarray, kept: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest answer of each filter in each of ``n`` documents, and the word where it stands."""
    best, at = np.full((n, len(net.bias)), -np.inf, np.float32), np.zeros((n, len(net.bias)), np.int64)
    for begin in range(0, len(doc), _BLOCK):
        near = slice(begin, begin + _BLOCK + max(WIDTHS) - 1)
        words = net.vectors[slots[near]].sum(axis=1) * kept[near, None]
        here = doc[begin:begin + _BLOCK]
        answers = net.answers(net.products(words), doc[near])[:len(here)]
        cuts = np.flatnonzero(np.concatenate(([True], here[1:] != here[:-1], [True])))
        for a, b in zip(cuts[:-1], cuts[1:]):
            place, d = answers[a:b].argmax(axis=0), here[a]
            top = answers[a:b].max(axis=0)
            at[d] = np.where(top > best[d], begin + a + place, at[d])
            best[d] = np.maximum(best[d], top)
    return np.maximum(best, 0), at


def train(net: Network, batches: Iterable[tuple[list[np.ndarray], np.ndarray]], seed: int) -> None:
    """Improve a network with the Adam method in one pass over batches of texts (rows of word slots)
    and their labels, 1 (toxic) or 0."""
    draw = np.random.default_rng(seed)
    params = net.parameters()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step, (texts, toxic) in enumerate(batches, 1):
        slots = np.concatenate(texts)
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        kept = draw.random(len(slots)) >= DROPPED
        best, at = strongest(net, slots, kept, doc, len(texts))
        error = (_sigmoid(best @ net.weights + net.base) - toxic).astype(np.float32) / len(texts)

        grads = [np.zeros_like(p) for p in params]
        grads[3][:], grads[4][:] = error @ best + 1e-4 * net.weights, error.sum()
        back = error[:, None] * net.weights * (best > 0)
        grads[2][:] = back.sum(axis=0)
        for i, (width, place) in enumerate(_OFFSETS):
            mine = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
            word = np.minimum(at[:, mine] + place, len(doc) - 1)
            inside = (at[:, mine] + place < len(doc)) & (doc[word] == np.arange(len(texts))[:, None]) & kept[word]
            signal = back[:, mine] * inside
            grads[1][i] = np.einsum("df,dfv->vf", signal, net.vectors[slots[word]].sum(axis=2))
            change = signal[:, :, None] * net.filters[i].T
            for piece in range(slots.shape[1]):
                np.add.at(grads[0], slots[word, piece], change)
        for p, g, (mean, spread) in zip(params, grads, moments):
            mean += 0.1 * (g - mean)
            spread += 0.001 * (g * g - spread)
            p -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)


def _batches(rows: Iterable[pa.RecordBatch], seed: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Texts with a word and their labels, ``BATCH`` at a time, from rows of ``toxic`` and ``slots``.

    Each batch also has a text without words, which is clean: what no filter answers to must not be toxic.
    """
    draw, texts, toxic = np.random.default_rng(seed), [], []
    whole = lambda: ([*texts, np.zeros((0, 1 + len(STEMS)), np.uint16)], np.array([*toxic, 0]))
    for batch in rows:
        slots, labels = batch.column("slots"), batch.column("toxic").to_numpy(zero_copy_only=False)
        for i in draw.permutation(len(labels)).tolist():
            text = np.frombuffer(slots[i].as_buffer(), np.uint16).reshape(-1, 1 + len(STEMS))
            if len(text):
                texts.append(text)
                toxic.append(labels[i])
            if len(texts) == BATCH:
                yield whole()
                texts, toxic = [], []
    if texts:
        yield whole()


def train_in_parts(net: Network, rows: DataFrame, seed: int) -> Network:
    """One pass over all of ``rows(toxic, slots)``: each partition trains a copy of ``net``, and every
    parameter moves by the mean change of the copies that changed it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = net.moved(np.zeros(1, np.float32))
        train(own, _batches(batches, seed), seed)
        change = own.flat() - net.flat()
        pieces = [change[i:i + PIECE].tobytes() for i in range(0, len(change), PIECE)]
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array([part] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())],
                                         ["piece", "part", "change"])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for piece, change in zip(batch.column(0).to_pylist(), batch.column(2)):
                change = np.frombuffer(change.as_buffer(), np.float32)
                total, n = sums.setdefault(piece, (np.zeros(len(change)), np.zeros(len(change))))
                total += change
                n += change != 0
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([(t / np.maximum(n, 1)).astype(np.float32).tobytes() for t, n in sums.values()], pa.binary())],
                                         ["piece", "change"])

    changes = (rows.select("toxic", "slots").mapInArrow(run, "piece int, part int, change binary")
               .repartition("piece").sortWithinPartitions("piece", "part").mapInArrow(mean, "piece int, change binary"))
    found = changes.toArrow().sort_by("piece")["change"].to_pylist()
    return net.moved(np.frombuffer(b"".join(found), np.float32))


def score_words(net: Network, table: np.ndarray, slots: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Log-odds of ``n`` documents; ``table`` holds every slot's products with the filters' matrices."""
    best, reach = np.zeros((n, len(net.bias)), np.float32), max(WIDTHS) - 1
    for begin in range(0, len(doc), _BLOCK):
        end = begin + _BLOCK
        parts = table[slots[begin:end + reach, 0]]
        for piece in range(1, slots.shape[1]):
            parts += table[slots[begin:end + reach, piece]]
        here = doc[begin:end]
        answers = net.answers(parts, doc[begin:end + reach])[:len(here)]
        first = np.flatnonzero(np.concatenate(([True], here[1:] != here[:-1])))
        best[here[first]] = np.maximum(best[here[first]], np.maximum.reduceat(answers, first))
    return (best @ net.weights + net.base).astype(np.float64)


def calibrate(odds: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn log-odds into those of weighted examples (logistic regression)."""
    x, w = np.stack([odds, np.ones(len(odds))], axis=1), np.array([1.0, 0.0])
    for _ in range(20):
        p = _sigmoid(x @ w)
        # The penalty keeps the slope near 1 where the examples are told apart without an error.
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2)
        w += np.linalg.solve(bend, x.T @ (weight * (toxic - p)) - (w - (1.0, 0.0)))
    return float(max(w[0], 0.1)), float(w[1])


def best_threshold(score: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The score from which most toxic texts are found with fewest clean ones (highest F1); ``n`` texts have each score."""
    grid = np.linspace(0.05, 0.95, 19)
    found = [(2 * n[toxic & (score >= t)].sum() / max(n[toxic].sum() + n[score >= t].sum(), 1), -abs(t - THRESHOLD)) for t in grid]
    return float(grid[max(range(len(grid)), key=found.__getitem__)])


def _mark(id: str) -> Column:
    """The bit of an id, from 0."""
    return F.pmod(F.xxhash64(id), F.lit(MARKS))


def _packed_if_marked(marks: np.ndarray, mark: Column, text: Column) -> Column:
    """Each text compressed, behind its length; null where the document's bit is not set in ``marks``."""
    @F.arrow_udf(BinaryType())
    def pack(places: pa.Array, texts: pa.Array) -> pa.Array:
        place, codec = places.to_numpy(zero_copy_only=False), pa.Codec("zstd")
        out = [None] * len(place)
        for i in np.flatnonzero(marks[place >> 3] >> (place & 7) & 1).tolist():
            data = texts[i].as_buffer() or b""
            out[i] = len(data).to_bytes(8, "little") + codec.compress(data, asbytes=True)
        return pa.array(out, pa.binary())
    return pack.asNondeterministic()(mark, text)


@F.arrow_udf(BinaryType())
def _slots(packed: pa.Array) -> pa.Array:
    out, codec = [], pa.Codec("zstd")
    for first in range(0, len(packed), _UNPACKED):
        rows = [row.as_py() for row in packed[first:first + _UNPACKED]]
        texts = [codec.decompress(row[8:], int.from_bytes(row[:8], "little"), asbytes=True) for row in rows]
        for run in runs(pa.array(texts, pa.large_binary()).view(pa.large_string())):
            slots, doc = word_slots(run)
            ends = np.searchsorted(doc, np.arange(len(run) + 1))
            out += [slots[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.array(out, pa.binary())


@dataclass
class ToxicityModel:
    """A fitted network with its calibration and a threshold per language."""

    net: Network | None
    slope: float
    shift: float
    thresholds: dict[str, float]

    def score(self, text: str) -> Column:
        """The probability that a text is toxic; a null text counts as empty."""
        if self.net is None:
            return F.lit(0.0)
        net, slope, shift, table = self.net, self.slope, self.shift, self.net.products(self.net.vectors)

        @F.arrow_udf(DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            odds = [score_words(net, table, *word_slots(run), len(run)) for run in runs(texts)]
            return pa.array(_sigmoid(np.concatenate(odds or [np.zeros(0)]) * slope + shift))
        return score.asNondeterministic()(F.col(text))

    def is_toxic(self, score: str, lang: str) -> Column:
        """Whether a score reaches the threshold of the text's language."""
        own = F.create_map(*(F.lit(v) for item in self.thresholds.items() for v in item)).cast("map<string, double>")
        return F.col(score) >= F.coalesce(F.try_element_at(own, F.col(lang)), F.lit(THRESHOLD))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                 toxic: str = "toxic") -> ToxicityModel:
    """Learn from ``docs`` that have a label: ``labels`` holds ids and 1 (toxic) or 0.

    Null ids and labels are ignored, and of contradictory labels the toxic one counts.  All labelled
    documents are used, one text per id.  A fifth of them is held back to calibrate the scores and
    the languages' thresholds.  Without labels of both kinds every score is 0.
    """
    present = docs.select(F.col(id).cast("long").alias("id")).distinct()
    given = labels.select(F.col(id).cast("long").alias("id"), F.col(toxic).cast("int").alias("toxic")).filter("id is not null and toxic is not null")
    # Spark numbers the bits of its bitmaps from 1.
    found = (given.groupBy("id").agg(F.max("toxic").alias("toxic")).filter("toxic in (0, 1)").join(present, "id", "left_semi")
             .select("toxic", (_mark("id") + 1).alias("mark")).groupBy("toxic", F.bitmap_bucket_number("mark").alias("bucket"))
             .agg(F.count("*").alias("n"), F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")).toArrow())
    if len(found["toxic"].unique()) < 2:
        return ToxicityModel(None, 1.0, 0.0, {})
    marks = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist()):
        marks[bucket - 1] |= np.frombuffer(bits, np.uint8)
    parts = -(-sum(found["n"].to_pylist()) // PART_ROWS)

    # Texts and labels meet in one shuffle that also deals them into parts.
    texts = (docs.select(F.col(id).cast("long").alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).filter("id is not null")
             .select("id", "lang", F.xxhash64("text").alias("key"), _packed_if_marked(marks.ravel(), _mark("id"), F.col("text")).alias("packed"))
             .filter("packed is not null").select("id", F.struct("key", "lang", "packed").alias("doc")))
    rows = (texts.unionByName(given, allowMissingColumns=True).repartition(parts, "id")
            .groupBy("id").agg(F.max("toxic").alias("toxic"), F.min("doc").alias("doc")).filter("toxic in (0, 1) and doc is not null")
            .withColumn("place", F.xxhash64("id")).sortWithinPartitions("place", "id")
            .select("toxic", "doc.lang", (F.pmod("place", F.lit(5)) == 0).alias("held"), _slots.asNondeterministic()("doc.packed").alias("slots"))
            .persist(StorageLevel.DISK_ONLY))
    net = Network.new()
    with brief_shuffle_files(docs.sparkSession):
        for turn in range(PASSES):
            net = train_in_parts(net, rows.filter("not held"), turn)

    table = net.products(net.vectors)

    @F.arrow_udf(DoubleType())
    def odds(slots: pa.Array) -> pa.Array:
        texts = [np.frombuffer(v.as_buffer(), np.uint16).reshape(-1, 1 + len(STEMS)) for v in slots]
        return pa.array([float(score_words(net, table, t, np.zeros(len(t), np.int64), 1)[0]) for t in texts], pa.float64())

    tests = (rows.filter("held").select("toxic", F.coalesce("lang", F.lit("")).alias("lang"), F.round(odds("slots") / STEP).alias("step"))
             .groupBy("lang", "toxic", "step").count().orderBy("lang", "toxic", "step").toArrow())
    rows.unpersist()
    truth, n = tests["toxic"].to_numpy(), tests["count"].to_numpy()
    language, found = np.array(tests["lang"].to_pylist(), object), tests["step"].to_numpy() * STEP
    slope, shift = calibrate(found, truth, n) if len(set(truth.tolist())) == 2 else (1.0, 0.0)
    score, thresholds = _sigmoid(found * slope + shift), {}
    for name in set(language):
        mine = language == name
        if n[mine & (truth == 1)].sum() >= LEAST_LABELS:
            thresholds[name] = best_threshold(score[mine], truth[mine] == 1, n[mine])
    return ToxicityModel(net, slope, shift, thresholds)
