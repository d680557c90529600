"""Finding benchmark items inside training documents, edited copies included.

Smith-Waterman alignment compares an item's words with a stretch of a document, so changed,
missing and added words only lower the score.  An alignment with a high enough score always
keeps some of the item's word pairs, at nearly the same distance from the document's start
as from the item's, so only stretches with that many are aligned and none is missed.  Items
go through in blocks of bounded size, and only such a block is sent to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.textruns import ALPHANUMERIC, Spans, ngrams, runs, spans

#: Pairs of equal words or word pairs that are compared at a time.
MOST_PAIRS = 1 << 21
#: UTF-8 bytes of items in one block; a longer item has a block of its own.
BLOCK_BYTES = 8 << 20
MATCH, MISMATCH, GAP = 2, -1, -1


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score as a share of a perfect copy's, and the words it spans.

    Rows are whole-array steps; a gap along the row is a running maximum, because its cost
    grows by the same amount with each word.
    """
    n = len(words)
    slope = np.arange(n + 1) * -GAP
    above, begins = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best = (0, 0, 0)
    for word in item:
        diagonal = above[:-1] + np.where(words == word, MATCH, MISMATCH)
        down = above[1:] + GAP
        row = np.concatenate(([0], np.maximum(np.maximum(diagonal, down), 0)))
        start = np.arange(n + 1)
        start[1:] = np.where(row[1:] == 0, start[1:], np.where(diagonal >= down, begins[:-1], begins[1:]))
        raised = row + slope
        along = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == along, np.arange(n + 1), 0))
        above, begins = along - slope, start[source]
        at = int(above.argmax())
        if above[at] > best[0]:
            best = (int(above[at]), int(begins[at]), at)
    return best[0] / (MATCH * max(len(item), 1)), best[1], best[2]


class _Items:
    """One block of items: their words, where each seed occurs, and how many seeds a match keeps.

    With m equal words and e edits a match scores 2m - e, which must reach 2 * least * length.
    As e edits leave at most e + 1 unbroken pieces, at least (2 * least - 1) * length - 1 word
    pairs survive.  Where that promises none, the seeds are single words: least * length of them
    are equal.  No more than 2 * (1 - least) * length words can be added or missing.
    """

    def __init__(self, texts: list[str], least: np.ndarray) -> None:
        self.words: list[np.ndarray] = []
        self.least = least
        grams, items, places = [], [], []
        for run in runs(pa.array(texts, pa.string())):
            found = spans(run, ALPHANUMERIC, fold=True)
            begins = np.searchsorted(found.doc, np.arange(len(run) + 1))
            self.words += [found.hash[a:b] for a, b in zip(begins[:-1], begins[1:])]
            in_pairs = self._pairs_kept(np.diff(begins), least[run.first:run.first + len(run)]) > 0
            for n in (1, 2):
                values, first = ngrams(found, n)
                keep = in_pairs[found.doc[first]] == (n == 2)
                grams.append(values[keep])
                items.append(found.doc[first][keep] + run.first)
                places.append((first - begins[found.doc[first]])[keep])
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.items = np.concatenate(items)[order] if items else np.zeros(0, np.int64)
        self.places = np.concatenate(places)[order] if places else np.zeros(0, np.int64)
        length = np.array([len(w) for w in self.words], np.int64)
        pairs, self.equal = self._pairs_kept(length, least), np.maximum(np.ceil(least * length - 1e-9).astype(np.int64), 1)
        self.needed = np.where(pairs > 0, pairs, self.equal)
        self.drift = np.floor(2 * np.maximum(1 - least, 0) * length + 1e-9).astype(np.int64)
        self.reach = int((length + self.drift).max(initial=0))

    @staticmethod
    def _pairs_kept(length: np.ndarray, least: np.ndarray) -> np.ndarray:
        return np.ceil((2 * least - 1) * length - 1 - 1e-9).astype(np.int64)

    def candidates(self, words: Spans) -> dict[tuple[int, int], set[int]]:
        """Per (document, item), the words at which a copy with enough seeds may begin."""
        found = []
        for n in (1, 2):
            values, first = ngrams(words, n)
            low, high = np.searchsorted(self.grams, values), np.searchsorted(self.grams, values, "right")
            at = np.flatnonzero(high > low)
            found.append((first[at], low[at], high[at] - low[at]))
        first, low, count = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(first, kind="stable")
        first, low, count = first[order], low[order], count[order]
        total = np.concatenate(([0], np.cumsum(count)))
        near: dict[tuple[int, int], set[int]] = {}
        begin = 0
        while begin < len(first):  # stretches overlap by the reach of the longest item
            end = max(int(np.searchsorted(total, total[begin] + MOST_PAIRS, "right")) - 1, begin + 1,
                      int(np.searchsorted(first, first[begin] + self.reach)))
            last = int(np.searchsorted(first, first[min(end, len(first)) - 1] + self.reach, "right"))
            n = count[begin:last]
            seed = np.arange(n.sum()) + np.repeat(low[begin:last] - (total[begin:last] - total[begin]), n)
            at, item = np.repeat(first[begin:last], n), self.items[seed]
            start, owner = at - self.places[seed], words.doc[at] * len(self.words) + item
            order = np.lexsort((start, owner))
            start, owner, item = start[order], owner[order], item[order]
            other = np.arange(len(owner)) + self.needed[item] - 1
            inside = np.minimum(other, len(owner) - 1)
            enough = (other < len(owner)) & (owner[inside] == owner) & (start[inside] - start <= self.drift[item])
            for key, word in zip(owner[enough].tolist(), start[enough].tolist()):
                near.setdefault(divmod(key, len(self.words)), set()).add(word)
            begin = end
        return near


def _blocks(items: DataFrame) -> Iterator[tuple[list, _Items]]:
    """The ids and the items of each block, read one after another."""
    sized = items.withColumn("bytes", F.octet_length("text").cast("long"))
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    parts = max(1, -(-2 * total // BLOCK_BYTES))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        if len(rows):
            yield rows["id"].to_pylist(), _Items(rows["text"].to_pylist(), rows["least"].to_numpy())


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", least_score: float | Column = 0.6) -> DataFrame:
    """(doc_id, item_id, score, first_word, n_words) per document and item it contains.

    ``score`` is the alignment's share of a perfect copy's score; pairs below ``least_score``
    are left out; as a column of ``benchmark`` it can differ by item.  ``first_word`` and ``n_words`` say where in the document.  Words are runs
    of letters, digits and characters beyond ASCII, A-Z as a-z.  Null and empty texts match
    nothing.  Rows that repeat give repeated results.
    """
    spark: SparkSession = docs.sparkSession
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).filter("text is not null")
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"),
                             (least_score if isinstance(least_score, Column) else F.lit(least_score)).cast("double").alias("least")).filter("text is not null")
    schema = "doc_id long, item_id long, score double, first_word long, n_words long"
    out = None
    for ids, block in _blocks(items):
        found = _in_block(source, ids, block, schema)
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], schema) if out is None else out


def _in_block(source: DataFrame, ids: list, items: _Items, schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0), []
            for run in runs(batch.column(1)):
                words = spans(run, ALPHANUMERIC, fold=True)
                begins = np.searchsorted(words.doc, np.arange(len(run) + 1))
                for (doc, item), starts in items.candidates(words).items():
                    best, own = (0.0, 0, 0), items.words[item]
                    for low, high in _windows(sorted(starts), len(own), int(items.drift[item]), int(begins[doc]), int(begins[doc + 1])):
                        if np.isin(own, words.hash[low:high]).sum() < items.equal[item]:
                            continue
                        score, a, b = align(own, words.hash[low:high])
                        best = max(best, (score, a + low - int(begins[doc]), b - a), key=lambda x: x[0])
                    if best[0] >= items.least[item]:
                        rows.append((keys[run.first + doc].as_py(), ids[item], *best))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "score", "first_word", "n_words"])

    return source.mapInArrow(search, schema)


def _windows(starts: list[int], length: int, spare: int, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Merged word ranges that could hold the item, with ``spare`` words more on each side."""
    low = high = None
    for start in starts:
        if low is not None and start - spare <= high:
            high = start + length + spare
            continue
        if low is not None:
            yield max(low, first), min(high, last)
        low, high = start - spare, start + length + spare
    yield max(low, first), min(high, last)
