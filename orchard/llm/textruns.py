"""Words and word n-grams of Arrow text columns, hashed with whole-array operations.

A column is cut into runs of about 256 kB; each run is the UTF-8 bytes of some
documents end to end.  All word work is then a few numpy passes over those bytes, whatever
the number or length of the documents.  A longer document is hashed block by block, so that it
needs little more memory than the list of its words.
Hashes are 64-bit and depend on content only, so equal words agree on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words that white space separates.
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 0x20
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]
_powers = {step: np.ones(1, np.uint64) for step in (_STEP, _STEP_BACK)}


def _power(step: int, n: int) -> np.ndarray:
    """step ** 0 .. step ** (n - 1), modulo 2 ** 64; kept for the next run, unless a huge word needed it."""
    powers = _powers[step]
    if len(powers) < n:
        steps = np.full(max(n, 2 * RUN_BYTES + 1), step, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n <= 2 * RUN_BYTES + 1:
            _powers[step] = powers
    return powers[:n]


@dataclass
class Run:
    """Documents ``first`` .. ``first + len(self) - 1`` of a column, as bytes end to end."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per document, the sum of one value per byte."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def text(self, doc: int) -> str:
        return self.data[self.bounds[doc]:self.bounds[doc + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Spans:
    """Words, lines or n-grams in order: hash, document within the run, byte positions."""

    hash: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def __len__(self) -> int:
        return len(self.hash)


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a text column into runs; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, first + 4096, len(texts))
        bounds = offsets[first:last + 1]
        yield Run(first, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        first = last


def _gap(data: np.ndarray, inside: np.ndarray, at: int) -> int:
    """The first position from ``at`` on whose byte is outside the class, or the end."""
    while at < len(data):
        outside = np.flatnonzero(~inside[data[at:at + RUN_BYTES]])
        if len(outside):
            return at + int(outside[0])
        at += RUN_BYTES
    return len(data)


def spans(run: Run, inside: np.ndarray, fold: bool = False) -> Spans:
    """Longest stretches of bytes in the class ``inside``; ``fold`` hashes A-Z as a-z."""
    if len(run.data) <= 2 * RUN_BYTES:
        return _block_spans(run, inside, fold)
    parts, at = [], 0
    while at < len(run.data):
        end = _gap(run.data, inside, at + RUN_BYTES)
        first, last = np.searchsorted(run.bounds, at, "right") - 1, np.searchsorted(run.bounds, end, "left")
        bounds = np.clip(run.bounds[first:last + 1], at, end) - at
        part = _block_spans(Run(0, run.data[at:end], bounds), inside, fold)
        parts.append((part.hash, part.doc + first, part.start + at, part.end + at))
        at = end
    return Spans(*(np.concatenate(columns) for columns in zip(*parts)))


def _block_spans(run: Run, inside: np.ndarray, fold: bool) -> Spans:
    n = len(run.data)
    within = np.concatenate(([False], inside[run.data], [False]))
    before, after = within[:-1], within[1:]
    starts, ends = after & ~before, before & ~after
    cuts = run.bounds[1:-1]
    cuts = cuts[within[cuts] & within[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[run.data] * _power(_STEP, n), out=total[1:])
    value = (total[end] - total[start]) * _power(_STEP_BACK, n + 1)[start]
    return Spans(mix(value), np.searchsorted(run.bounds, start, "right") - 1, start, end)


def ngrams(words: Spans, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` consecutive words of one document, and where each begins."""
    size = max(len(words) - n + 1, 0)
    first = np.flatnonzero(words.doc[:size] == words.doc[len(words) - size:])
    value = np.full(len(first), n, np.uint64)
    for k in range(n):
        value = value * np.uint64(_STEP) + words.hash[first + k]
    return mix(value), first


def folded(text: str) -> str:
    """``text`` with A-Z in lower case and everything else as it is."""
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def word_hash(words: list[str]) -> np.ndarray:
    """The hashes that ``spans`` gives these words with ``fold``."""
    run = next(runs(pa.array(words, pa.large_string()), size=1 << 40), None)
    if run is None:
        return np.zeros(0, np.uint64)
    n = len(run.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_FOLDED_VALUES[run.data] * _power(_STEP, n), out=total[1:])
    return mix((total[run.bounds[1:]] - total[run.bounds[:-1]]) * _power(_STEP_BACK, n + 1)[run.bounds[:-1]])
