"""Rewriting documents for fill-in-the-middle training.

A text is cut at two token boundaries into prefix, middle and suffix, and the middle moves to
the end, so that a model learns to fill gaps.  The boundaries of a run of texts are kept in
a compressed set in the manner of Roaring bitmaps: asking it for the k-th member gives the place
to cut, in memory far below one number per boundary however long a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orchard.llm.textruns import Run, byte_class, runs

#: Positions that one container covers.
SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_LETTERS, _CONTINUED = byte_class((0x41, 0x5A), (0x61, 0x7A)), byte_class((0x80, 0xBF))


class _Array:
    """A container with few members: their sorted places."""

    def __init__(self, inside: np.ndarray) -> None:
        self.places = np.flatnonzero(inside).astype(np.uint16)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return self.places[rank]

    def rank(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, place.astype(np.uint16))


class _Bitmap:
    """A container with many scattered members: one bit per place."""

    def __init__(self, inside: np.ndarray) -> None:
        self.bits = np.packbits(inside)

    def select(self, rank: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.bits))[rank]

    def rank(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.flatnonzero(np.unpackbits(self.bits)), place)


class _Runs:
    """A container of unbroken stretches: where each begins and how many members precede it."""

    def __init__(self, begins: np.ndarray, ends: np.ndarray) -> None:
        self.begins = begins.astype(np.uint16)
        self.before = np.concatenate(([0], np.cumsum(ends - begins))).astype(np.int32)

    def select(self, rank: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, rank, "right") - 1
        return self.begins[run] + (rank - self.before[run])

    def rank(self, place: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.begins, place.astype(np.uint16), "right") - 1
        inside = np.minimum(self.before[run] + place - self.begins[run], self.before[run + 1])
        return np.where(run < 0, 0, inside)


class BoundarySet:
    """A sorted set of positions in containers of ``SPAN``, each stored in its smallest form.

    ``ends`` holds the number of members up to the end of each container, so both questions go
    straight to one container and are answered inside it.
    """

    def __init__(self) -> None:
        self.containers: list[_Array | _Bitmap | _Runs] = []
        self.ends = [0]

    def append(self, inside: np.ndarray) -> None:
        """Add the next ``SPAN`` positions (fewer at the end): true for members."""
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        n = int(np.count_nonzero(inside))
        if n and 2 * len(edges) <= min(2 * n, SPAN // 8):
            self.containers.append(_Runs(edges[::2], edges[1::2]))
        else:
            self.containers.append(_Array(inside) if 2 * n <= SPAN // 8 else _Bitmap(inside))
        self.ends.append(self.ends[-1] + n)

    def __len__(self) -> int:
        return self.ends[-1]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions of the members with these ranks, counted from 0."""
        out, at = np.zeros(len(ranks), np.int64), np.searchsorted(self.ends, ranks, "right") - 1
        for i in np.unique(at):
            here = at == i
            out[here] = i * SPAN + self.containers[i].select(ranks[here] - self.ends[i]).astype(np.int64)
        return out

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """How many members lie before each position."""
        out, at = np.full(len(positions), len(self), np.int64), positions // SPAN
        for i in np.unique(at[at < len(self.containers)]):
            here = at == i
            out[here] = self.ends[i] + self.containers[i].rank(positions[here] - i * SPAN)
        return out


def boundaries(run: Run) -> tuple[BoundarySet, BoundarySet]:
    """The bytes at which tokens begin, and those at which characters begin.

    A token is a longest run of ASCII letters or any other single character.
    """
    tokens, characters = BoundarySet(), BoundarySet()
    after_letter = False
    for begin in range(0, len(run.data), SPAN):
        data = run.data[begin:begin + SPAN]
        letter, first = _LETTERS[data], ~_CONTINUED[data]
        follows = np.concatenate(([after_letter], letter[:-1]))
        low, high = np.searchsorted(run.bounds, (begin, begin + len(data)))
        follows[run.bounds[low:high] - begin] = False
        tokens.append(first & ~(letter & follows))
        characters.append(first)
        after_letter = bool(letter[-1])
    return tokens, characters


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")]))
def _cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    one, other = one.to_numpy(), other.to_numpy()
    columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
    for run in runs(texts):
        tokens, characters = boundaries(run)
        first = tokens.rank(run.bounds)
        n, docs = np.diff(first), slice(run.first, run.first + len(run))
        places = [run.bounds[:-1]]
        for cut in (np.minimum(one[docs] % (n + 1), other[docs] % (n + 1)), np.maximum(one[docs] % (n + 1), other[docs] % (n + 1))):
            place, inside = run.bounds[1:].copy(), cut < n
            place[inside] = tokens.select((first[:-1] + cut)[inside])
            places.append(place)
        begin, low, high = (characters.rank(p) for p in places)
        for column, part in zip(columns, (n, low - begin, high - low)):
            column.append(part)
    return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 90, suffix_first_percent: int = 20,
                   seed: int = 1) -> DataFrame:
    """``docs`` with a struct ``fim``: (n, form, prefix_chars, middle_chars, output).

    ``percent`` of the texts are rewritten: as prefix, suffix, middle (form ``psm``) or, for
    ``suffix_first_percent`` of them, as suffix, prefix, middle (``spm``), each part after its
    marker.  The others stay as they are (``plain``, null cuts), as do empty texts and those that
    hold a marker, which could not be taken apart again.  ``n`` is the number of tokens.

    Everything is drawn from a hash of the id and ``seed``, so a document is always cut alike;
    rows that repeat an id draw the same numbers, and null ids draw as an empty one.  A null text
    counts as empty.  A column already named ``fim`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    whole, cut = F.coalesce(F.col(text), F.lit("")), lambda name: F.col(f"fim.{name}")
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((whole == "") | marked | (drawn[2] % 100 >= percent), "plain")
            .when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substr(whole, F.lit(1), cut("prefix_chars")))
    middle = F.concat(F.lit(MIDDLE), F.substr(whole, cut("prefix_chars") + 1, cut("middle_chars")))
    suffix = F.concat(F.lit(SUFFIX), F.substr(whole, cut("prefix_chars") + cut("middle_chars") + 1))
    output = F.when(form == "plain", whole).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return (docs.withColumn("fim", _cut.asNondeterministic()(F.col(text), drawn[0], drawn[1]))
            .withColumn("fim", F.struct(cut("n").alias("n"), form.alias("form"),
                                        *(F.when(form != "plain", cut(name)).alias(name) for name in ("prefix_chars", "middle_chars")),
                                        output.alias("output"))))


def restore(output: Column, form: Column) -> Column:
    """The original text of a rewritten one."""
    part = lambda i: F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), F.lit(i))
    return (F.when(form == "plain", output).when(form == "spm", F.concat(part(2), part(3), part(1)))
            .otherwise(F.concat(part(1), part(3), part(2))))
