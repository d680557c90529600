"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Each text becomes a set of hashed word shingles.  The set's smallest hash in each of 128
   buckets is stored in 16 bits: its count of leading zeros and ten mantissa bits.
2. Texts with equal sets form one class; only the class's smallest id goes on.
3. Four registers make a band.  Texts that agree on a whole band become candidates, first
   only with one centre of their band bucket, so a large group gives one pair a member.  The
   centre is the text that meets most others over all bands: in a group of edited copies that
   is the original, which every copy resembles more than the copies resemble each other.
4. A sketch estimate, corrected for registers that agree by chance, drops hopeless pairs;
   the rest are confirmed on the full sets and joined into groups.
5. Texts in buckets that still hold several groups are compared across those groups, if they
   share a shingle that is rare enough for a link to need it.  So no link between two groups
   is lost, while pairs inside a known group, or of texts too far apart, are never made.

A pair at the 0.8 threshold misses all 32 bands with a probability below one in ten million.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructField, StructType

from orchard.operators.components import connected_components
from orchard.llm.textruns import SPACED, mix, ngrams, runs, spans
from orchard.sources.tables import staged

REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
#: Pairs whose estimated similarity is this far below the threshold are not confirmed: over
#: eight standard errors of the estimate.
ESTIMATE_MARGIN = 0.3

_ORDER = np.argsort(mix(np.arange(REGISTERS * REGISTERS, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(57)
_REST = np.uint64((1 << 57) - 1)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``n``-word shingles.

    Words are separated by white space, A-Z counts as a-z.  A text of fewer than ``n`` words
    has its whole word sequence as one shingle; a text without words or null has none.
    """
    sets = []
    for run in runs(texts):
        words = spans(run, SPACED, fold=True)
        values, first = ngrams(words, n)
        cuts = np.searchsorted(words.doc[first], np.arange(len(run) + 1))
        own = [np.unique(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        counts = np.bincount(words.doc, minlength=len(run))
        for short in range(1, n):
            values, first = ngrams(words, short)
            for at in np.flatnonzero(counts[words.doc[first]] == short):
                own[words.doc[first[at]]] = values[at:at + 1]
        sets += own
    return sets


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per non-empty set.

    The float64 form of a number starts with its exponent and then its leading fraction
    bits, which are the leading-zero count and the mantissa that a register keeps.  A bucket
    without a hash takes the value of the first filled one in an order fixed per bucket.
    """
    smallest = np.zeros((len(sets), REGISTERS), np.uint64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, values in enumerate(sets):
        at = np.searchsorted(values, _EDGES)
        filled[i, :-1] = at[1:] > at[:-1]
        filled[i, -1] = at[-1] < len(values)
        smallest[i, filled[i]] = values[at[filled[i]]]
    rest = ((smallest & _REST) >> np.uint64(4)) | np.uint64(1)
    bits = rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    registers = (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    docs, buckets = np.nonzero(~filled)
    source = np.zeros(len(docs), np.int64)
    todo = np.arange(len(docs))
    for k in range(REGISTERS):
        if not len(todo):
            break
        source[todo] = _ORDER[buckets[todo], k]
        todo = todo[~filled[docs[todo], source[todo]]]
    registers[docs, buckets] = registers[docs, source]
    return registers


def _sketcher(n: int) -> Column:
    @F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                             StructField("bands", ArrayType(LongType()))]))
    def sketch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, n)
        some = [s for s in sets if len(s)]
        bands = np.ascontiguousarray(_registers(some)).view(np.int64)
        sizes = np.array([len(s) for s in sets], np.int64)
        ends = np.concatenate(([0], np.cumsum((sizes > 0) * bands.shape[1]))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets],
                                       pa.binary()),
             pa.ListArray.from_arrays(ends, pa.array(bands.ravel()))], ["n_shingles", "set_key", "bands"])
    return sketch.asNondeterministic()


@F.arrow_udf(LongType())
def _equal_registers(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.asarray(v.flatten()).view(np.uint16).reshape(len(v), -1) for v in (a, b))
    return pa.array((x == y).sum(axis=1).astype(np.int64))


def estimated_similarity(equal: Column, n_a: Column, n_b: Column) -> Column:
    """Jaccard similarity from the number of equal registers.

    Minima of unrelated sets share a register with probability
    ``n_a * n_b / (n_a + n_b)^2 / (2 ln 2 * 2^mantissa bits)``, which is taken out.
    """
    chance = n_a * n_b / ((n_a + n_b) * (n_a + n_b)) / (2 * float(np.log(2)) * 2 ** MANTISSA_BITS)
    return (equal / REGISTERS - chance) / (1 - chance)


def _confirmer(n: int, percent: int) -> Column:
    @F.arrow_udf(BooleanType())
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, n), shingle_sets(b, n)):
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())
    return similar.asNondeterministic()


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids that really reach the threshold."""
    side = lambda name: sketches.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                        F.col("bands").alias(f"bands_{name}"))
    # Written, so that sketches and texts are never compared by two sets of Python workers in one task.
    likely = staged(pairs.join(side("a"), "a").join(side("b"), "b")
                    .withColumn("equal", _equal_registers("bands_a", "bands_b"))
                    .filter(estimated_similarity(F.col("equal"), F.col("n_a"), F.col("n_b")) >= percent / 100 - ESTIMATE_MARGIN)
                    .select("a", "b"), "likely")
    return (likely.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .filter(_confirmer(n, percent)("text_a", "text_b")).select("a", "b"))


def _size_class(size: Column) -> Column:
    """Sizes in steps of a twentieth; exact for small ones."""
    return F.floor(F.log(size) / float(np.log(1.05)))


def _sharing_rare_shingles(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ids in different components that can reach the threshold.

    Sets of ``k`` and ``l`` shingles are this similar only if they share ``need`` of them, a
    fixed share of ``k + l``.  With shingles in one order, rarest first, the first that they
    share must then have ``need - 1`` others after it in both.  An edited copy's rarest
    shingles are its own edits, so copies too far apart never meet.

    A shingle is offered only to sizes for which enough others follow it, so texts around one
    template that is too small a part of them do not meet at all.  Where texts meet, those of the
    component with most of them are not compared with each other.
    """
    @F.arrow_udf(ArrayType(LongType()))
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(column, n)], pa.list_(pa.int64()))

    sets = (texts.withColumn("version", F.xxhash64("text")).dropDuplicates(["id", "version"])
            .withColumn("s", shingles.asNondeterministic()("text")))
    rows = staged(sets.select("id", "version", "component", F.size("s").alias("k"), F.explode("s").alias("shingle")), "shingles")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rank = F.row_number().over(Window.partitionBy("id", "version").orderBy(F.coalesce("n", F.lit(1)), "shingle"))
    ranked = rows.join(common, "shingle", "left").withColumn("left", F.col("k") - rank + 1)

    least = F.ceil(F.col("k") * percent / 100)
    most = F.least(F.floor(F.col("k") * 100 / percent), F.floor(F.col("left") * (100 + percent) / percent) - F.col("k"))
    offers = (ranked.filter("n > 1").withColumn("least", least).withColumn("most", most).filter("least <= most")
              .select("id", "component", "k", "left", "shingle", _size_class(F.col("k")).alias("own"),
                      F.explode(F.sequence(_size_class(F.col("least")), _size_class(F.col("most")))).alias("wanted")))
    place = F.xxhash64("shingle", F.least("own", "wanted"), F.greatest("own", "wanted")).alias("place")
    offers = staged(offers.select("id", "component", "k", "left", "own", "wanted", place), "offers")
    crowds = offers.groupBy("place", "component").agg(F.count(F.lit(1)).alias("n"))
    main = staged(crowds.groupBy("place").agg(F.max_by("component", "n").alias("main"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").select("place", "main"), "places")
    meeting = staged(offers.join(main, "place"), "offers")
    other = meeting.select(F.col("id").alias("b"), F.col("component").alias("of_b"), F.col("k").alias("l"), F.col("left").alias("left_b"),
                           F.col("own").alias("own_b"), F.col("wanted").alias("wanted_b"), F.col("place").alias("same"))
    enough = f"least(left, left_b) * {100 + percent} >= {percent} * (k + l)"
    return (meeting.filter("component <> main")
            .join(other, F.expr(f"place = same and own = wanted_b and wanted = own_b and component <> of_b and {enough}"))
            .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    Documents are linked if the intersection of their shingle sets has at least ``percent``
    percent of the union's size; ``component_id`` is the smallest id that links reach.
    Documents without words are linked with nothing.  Each row is grouped by its own text, also
    without an id.  Ids should be unique: one that is the smallest of several texts' groups joins them.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = staged(texts.withColumn("s", _sketcher(shingle_words)("text")).select("id", "s.*"), "sketches")
    # Group tables are written before they are joined back, so that the join can split a large group's rows.
    classes = staged(sketches.filter("set_key is not null and id is not null").groupBy("set_key")
                     .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("set_key", "first"), "classes")
    members = staged(sketches.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
                     .select("id", "n_shingles", F.coalesce("first", "id").alias("class_id")), "copies")
    leaders = sketches.join(members.filter("id = class_id and n_shingles > 0").select("id").distinct(), "id", "left_semi")

    buckets = leaders.select("id", F.posexplode("bands")).select("id", F.xxhash64("pos", "col").alias("bucket"))
    crowded = staged(buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "crowded")
    shared = staged(buckets.join(crowded, "bucket"), "buckets")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    centres = staged(shared.join(company, "id").groupBy("bucket").agg(F.max_by("id", "company").alias("centre")), "centres")
    stars = staged(shared.join(centres, "bucket").filter("id <> centre")
                   .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), "pairs")
    links = staged(_confirmed(stars, leaders, texts, shingle_words, percent), "links")
    groups = connected_components(links)

    grouped = shared.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = staged(grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .filter("low < high").select("bucket"), "mixed")
    open_ids = staged(grouped.join(mixed, "bucket").select("id", "component").distinct(), "open")
    across = _sharing_rare_shingles(texts.join(open_ids, "id"), shingle_words, percent).join(stars, ["a", "b"], "left_anti")
    more = staged(_confirmed(across, leaders, texts, shingle_words, percent), "links")

    if not more.isEmpty():
        groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))
    return (members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select(F.col("id").alias(id), "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
