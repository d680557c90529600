"""Size-bounded shards by extendible hashing.

Rows are placed by the leading bits of their key's hash.  A directory maps every prefix of
some depth to a shard; only a bucket over the byte limit is split on another bit, so sparse
regions keep short prefixes.  Sizes come from one aggregation per directory level, on a
narrow table of hashes and byte counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.sources.tables import staged

#: Bits beyond those that even sizes would need; a further level follows where they run out.
SPARE_BITS = 4
MOST_BITS = 62


def _prefix(value: Column, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("long")


def _level(rows: DataFrame, above: int, depth: int, limit: int) -> DataFrame:
    """(cell, bits, shard_id, shard_bytes, done) for each hash prefix of ``depth`` bits.

    A cell belongs to the shortest prefix longer than ``above`` bits that keeps the limit.
    """
    cells = staged(rows.groupBy(_prefix(F.col("_hash"), depth).alias("cell"))
                   .agg(F.sum("_bytes").alias("bytes"), F.min("_hash").alias("low"), F.max("_hash").alias("high")), "cells")
    bits = F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits")
    owners = cells.select("*", bits).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {depth} - bits)"))
    sizes = (owners.groupBy("bits", "prefix")
             .agg(F.sum("bytes").alias("shard_bytes"), (F.min("low") == F.max("high")).alias("one_key")))
    fits = (F.col("shard_bytes") <= limit) | F.col("one_key")
    found = (owners.join(sizes, ["bits", "prefix"]).filter(fits | (F.col("bits") == depth))
             .groupBy("cell").agg(F.min(F.struct("bits", "prefix", "shard_bytes", fits.alias("done"))).alias("s")))
    return found.select("cell", F.col("s.bits").alias("bits"), F.col("s.shard_bytes").alias("shard_bytes"),
                        F.expr("shiftleft(1L, s.bits) + s.prefix").alias("shard_id"), F.col("s.done").alias("done"))


def assign_shards(docs: DataFrame, max_bytes: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard_id``, ``shard_bits`` and ``shard_bytes``; no shard exceeds ``max_bytes``.

    A row's size is its text's UTF-8 length, 0 for null.  The shard depends on the id alone:
    ``shard_id`` is a 1 followed by the ``shard_bits`` leading bits of its hash.  Rows with
    equal ids cannot be told apart, so they stay together even beyond the limit, as does a
    single text that is longer.  Columns already named like the three new ones are replaced.
    """
    docs = docs.drop("shard_id", "shard_bits", "shard_bytes")
    hashed = F.xxhash64(F.col(id))
    rows = staged(docs.select(hashed.alias("_hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("_bytes")), "sizes")
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    depth, above, levels = min(MOST_BITS, SPARE_BITS + math.ceil(math.log2(max(total / max_bytes, 1)))), 0, []
    while True:
        level = staged(_level(rows, above, depth, max_bytes), "directory")
        levels.append((depth, level))
        split = level.filter("not done")
        if depth == MOST_BITS or split.isEmpty():
            break
        rows = staged(rows.join(split.select("cell"), _prefix(F.col("_hash"), depth) == F.col("cell"), "left_semi"), "sizes")
        above, depth = depth, min(MOST_BITS, depth + SPARE_BITS)
    out, names = docs.withColumn("_hash", hashed), ("shard_id", "bits", "shard_bytes")
    for k, (depth, level) in enumerate(levels):
        last = k == len(levels) - 1
        part = (level if last else level.filter("done")).select(F.col("cell").alias(f"_cell{k}"), *(F.col(n).alias(f"_{n}{k}") for n in names))
        out = out.join(part, _prefix(F.col("_hash"), depth) == F.col(f"_cell{k}"), "left")
    pick = lambda name: F.coalesce(*(F.col(f"_{name}{k}") for k in range(len(levels))))
    return out.select(*(F.col(f"`{c}`") for c in docs.columns), pick("shard_id").alias("shard_id"),
                      pick("bits").alias("shard_bits"), pick("shard_bytes").alias("shard_bytes"))
