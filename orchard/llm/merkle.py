"""Merkle manifests: one root digest for a whole dataset, and a short proof for every row.

Rows are the leaves of one tree per group (such as a source), and the groups' roots are the leaves
of a tree above them.  Only every ``LEVELS``-th level of a tree is written.  A proof lists a node's
siblings up to the root; the levels in between are computed again from the written ones, for one
aligned subtree of at most ``SPAN`` nodes at a time, and dropped afterwards.

A subtree is one row with its nodes in an array, so neither building nor proving ever gathers
more than ``SPAN`` nodes in one place, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.splits import global_positions
from orchard.sources.tables import staged, write_table

ARITY = 3
LEVELS = 6
SPAN = ARITY ** LEVELS


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of texts end to end."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes, so no two rows look alike; null is ``-``."""
    text = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def _above(nodes: Column) -> Column:
    """The parents of all nodes of a level."""
    begins = F.sequence(F.lit(1), F.size(nodes), F.lit(ARITY))
    return F.transform(begins, lambda i: digest(F.array_join(F.slice(nodes, i, ARITY), "")))


def _levels(nodes: Column, total: Column) -> Column:
    """The levels of a subtree from its written nodes to its single top one.

    In a tree with more than ``SPAN`` nodes on this level every subtree climbs all the way.
    """
    last = lambda levels: F.element_at(levels, -1)
    return F.aggregate(F.array(*map(F.lit, range(LEVELS))), F.array(nodes), lambda levels, _: F.when(
        (total > SPAN) | (F.size(last(levels)) > 1), F.concat(levels, F.array(_above(last(levels))))).otherwise(levels))


def _siblings(levels: Column, place: Column) -> Column:
    """Per level below the top one, the siblings before and after the node's ancestor."""
    def on_level(nodes: Column, level: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(float(ARITY)), level)).cast("int")
        at = node % ARITY
        return F.struct(F.array_join(F.slice(nodes, node - at + 1, at), "").alias("before"),
                        F.array_join(F.slice(nodes, node + 2, ARITY - 1 - at), "").alias("after"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), on_level)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """(tree, block, total, nodes) from nodes (tree, place, total, digest, row)."""
    return (nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("block"), "total")
            .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes")))


def _write_tree(nodes: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write every ``LEVELS``-th level of all trees; returns their roots (tree, digest) and the number of levels."""
    spark, level = nodes.sparkSession, 0
    while True:
        write_table(_subtrees(nodes), f"{folder}/{level}")
        stored = spark.read.parquet(f"{folder}/{level}")
        top = F.get(F.element_at(_levels(F.col("nodes.digest"), F.col("total")), -1), F.lit(0))
        above = (stored.select("tree", "block", F.col("total").alias("below"), top.alias("digest"))
                 .select("tree", F.col("block").alias("place"), F.ceil(F.col("below") / SPAN).alias("total"), "digest",
                         F.lit(None).cast("int").alias("row")))
        level += 1
        if stored.filter(F.col("total") > SPAN).isEmpty():
            return above.select("tree", "digest"), level
        nodes = above


def _prove(spark: SparkSession, folder: str, levels: int, roots: DataFrame) -> DataFrame:
    """(digest, row, proof, root) for every leaf below ``roots`` (tree, proof, root)."""
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for level in reversed(range(levels)):
        subtrees = spark.read.parquet(f"{folder}/{level}").join(above, ["tree", "block"])
        # The levels are bound to a name once per subtree, not computed for each of its nodes.
        nodes = F.transform(F.array(_levels(F.col("nodes.digest"), F.col("total"))), lambda found: F.transform(
            "nodes", lambda node, i: F.struct(node["place"].alias("block"), node["digest"].alias("digest"), node["row"].alias("row"),
                                              _siblings(found, i).alias("own"))))
        above = (subtrees.select("tree", "root", "proof", F.inline(F.get(nodes, F.lit(0))))
                 .withColumn("proof", F.concat("own", "proof")).drop("own"))
    return above.select("digest", "row", "proof", "root")


def write_manifest(rows: DataFrame, folder: str, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> None:
    """Write the manifest of ``rows``, whose column ``leaf`` holds their digests.

    Leaves ascend by ``order`` within their group, groups by their value in bytes; nulls come first
    and equal ones go by digest, so equal data give an equal root wherever they lie.  All columns
    are kept with the leaves, so ``rows`` should be narrow.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.struct("*").alias("row"))
    placed = staged(global_positions(leaves, [F.asc("tree"), F.asc(f"row.{order}"), F.asc("digest")]), "leaves")
    # Written before it is joined back, so that the join can split the rows of a very large group.
    trees = staged(placed.groupBy("tree").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("total")), "trees")
    nodes = placed.join(trees, "tree").select("tree", (F.col("pos") - F.col("first")).alias("place"), "total", "digest", "row")
    roots, levels = _write_tree(nodes, f"{folder}/rows")
    groups = global_positions(roots, [F.asc("tree")]).select(F.lit("").alias("tree"), (F.col("pos") - 1).alias("place"),
                                                             F.col("_total").alias("total"), "digest", F.struct("tree").alias("row"))
    root, group_levels = _write_tree(groups, f"{folder}/groups")
    write_table(root.select("tree", F.col("digest").alias("root"), F.lit(levels).alias("levels"), F.lit(group_levels).alias("group_levels")).coalesce(1),
                f"{folder}/root")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of a manifest with ``subroot``, ``root`` and ``proof``, its siblings up to the root.

    The manifest of no rows gives no rows, without columns of its own.
    """
    found = spark.read.parquet(f"{folder}/root")
    summary = found.first()
    levels, group_levels = (summary.levels, summary.group_levels) if summary else (1, 1)
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    groups = _prove(spark, f"{folder}/groups", group_levels, found.select("tree", nothing.alias("proof"), "root"))
    roots = groups.select("row.tree", "proof", F.struct(F.col("digest").alias("subroot"), "root").alias("root"))
    return _prove(spark, f"{folder}/rows", levels, staged(roots, "group-proofs")).select("row.*", "root.subroot", "root.root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, level by level and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def verify_documents(docs: DataFrame, folder: str, received: str = "received_text") -> DataFrame:
    """Write the manifest of ``docs`` to ``folder`` and test received copies of the texts against it.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) per row: a copy is verified
    if its digest and the proof of the original lead to the manifest's root.  Null values differ
    from empty ones; repeated rows are leaves of their own.
    """
    digest_of = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = docs.select("doc_id", "source", digest_of("text").alias("leaf"), digest_of(received).alias("received"))
    write_manifest(rows, folder)
    proofs = read_proofs(docs.sparkSession, folder)
    return (proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                          fold(F.col("received"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
