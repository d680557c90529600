"""Manifests against a tree built in plain Python; the documents are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orchard.llm.merkle import verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, digest int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], text)))


def climb(nodes):
    """The root of ``nodes``, and per node its proof as (before, after) by level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 3):
            for k in range(i, min(i + 3, len(nodes))):
                for leaf_at in owners[k]:
                    proofs[leaf_at].append(("".join(nodes[i:k]), "".join(nodes[k + 1:i + 3])))
        owners = [sum(owners[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    made = {}
    for source in order:
        members = sorted(trees[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        made[source] = (members, *climb([leaf(r, r[4]) for r in members]))
    root, above = climb([made[s][1] for s in order])
    out = []
    for source, upper in zip(order, above):
        members, subroot, proofs = made[source]
        for r, own in zip(members, proofs):
            node = leaf(r, r[5])
            for before, after in own + upper:
                node = sha(before, node, after)
            out.append((r[0], leaf(r, r[4]), subroot, root, sha(*(b + a for b, a in own + upper)), node, node == root))
    return out


def key(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1, "": 2}, {"a": 2200, "B": 730, "é": 729, "b": 28, "c": 1, None: 10}])
def test_equals_a_plain_tree(spark, tmp_path, sizes):
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = None if i % 11 == 5 else f"line {i}\nend"
            rows.append((i * 7 % 1000 if i % 50 else None, source, "en" if i % 3 else None, i, text, text.replace("\n", "") if text and i % 2 else text, i))
    rows += rows[:2] * (len(rows) > 100)
    docs = spark.createDataFrame(rows, SCHEMA).orderBy(F.xxhash64("n_chars")).repartition(3)
    found = verify_documents(docs, f"{tmp_path}/manifest").collect()
    assert sorted(map(tuple, found), key=key) == sorted(expected(rows), key=key)


def test_no_documents(spark, tmp_path):
    assert verify_documents(spark.createDataFrame([], SCHEMA), f"{tmp_path}/manifest").count() == 0
