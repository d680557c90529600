"""Near-duplicate groups against all pairs of small texts; the texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orchard.operators.components import connected_components
from orchard.llm.near_duplicates import near_duplicate_groups


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def brute_force(docs, n, percent):
    sets = {i: shingles(t, n) for i, t in docs}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(i, len(sets[i]), root(i)) for i in ids}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    docs = [None, "", " \n\t", "one", "One", "one two", "a b c d", "A b c d", "a b c d e", "x " * 500, "X " * 90]
    for length in (5, 9, 12, 30, 80, 300):
        for _ in range(6):
            base = [word() for _ in range(length)]
            docs.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, 6, 9):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(length)] = word()
                docs.append("\n".join(copy))
    rows = list(enumerate(docs))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("clash")).repartition(5)
    for n, percent in ((4, 80), (5, 80)):
        got = near_duplicate_groups(table, shingle_words=n, percent=percent)
        assert {tuple(r) for r in got.collect()} == brute_force(rows, n, percent)


def test_empty_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (9, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 2), (2, 2), (3, 2), (3, 2), (9, 9)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}
