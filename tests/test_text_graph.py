"""Text, adjacency and name parsing, degrees and breadth-first distances."""

from __future__ import annotations

import collections

from orchard.operators import text


def test_word_counts(spark):
    docs = spark.createDataFrame([("Word word,  word\n\nHéllo\tX\r",), (None,), ("a_b 9-9",)], "text string")
    wc = {r.word: r.n for r in text.word_count(docs).collect()}
    assert wc == {"Word": 1, "word,": 1, "word": 1, "Héllo\tX\r": 1, "a_b": 1, "9-9": 1}
    nwc = {r.word: r.n for r in text.normalized_word_count(docs).collect()}
    assert nwc == {"word": 3, "h": 1, "llo": 1, "x": 1, "a_b": 1, "9": 2}
    order = [(r.word, r.n) for r in text.words_by_frequency(docs).collect()]
    assert order[-2:] == [("9", 2), ("word", 3)] and order[0] == ("a_b", 1)
    assert text.document_line_count(docs).first().n == 3 + 1


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _brute_distances(pairs, source, max_hops):
    adj = collections.defaultdict(set)
    vertices = set()
    for s, d in pairs:
        vertices.add(s)
        if d is not None:
            adj[s].add(d)
            vertices.add(d)
    dist = {source: 0}
    frontier = {source}
    for level in range(1, max_hops + 1):
        nxt = {d for v in frontier for d in adj[v]} - dist.keys()
        for v in nxt:
            dist[v] = level
        frontier = nxt
    return {v: dist.get(v) for v in vertices}


# diamond 1->2,3->4, a repeated edge, a cycle, an unreachable vertex and a long chain
PAIRS = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 4), (4, 1), (9, 10), (11, None)] + \
        [(100 + i, 101 + i) for i in range(12)] + [(4, 100)]
