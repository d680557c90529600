"""Language prediction on held-out rows; benchmark items planted in made-up documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from orchard.llm.decontamination import align, find_contamination
from orchard.llm.language_id import fit_language_model


def smith_waterman(a, b):
    best, above = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (2 if x == y else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(a))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 15)), rng.integers(0, 5, rng.integers(1, 40))
        score, first, last = align(a, b)
        assert score == smith_waterman(a.tolist(), b.tolist())
        if score:
            assert smith_waterman(a.tolist(), b[first:last].tolist()) == score


def test_planted_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(n))
    items = [(i, text(30)) for i in range(30)] + [(90, "Zwei Worte"), (91, None), (92, ""), (None, text(20))]
    docs, expected = [(i, text(200)) for i in range(100)], set()
    for i, item in items[:30]:
        words = item.upper().split()
        words[7], words[15] = "changed", "two, more"
        del words[22]
        docs.append((1000 + i, f"{text(50 * (i % 3))} ({', '.join(words)}) {text(40)}"))
        expected.add((1000 + i, i))
    docs += [(2000, None), (2001, ""), (2002, "zwei  worte!"), (None, items[33][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash")).repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(table, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(2002, 90), (None, None)}
    assert find_contamination(table, bench.limit(0)).count() == 0 == find_contamination(table.limit(0), bench).count()


def test_no_edited_copy_is_missed(spark):
    """Made-up items against the plain recurrence: changed, added and missing words, common words, short items."""
    rng = random.Random(5)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(4000)]
    text = lambda n: [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]
    items = [text(n) for n in (1, 2, 3, 5, 6, 9, 14, 20, 30, 45) for _ in range(3)]
    docs = [text(40) for _ in range(20)] + items[-3:]
    for item in items:
        for step in (2, 3, 4, 5, 6):
            changed = [f"new{i}" if i % step == step - 1 else w for i, w in enumerate(item)]
            added = [x for i, w in enumerate(item) for x in ([w, f"new{i}"] if i % step == step - 1 else [w])]
            missing = [w for i, w in enumerate(item) if i % step != step - 1]
            docs += [text(15) + copy + text(15) for copy in (changed, added, missing)]
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(items)], "item_id long, text string")
    scores = {(i, k): smith_waterman(item, doc) for i, doc in enumerate(docs) for k, item in enumerate(items)}
    for least in (0.6, 1.0):
        got = {(r.doc_id, r.item_id): r.score for r in find_contamination(table, bench, least_score=least).collect()}
        assert got == {pair: score for pair, score in scores.items() if score >= least}


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_language_model(docs.filter(~held_out))
    right = docs.filter(held_out).select((model.predict("text")["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("123 ...",), ("the",), ("der " * 50000,)], "text string")
    got = [tuple(r.p) for r in odd.select(model.predict("text").alias("p")).collect()]
    assert got[:3] == [("und", 0.0)] * 3 and got[4][0] == "de" and 0 < got[3][1] <= 1
    empty = fit_language_model(docs.filter("lang = 'none'"))
    assert {r.p.lang for r in docs.select(empty.predict("text").alias("p")).collect()} == {"und"}


def test_language_of_mostly_copies_is_learned(spark):
    """Two made-up languages with 20 texts each; the texts of one repeat 2000 times."""
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(8))
    rows = [(lang, text(letters), copies) for lang, letters, copies in (("xa", "abcdef", 2000), ("xb", "uvwxyz", 1)) for _ in range(20)]
    docs = spark.createDataFrame(rows, "lang string, text string, copies int").selectExpr("lang", "text", "explode(sequence(1, copies))")
    model = fit_language_model(docs)
    unseen = spark.createDataFrame([("xa", text("abcdef")), ("xb", text("uvwxyz"))], "lang string, text string")
    assert all(r.lang == r.p.lang for r in unseen.select("lang", model.predict("text").alias("p")).collect())
