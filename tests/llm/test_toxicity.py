"""The convolutional classifier on made-up texts whose invented words stand for insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from orchard.llm import toxicity
from orchard.llm.textruns import runs

SCHEMA = "doc_id long, text string, lang string, score string"


def made_up(rng, toxic, lang):
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 80))]
    if toxic:
        for _ in range(2):
            words.insert(rng.randrange(len(words)), ("zzyx" if lang == "x" else "Qwoqu") + rng.choice(["", "er", "ing", "ol"]))
    return " ".join(words)


def test_network_answers_equal_a_plain_convolution():
    texts = ["one two three four", "", "a", None, "Two one " * 9000, "x y"]
    net = toxicity.Network.new()
    run = next(runs(pa.array(texts), size=1 << 30))
    slots, doc = toxicity.word_slots(run)
    found = toxicity.score_words(net, net.products(net.vectors), slots, doc, len(texts))
    for i in range(len(texts)):
        words = net.vectors[slots[doc == i]].sum(axis=1)
        best = np.zeros(len(net.bias))
        for w, width in enumerate(toxicity.WIDTHS):
            matrices = [net.filters[toxicity._OFFSETS.index((width, k))] for k in range(width)]
            for at in range(len(words)):
                answer = sum(words[at + k] @ matrices[k] for k in range(width) if at + k < len(words))
                mine = slice(w * toxicity.FILTERS, (w + 1) * toxicity.FILTERS)
                best[mine] = np.maximum(best[mine], answer + net.bias[mine])
        assert abs(found[i] - (best @ net.weights + net.base[0])) < 1e-3


def test_finds_unseen_toxic_texts_and_leaves_clean_ones(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 4 == 0, lang := "xy"[i % 3 == 0]), lang, "kept") for i in range(1600)]
    odd = [(-1, None, None, None), (-2, "", "x", None), (None, "no id zzyxer", "x", None), (-3, "clean words " * 60_000 + "zzyxing zzyx", "y", None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    labels = [(i, int(i % 4 == 0)) for i in range(1200)] + [(0, 0), (None, 1), (5, None), (10**9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = docs.select("doc_id", "lang", "text", model.score("text").alias("p")).withColumn("toxic", model.is_toxic("p", "lang")).collect()
    assert len(found) == len(rows) + len(odd)
    new = [r for r in found if (r.doc_id or 0) >= 1200]
    right = sum((r.p >= 0.3) == (r.doc_id % 4 == 0) for r in new)
    assert right >= 0.97 * len(new) and sum(r.toxic == (r.doc_id % 4 == 0) for r in new) >= 0.97 * len(new)
    by_id = {r.doc_id: r.p for r in found}
    assert by_id[-1] == by_id[-2] < 0.3 < by_id[-3] and by_id[None] > 0.3


def test_without_both_kinds_of_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None)], SCHEMA)
    for labels in ([], [(1, 1)], [(2, 0), (1, 1)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.p for r in docs.select(model.score("text").alias("p")).collect()] == [0.0]
        assert docs.limit(0).select(model.score("text")).count() == 0


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """Insults that few of many labelled texts hold, one of them far behind the start of a long text, are all learned."""
    monkeypatch.setattr(toxicity, "PART_ROWS", 500)
    rng, seen = random.Random(5), []
    rows = [(i, made_up(rng, i % 4 == 0, "y"), "y", None) for i in range(2000)] + [(9000, "calm words " * 15_000 + "Qwoquer Qwoqu", "y", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = spark.createDataFrame([(r[0], int(r[0] % 4 == 0)) for r in rows], "doc_id long, toxic int")
    whole = toxicity.train_in_parts

    def counted(net, part, turn):
        seen.append((part.rdd.getNumPartitions(), part.count(), part.agg({"slots": "count"}).first()[0]))
        return whole(net, part, turn)

    monkeypatch.setattr(toxicity, "train_in_parts", counted)
    model = toxicity.fit_toxicity(docs, labels)
    assert len(set(seen)) == 1 and seen[0][0] == 5 and 1500 < seen[0][1] < 1700
    found = docs.select("doc_id", model.score("text").alias("p")).collect()
    assert sum((r.p >= 0.3) == (r.doc_id % 4 == 0) for r in found) >= 0.97 * len(found)


def test_training_leaves_less_on_disk_than_the_labelled_texts(spark):
    """Few of the texts have a label: the others are not shuffled, and no pass leaves files behind."""
    rng = random.Random(6)
    rows = [(i * 7 - 9000, made_up(rng, i % 4 == 0, "y") + f" w{i}" * 1500, "y", None) for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).persist()
    labels = spark.createDataFrame([(r[0], int(i % 4 == 0)) for i, r in enumerate(rows[:600])], "doc_id long, toxic int")
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {f.getName(): f.length() for f in (files.apply(i) for i in range(files.size())) if f.getName().startswith("shuffle_")}

    before, limit = shuffled(), "spark.sql.autoBroadcastJoinThreshold"
    kept = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        model = toxicity.fit_toxicity(docs, labels)
    finally:
        spark.conf.set(limit, kept)
    assert sum(size for name, size in shuffled().items() if name not in before) < sum(len(r[1]) for r in rows[:600]) / 4
    assert model.net is not None
