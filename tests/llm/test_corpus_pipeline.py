"""Each stage of the corpus pipeline on small tables with odd rows; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, score string, quality int, document string, "
          "`a.b` int")


def words(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def row(doc_id, text, source="web"):
    return (doc_id, text, source, None, None if text is None else len(text), "own", 7, None, 1)


ITEM = words(1000, 20)
COPIED = words(1)
ODD = [row(1, COPIED), row(2, COPIED + " end"), row(3, words(3)), row(3, words(3)), row(None, words(4)), row(5, None), row(6, ""),
       row(7, words(7, 5000)), row(8, words(8) + " " + ITEM + " " + words(9)), row(None, words(10) + " " + ITEM), row(11, "yes " + words(11), None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, "yes"), (3, None), (4, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(ODD, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def texts(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def expected(*dropped: int) -> Counter:
    return Counter((r[0], r[1]) for i, r in enumerate(ODD) if i not in dropped)


@pytest.mark.parametrize("stage, dropped", [("quality rules", (5, 6)), ("quality classifier", ()), ("near-duplicates", (1, 3)),
                                            ("benchmark decontamination", (8, 9))])
def test_stage_drops_what_it_should_and_keeps_all_columns(spark, folder, stage, dropped):
    docs = spark.createDataFrame(ODD, SCHEMA)
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    assert texts(kept) == expected(*dropped)
    assert {(r.score, r.quality, r["a.b"]) for r in kept.collect()} == {("own", 7, 1)}


def test_stages_take_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_whole_run_packs_what_every_stage_keeps(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {1, 3, None, 7, 11}


def test_short_items_leak_only_word_for_word(spark, tmp_path):
    items = [(1, "Who wrote it, and when?"), (2, "yes"), (3, words(20, 9))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    shortened = " ".join(items[2][1].split()[1:8])
    rows = [row(1, words(21) + " who wrote it and when " + words(22)), row(2, "yes " + words(23) + " who wrote it and why"),
            row(3, words(24) + " " + shortened)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [2]
