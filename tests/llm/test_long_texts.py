"""Texts of many blocks are hashed and counted like short ones; the texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from orchard.llm import language_id, textruns
from orchard.llm.near_duplicates import near_duplicate_groups

WORDS = " ".join(f"Wörd{i * i % 9973}" for i in range(120_000))


@pytest.mark.parametrize("text", [WORDS, "x" * 1_500_000, " " * 1_500_000, WORDS + "\n" + "y" * 900_000 + " end"])
def test_blocks_give_the_words_of_the_whole_text(text):
    for run in textruns.runs(pa.array(["a b", text, None, "c"])):
        got, whole = textruns.spans(run, textruns.SPACED, True), textruns._block_spans(run, textruns.SPACED, True)
        for field in ("hash", "doc", "start", "end"):
            assert np.array_equal(getattr(got, field), getattr(whole, field))


def test_character_counts_of_a_long_text_add_up():
    for text in (WORDS, WORDS[:2 * (1 << 17)], WORDS[:(1 << 17) + 1]):
        assert np.array_equal(language_id._long_counts(text), language_id._counts([text]))
    order = [c.sum(axis=1) for c in language_id._profiles(pa.array(["a", WORDS, None, "bc"]))]
    assert [int(n) for n in np.concatenate(order)] == [1, 3 * len(WORDS) - 3, 0, 3]


def test_texts_around_a_template_link_only_above_the_threshold(spark):
    template = " ".join(f"t{i}" for i in range(100))
    rows = [(i, template + "".join(f" u{i}x{j}" for j in range(own))) for i, own in enumerate([20] * 40 + [5] * 40)]
    got = dict(near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect())
    # 96 shared shingles: of 136 between two long texts, of 121 between a long and a short one, of 106 between two short ones.
    assert got == {i: i if i < 40 else 40 for i in range(80)}
