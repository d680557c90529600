"""Fill-in-the-middle rewriting against a plain version; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm.fill_in_middle import SPAN, BoundarySet, fill_in_middle, restore

ODD = [None, "", " ", "a", "abc", "é", "漢字", "a<P>b", "<S>", "x<M", "<<S>", "ab<", "\n\n", "a\x00b", "🙂a🙂", "ab́c"]


def rewritten(key, text):
    """(n, form, prefix_chars, middle_chars, output), token by token."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), output


def test_equals_a_plain_version_and_restores_every_text(spark):
    rng = random.Random(5)
    alphabet = ["a", "bc", "Z", "é", "漢", " ", "\n", "<", "S", ">", "7", "🙂"]
    texts = ODD * 8 + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(600)]
    texts += ["word " * 90_000, "é" * 70_000, "a" * 200_000, "a." * 80_000]
    rows = [(i if i % 9 else None, t, 1) for i, t in enumerate(texts)] + [(3, "same id", 2), (3, "same id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim int").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(found) == len(rows) and {r.fim.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.fim) == rewritten(r.doc_id, r.text) and r.restored == (r.text or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.3, 0.999])
def test_boundary_set_in_each_kind_of_container(share):
    inside = np.random.default_rng(3).random(3 * SPAN + 77) < share
    found = BoundarySet()
    for begin in range(0, len(inside), SPAN):
        found.append(inside[begin:begin + SPAN])
    members, positions = np.flatnonzero(inside), np.arange(0, len(inside) + 1, 7)
    assert len(found) == len(members)
    assert (found.select(np.arange(len(members))) == members).all()
    assert (found.rank(positions) == np.searchsorted(members, positions)).all()
