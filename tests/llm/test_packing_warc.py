"""Packing against the plain tokenizer, archives by round trip; all texts are made up."""

from __future__ import annotations

import io
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orchard.llm.packing import assign, load_tokenizer, pack, run_token_ids, token_ids
from orchard.llm.textruns import runs
from orchard.llm.warc import archive_round_trip, payload_digest, read_records, record_bytes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "Hello world", "don't\n\n  stop \t x", "é漢字🙂 1234567", "<|endoftext|>", "a <|endoftext|> b<|endoftext", "ab " * 9000, "word\x00 \x85 z"]


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(TOKENIZER)
    ours = load_tokenizer(TOKENIZER)
    for text in filter(None, TEXTS):
        assert token_ids(ours, text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["{}", "{}x", "a\n{}\nb {}<|endoftext|>{}'s", "{}\x1c{}\u3000\u3000é"])
def test_ids_of_very_long_white_space_equal_the_tokenizers_library(text):
    text = text.replace("{}", " " * 1_200_000)
    assert token_ids(load_tokenizer(TOKENIZER), text).tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids


def test_ids_of_texts_read_together_equal_the_tokenizers_library():
    draw = random.Random(3)
    pieces = ["a", "Bc", "'s", "'re", " ", "  ", "\n", "\t", "\x1c", "\x0b", "\x85", "\xa0", "\u2003", "é", "e\u0301", "漢", "٣", "7", "½", ".", ",\n", "_", "🙂", "\x00"]
    texts = [None, ""] + ["".join(draw.choices(pieces, k=draw.randrange(1, 12))) for _ in range(4000)] + [""]
    reference = Tokenizer.from_file(TOKENIZER)
    for more in ([], ["a\n <|endoftext|> b"]):
        found = [ids.tolist() for run in runs(pa.array(texts + more), 1 << 14) for ids in run_token_ids(load_tokenizer(TOKENIZER), run)]
        assert found == [reference.encode(text or "", add_special_tokens=False).ids for text in texts + more]


def test_a_repeated_word_is_tokenised_once():
    class Counted:
        seen = 0

        def __getattr__(self, name):
            return getattr(load_tokenizer(TOKENIZER), name)

        def encode_to_numpy(self, text, **options):
            self.seen += len(text)
            return load_tokenizer(TOKENIZER).encode_to_numpy(text, **options)

    tokenizer = Counted()
    found = run_token_ids(tokenizer, next(runs(pa.array(["some words, again and again"] * 1000))))
    assert len(found) == 1000 and tokenizer.seen < 200


def test_pack_keeps_every_token_once_and_fills_sequences(spark):
    rows = list(enumerate(TEXTS)) + [(None, "no id"), (3, "Hello world")]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    pieces = pack(table, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encode = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in rows[:-2]:
        if doc != 3:
            parts = sorted(by_doc[doc])
            whole = encode(text) + [1]
            assert sum((x for _, x, _ in parts), []) == whole and parts[0][2] == len(whole)
    assert sum(p.length for p in pieces) == sum(len(encode(t)) + 1 for _, t in rows)
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(table.limit(0), TOKENIZER).count() == 0


def test_all_but_the_last_sequence_are_full_and_costs_are_even():
    lengths = np.random.default_rng(1).integers(1, 900, 4000)
    filled, cost = defaultdict(int), defaultdict(int)
    for _, _, n, sequence, _ in assign(lengths, 2048):
        filled[sequence] += n
        cost[sequence] += n * n
    sizes = [filled[s] for s in sorted(filled)]
    assert set(sizes[:-1]) == {2048} and sum(sizes) == lengths.sum()
    costs = [cost[s] for s in sorted(cost)][:-1]
    assert max(costs) < 1.5 * np.mean(costs)


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 70000, "\r\n\r\nWARC/1.1\r\n\r\n", "<p>a</p>", "🙂".encode("utf-16", "surrogatepass").decode("utf-16")]
    rows = [(i + 5, "http://x.example/ a\n" if i else None, h) for i, h in enumerate(html)] + [(-3, "u", "<p>a</p>"), (None, "u", "z")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.id: r for r in archive_round_trip(table).collect()}
    assert len(got) == len(rows)
    for key, _, text in rows:
        payload = (text or "").encode()
        same = [k for k, _, t in rows if k is not None and (t or "") == (text or "")]
        first = min(same, default=None)
        r = got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if key == first or key is None else ("revisit", first))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert archive_round_trip(table.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    good = record_bytes("urn:uuid:00000000-0000-0000-0000-000000000001", "u", b"abc" * 50000)
    assert len(list(read_records(io.BytesIO(good + good)))) == 2
    for bad in (good[:-20], good + b"junk", b"\x1f\x8b" + good):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(bad)))
