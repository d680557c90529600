"""Packing tokenised documents into fixed-length training sequences of balanced cost.

Attention makes long documents dearer than their token count says, so a piece of ``n``
tokens is taken to cost ``LINEAR * n + n * n``.  Each task packs its documents in blocks:
pieces in descending order go to the cheapest sequence that has room.  Full-length pieces
fill a sequence alone, and a piece that fits nowhere is cut, so only a block's last sequence
can have padding.  Nothing is shuffled, and a block's size bounds the memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.textruns import Run, byte_class, runs

#: Cost per token, in units of one attended token: six times the width of a small model.
LINEAR = 6 * 768
BLOCK_TOKENS = 1 << 20

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
#: White space as that pattern understands it, and the length from which a text is cut at it.
WHITE_SPACE, LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]+"), 10000
#: First bytes of characters that are surely not white space, ASCII letters, and all other ASCII characters.
SOLID = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0x7F), (0xC3, 0xE0), (0xE4, 0xFF))
LETTER, OTHER = byte_class((0x41, 0x5A), (0x61, 0x7A)), byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Bytes of text whose words are tokenised together.
TEXT_BYTES = 16 << 20


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer stored at ``path`` in the JSON format of ``tokenizers``.

    ``tiktoken`` gives the same ids and takes less than half the time.  The vocabulary's
    characters stand for bytes: printable ones for themselves, the rest for code points from
    256 on, in order.  Where a text spells out an added token such as ``<|endoftext|>``,
    ``token_ids`` gives that token's id, as ``tokenizers`` does.  A process keeps the last one loaded.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text, however long its runs of white space are.

    The pattern gives a run's last character to the word after it, for which the tokenizer
    must step back through the run and gives up beyond about a million characters.  Such a
    text is encoded in parts that end where the pattern would split anyway.
    """
    try:
        return tokenizer.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        added = tuple(tokenizer.special_tokens_set)
        cuts = [run.end() - 1 for run in WHITE_SPACE.finditer(text)
                if run.end() - run.start() >= LONG_SPACE and run.end() < len(text) and not text.startswith(added, run.end())]
        return np.concatenate([tokenizer.encode_to_numpy(text[a:b], allowed_special="all")
                               for a, b in pairwise([0, *cuts, len(text)])])


def run_token_ids(tokenizer: tiktoken.Encoding, run: Run) -> list[np.ndarray]:
    """``token_ids`` of every text of a run, with each distinct word tokenised once.

    The pattern always splits before a space that something other than white space follows, and
    between an ASCII letter and another ASCII character, so the texts are cut there.  The distinct
    parts are encoded in one call, with an added token between them, and their ids are dealt back
    to the places where the parts stand.
    """
    whole = lambda: [token_ids(tokenizer, run.text(doc)) for doc in range(len(run))]
    added = sorted(tokenizer.special_tokens_set)
    data = run.data.tobytes()
    if not data or not added or any(token.encode() in data for token in added):
        return whole()
    before_word = (run.data[:-1] == 0x20) & SOLID[run.data[1:]]
    after_word = LETTER[run.data[:-1]] & OTHER[run.data[1:]]
    cut = np.concatenate(([False], after_word, [False]))
    cut[:-2] |= before_word
    cut[run.bounds] = True
    bounds = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    mark = added[0]
    try:
        ids = tokenizer.encode_to_numpy(mark.encode().join(coded.dictionary.to_pylist()).decode("utf-8", "replace"), allowed_special="all")
    except ValueError:
        return whole()
    ends = np.append(np.flatnonzero(ids == tokenizer.encode_single_token(mark)), len(ids))
    starts = np.concatenate(([0], ends[:-1] + 1))
    part = coded.indices.to_numpy()
    length = (ends - starts)[part]
    after = np.concatenate(([0], np.cumsum(length)))
    found = ids[np.arange(after[-1]) + np.repeat(starts[part] - after[:-1], length)]
    return np.split(found, after[np.searchsorted(bounds, run.bounds[1:-1])])


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: (document, start, length, sequence, offset) per piece.

    Every token lies in exactly one piece, sequences are filled from 0 without gaps, and all
    but the last sequence are full.
    """
    pieces, out = [], []
    whole = 0
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - capacity + 1, capacity):
            out.append((doc, start, capacity, whole, 0))
            whole += 1
        if rest := n % capacity:
            pieces.append((rest, doc, n - rest))
    total = sum(n for n, _, _ in pieces)
    room = np.full(-(-total // capacity), capacity)
    if len(room):
        room[-1] = total - capacity * (len(room) - 1)
    size, cost = room.copy(), np.zeros(len(room))
    pieces.sort(key=lambda p: (-p[0], p[1]))
    todo = pieces[::-1]
    while todo:
        n, doc, start = todo.pop()
        fits = np.where(room >= n, cost, np.inf)
        at = int(fits.argmin())
        part = n
        if fits[at] == np.inf:
            at = int(room.argmax())
            part = int(room[at])
            todo.append((n - part, doc, start + part))
        out.append((doc, start, part, whole + at, int(size[at] - room[at])))
        room[at] -= part
        cost[at] += LINEAR * part + part * part
    return out


def pack(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text", capacity: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Tokenise and pack: (doc_id, start, length, doc_tokens, sequence_id, offset, tokens) per piece.

    A document's tokens are its text's ids and then ``end_id``; a null text counts as empty
    and so has that one token.  ``start`` counts the document's tokens before the piece,
    ``offset`` is the place in the sequence, ``tokens`` holds the ids as little-endian
    unsigned 32-bit integers.  Rows are packed as they come, repeated and null ids included.
    ``tokenizer_path`` must be readable on every executor, for example through
    ``SparkContext.addFile`` or the machine image.
    """
    def pack_block(task: int, block: int, ids: list[int | None], tokens: list[np.ndarray]) -> pa.RecordBatch:
        rows = assign(np.array([len(t) for t in tokens]), capacity)
        doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*rows))
        pieces = [tokens[d][s:s + n].tobytes() for d, s, n, _, _ in rows]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()).take(pa.array(doc)), pa.array(start), pa.array(length),
             pa.array(np.array([len(t) for t in tokens])[doc]), pa.array(sequence + ((task << 36) + (block << 22))),
             pa.array(offset), pa.array(pieces, pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = load_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        ids, tokens, held, block = [], [], 0, 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            texts = (found for part in runs(batch.column(1), TEXT_BYTES) for found in run_token_ids(tokenizer, part))
            for key, found in zip(batch.column(0).to_pylist(), texts):
                ids.append(key)
                tokens.append(np.concatenate((found.astype("<u4"), end)))
                held += len(tokens[-1])
                if held >= BLOCK_TOKENS:
                    yield pack_block(task, block, ids, tokens)
                    ids, tokens, held, block = [], [], 0, block + 1
        if ids:
            yield pack_block(task, block, ids, tokens)

    return docs.select(F.col(id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary")
