"""Licence notices found by matching marked-up templates.

A template is plain licence wording with two kinds of region: ``[[ ... ]]`` may be left
out (and may nest), ``{{n:pattern}}`` stands for one to ``n`` words that each match a regular
expression.  All other wording is mandatory and must match word for word.  Each template
becomes an automaton over tokens; capital letters, punctuation and line breaks play no role.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.textruns import ALPHANUMERIC, Run, folded, ngrams, runs, spans, word_hash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Fixed phrases and the labels they stand for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Labels of the GNU licences and what sets their names apart.
GNU = {"gpl": "general", "lgpl": "lesser general", "agpl": "affero general"}

#: (label, template) pairs.
TEMPLATES = (
    *((label, f"licensed under the [[terms of the]] gnu {kind} public license [[version {{{{1:[0-9]+}}}} [[{{{{1:[0-9]+}}}}]]]]")
      for label, kind in GNU.items()),
    *((label, "this program is free software you can redistribute it and or modify it under the terms of the gnu "
              f"{kind} public license as published by the free software foundation") for label, kind in GNU.items()),
    ("mpl", "this source code form is subject to the terms of the mozilla public license [[v {{1:[0-9]+}} {{1:[0-9]+}}]]"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license"),
    ("cc-by-nc", "licensed under [[a]] creative commons attribution noncommercial [[{{1:[0-9]+}} [[{{1:[0-9]+}}]]]]"),
    ("cc-by", "licensed under [[a]] creative commons attribution {{1:[0-9]+}}"),
    ("cc-by", "licensed under cc by {{1:[0-9]+}}"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction including "
            "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            "copies of the software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
)


@dataclass
class Automaton:
    """States 0 .. ``final``; ``steps[s]`` lists (word, pattern, next state), ``skips[s]`` free moves."""

    label: str
    steps: dict[int, list] = field(default_factory=dict)
    skips: dict[int, list[int]] = field(default_factory=dict)
    mandatory: list[str] = field(default_factory=list)
    final: int = 0

    def closure(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.skips.get(todo.pop(), ()):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def match(self, words: list[str], at: int) -> int:
        """The end of the longest match that starts at word ``at``; ``at`` if there is none."""
        states, end = self.closure({0}), at
        for i in range(at, len(words)):
            states = self.closure({to for s in states for word, pattern, to in self.steps.get(s, ())
                                   if (pattern.fullmatch(words[i]) if pattern else word == words[i])})
            if not states:
                break
            if self.final in states:
                end = i + 1
        return end


def compile_template(label: str, template: str) -> Automaton:
    """Build the automaton of a template; unbalanced brackets are an error."""
    out, opened, state = Automaton(label), [], 0
    for token in re.findall(r"\[\[|\]\]|\{\{\d+:.*?\}\}|[^\s\[\]{}]+", template):
        if token == "[[":
            opened.append(state)
        elif token == "]]":
            out.skips.setdefault(opened.pop(), []).append(state)
        elif token.startswith("{{"):
            most, _, pattern = token[2:-2].partition(":")
            entry = state
            for k in range(int(most)):
                out.steps.setdefault(state, []).append((None, re.compile(pattern), state + 1))
                state += 1
            for k in range(entry + 1, state):
                out.skips.setdefault(k, []).append(state)
        else:
            for word in WORD.findall(folded(token)):
                out.steps.setdefault(state, []).append((word, None, state + 1))
                state += 1
                if not opened:
                    out.mandatory.append(word)
    if opened or not out.mandatory:
        raise ValueError(f"unbalanced or without mandatory words: {template}")
    out.final = state
    return out


class _Scanner:
    """Phrases and templates made ready for whole runs of documents."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...]) -> None:
        self.phrases = [(WORD.findall(folded(phrase)), label) for phrase, label in phrases.items()]
        self.grams = [ngrams_of(words) for words, _ in self.phrases]
        self.automata = [compile_template(*x) for x in templates]
        self.mandatory = [np.unique(word_hash(a.mandatory)) for a in self.automata]
        self.known = np.unique(np.concatenate([*self.mandatory, np.zeros(1, np.uint64)]))

    def scan(self, run: Run) -> list[dict]:
        words = spans(run, ALPHANUMERIC, fold=True)
        begins = np.searchsorted(words.doc, np.arange(len(run) + 1))
        found = [{"n_words": int(n), "places": [], "labels": set(), "covered": 0} for n in np.diff(begins)]
        marked: dict[int, list[tuple[int, int]]] = {}
        sizes = {len(w) for w, _ in self.phrases}
        by_size = {n: ngrams(words, n) for n in sizes}
        for (phrase, label), gram in zip(self.phrases, self.grams):
            values, first = by_size[len(phrase)]
            for at in first[values == gram]:
                doc = int(words.doc[at])
                place = int(at - begins[doc])
                found[doc]["places"].append((place, label))
                marked.setdefault(doc, []).append((place, place + len(phrase)))
        slot = np.searchsorted(self.known, words.hash)
        slot[slot == len(self.known)] = 0
        hit = np.flatnonzero(self.known[slot] == words.hash)
        present = np.unique(np.stack([words.doc[hit], slot[hit]]), axis=1) if len(hit) else np.zeros((2, 0), np.int64)
        texts: dict[int, list[str]] = {}
        for automaton, mandatory in zip(self.automata, self.mandatory):
            needed = np.isin(present[1], np.searchsorted(self.known, mandatory))
            docs, n = np.unique(present[0][needed], return_counts=True)
            for doc in map(int, docs[n == len(mandatory)]):
                tokens = texts.setdefault(doc, WORD.findall(folded(run.text(doc))))
                firsts = {word for s in automaton.closure({0}) for word, _, _ in automaton.steps.get(s, ())}
                for at, token in enumerate(tokens):
                    if (token in firsts or None in firsts) and (end := automaton.match(tokens, at)) > at:
                        found[doc]["labels"].add(automaton.label)
                        marked.setdefault(doc, []).append((at, end))
        for doc, pieces in marked.items():
            reached = covered = 0
            for start, end in sorted(pieces):
                covered += max(0, end - max(start, reached))
                reached = max(reached, end)
            found[doc]["covered"] = covered
        return found


def ngrams_of(words: list[str]) -> np.uint64:
    """The hash that a phrase's words have as one n-gram."""
    run = next(runs(pa.array([" ".join(words)])))
    return ngrams(spans(run, ALPHANUMERIC, fold=True), len(words))[0][0]


def scan_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """``docs`` with a struct ``license`` about the whole text of each row.

    ``n_words``; ``places``: every place of a phrase as (word position, label), in order;
    ``template_labels``: sorted labels of the templates that match somewhere; ``score``: the
    share of the words that lie inside licence wording, 0 for a text without words.  A null
    text counts as empty.  A column already named ``license`` is replaced.
    """
    kind = ("struct<n_words: long, places: array<struct<word: long, label: string>>, "
            "template_labels: array<string>, score: double>")
    state: list[_Scanner] = []

    @F.arrow_udf(kind)
    def scan(texts: pa.Array) -> pa.Array:
        if not state:
            state.append(_Scanner(phrases, templates))
        rows = [{"n_words": x["n_words"], "places": [{"word": w, "label": label} for w, label in sorted(x["places"])],
                 "template_labels": sorted(x["labels"]), "score": x["covered"] / max(x["n_words"], 1)}
                for run in runs(texts) for x in state[0].scan(run)]
        place = pa.struct([("word", pa.int64()), ("label", pa.string())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)),
                                         ("template_labels", pa.list_(pa.string())), ("score", pa.float64())]))

    return docs.withColumn("license", scan.asNondeterministic()(F.col(text)))
