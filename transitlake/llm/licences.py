"""Licence texts inside documents, by a generalised suffix automaton of templates.

The automaton accepts every run of words of every template.  A document's words
are streamed through it, which gives at each word the longest run ending there
that some template has too.  Long runs of one template, in the template's
order and close together, are chained into a span; a span that covers enough of
its template gives the document that licence's label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import PUNCTUATION, hashed_words, slices

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

Templates = tuple[tuple[str, str], ...]

#: Public licence notices, by label.
TEMPLATES: Templates = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
)
#: Words that a run must have, words that may lie between two runs of a span, part of a template that a span must cover.
LEAST_RUN, WIDEST_GAP, LEAST_COVERED = 4, 12, 0.75


def _word_hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return hashed_words(data, np.array([0, len(data)]), PUNCTUATION)[0].tolist()


class SuffixAutomaton:
    """All runs of the sequences added, with the places where each run ends."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extended(last, word)
                self.ends[last].append((number, at))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for ``before``'s longest run and ``word`` alone."""
        after = self.next[before][word]
        if self.length[after] == self.length[before] + 1:
            return after
        part = self._state(self.length[before] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = part
        while before >= 0 and self.next[before].get(word) == after:
            self.next[before][word] = part
            before = self.link[before]
        return part

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the longest runs that no next word extends."""
        state = length = 0
        for at, word in enumerate(words):
            if word not in self.next[state]:
                if length:
                    yield at, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, state


@cache
def _scanner(templates: Templates) -> tuple[SuffixAutomaton, list[int], np.ndarray]:
    sequences = [_word_hashes(text) for _, text in templates]
    known = np.unique(np.array([w for s in sequences for w in s], np.uint64))
    return SuffixAutomaton(sequences), [len(s) for s in sequences], known


def template_spans(words: np.ndarray, templates: Templates = TEMPLATES) -> list[tuple[int, int, int, float]]:
    """(template, first word, end word, covered part) of the chained spans in a document's word hashes."""
    automaton, lengths, known = _scanner(templates)
    if not len(known):
        return []
    inside = known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    chains: dict[int, list[int]] = {}
    spans = []

    def closed(template: int) -> None:
        first, end, _, covered = chains.pop(template)
        spans.append((template, first, end, covered / lengths[template]))

    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a < LEAST_RUN:
            continue
        for end, length, state in automaton.runs(words[a:b].tolist()):
            if length < LEAST_RUN:
                continue
            for template, at in automaton.ends[state]:
                chain = chains.get(template)
                start = a + end - length
                if chain and (start - chain[1] > WIDEST_GAP or at <= chain[2]):
                    if length <= chain[3] and start - chain[1] <= WIDEST_GAP:
                        continue
                    closed(template)
                    chain = None
                if chain:
                    chain[3] += min(length, at - chain[2], a + end - chain[1])
                    chain[1], chain[2] = a + end, at
                else:
                    chains[template] = [start, a + end, at, length]
    for template in list(chains):
        closed(template)
    return sorted(s for s in spans if s[3] >= LEAST_COVERED)


def _scanned(templates: Templates) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())]))
    phrases = [(label, np.array(_word_hashes(phrase), np.uint64)) for phrase, label in PHRASES.items()]

    def scan(batches):
        for batch in batches:
            counts, places, spans = [], [], []
            for data, offsets in slices(batch.column("text")):
                words, _, _, first = hashed_words(data, offsets, PUNCTUATION)
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    own = words[a:b]
                    counts.append(b - a)
                    hits = []
                    for label, phrase in phrases:
                        at = np.flatnonzero(own[: max(0, b - a - len(phrase) + 1)] == phrase[0])
                        for j in range(1, len(phrase)):
                            at = at[own[at + j] == phrase[j]]
                        hits += [{"label": label, "word": int(w)} for w in at]
                    places.append(hits)
                    spans.append([{"label": templates[t][0], "first": x, "end": y, "covered": min(1.0, c)} for t, x, y, c in template_spans(own, templates)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "places": pa.array(places, place), "spans": pa.array(spans, span)})

    return scan


def licence_spans(documents: DataFrame, templates: Templates = TEMPLATES) -> DataFrame:
    """(doc_id, n_words, places, spans) for each row of ``documents`` (doc_id, text).

    ``places`` are the phrases found (label, first word), ``spans`` the covered
    templates (label, first and end word, covered part).  Words are runs of
    letters, digits and non-ASCII characters, counted from 0, in lower case.
    A null text counts as empty.  ``templates`` are (label, text) of the licences
    to look for, notices or whole texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scanned(tuple(map(tuple, templates))), "doc_id long, n_words long, places array<struct<label: string, word: long>>, spans array<struct<label: string, first: long, end: long, covered: double>>")
