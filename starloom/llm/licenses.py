"""Licence scans with a generalised suffix automaton.

The automaton holds every run of words of all notices below. A file's words stream through it and
give matching statistics: how long the run that ends at each word is known. Long matches are
chained in notice order, and a notice is found where its chain covers enough of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import LOWER_CASE, NOT_ALPHANUMERIC, pieces, words_of

#: Phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as their licences word them, with their labels.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
]
#: Shortest match that is chained, and share of a notice that a chain must cover.
MIN_MATCH = 3
MIN_COVERAGE = 0.8


class SuffixAutomaton:
    """All runs of words of several texts; each state remembers where its longest run ends in them."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]
        for text, words in enumerate(texts):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(text, i + 1)
        for state in sorted(range(1, len(self.length)), key=lambda s: -self.length[s]):
            for text, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(text, end)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run that ends at ``word`` after ``state``, parted from longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(end, length, state) of the known runs that can't be made longer to the right."""
        state = length = 0
        for i, word in enumerate(words):
            if word not in self.next[state] and length:
                yield i, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length:
            yield len(words), length, state


def _chains(found: list[tuple[int, int, dict[int, int]]], sizes: list[int]) -> tuple[list[tuple[int, int, int]], float]:
    """First word, end and notice of each chain that covers its notice, and the best coverage of all chains.

    Matches follow each other in the notice and in the file, not further apart than the notice is long.
    """
    whole: list[tuple[int, int, int]] = []
    best = 0.0
    open_: dict[int, tuple[int, int, int, int, float, int]] = {}  # covered words, end in the notice, start and end in the file, coverage and where it was reached
    for end, length, ends in found:
        for notice, stop in ends.items():
            covered, upto, start, last, share, until = open_.get(notice, (0, 0, end - length, end - length, 0.0, 0))
            fresh = min(length, stop - upto, end - last)
            if fresh <= 0 or end - length - last > sizes[notice]:
                if share >= MIN_COVERAGE:
                    whole.append((start, until, notice))
                covered, start, fresh, share = 0, end - length, length, 0.0
            reached = min(1.0, (covered + fresh) / sizes[notice])
            if reached > share:
                share, until = reached, end
            open_[notice] = (covered + fresh, stop, start, end, share, until)
            best = max(best, share)
    whole += [(start, until, notice) for notice, (_, _, start, _, share, until) in open_.items() if share >= MIN_COVERAGE]
    return sorted(whole), best


def scan(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence words of each row: the key, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels``, ``score`` and ``spans``.

    Words are digits, letters and whatever lies beyond ASCII, with A-Z in lower case. ``n_base``
    counts the places of PHRASES, the next two are the smallest and largest of them (null without
    any). ``labels`` adds the notices that are covered; ``score`` is the best coverage, or 1 where
    a phrase stands. ``spans`` lists label, first and last word of every place of the notices. A null text is empty.
    """
    texts = docs.select(F.col(key), F.col(text).alias("__text"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words_of(pa.array([n for _, n in notices], pa.string()), NOT_ALPHANUMERIC, LOWER_CASE)
        vocabulary, ids = np.unique(known.hashes, return_inverse=True)
        sizes = known.counts.tolist()
        automaton = SuffixAutomaton([ids[a:b].tolist() for a, b in zip(known.first, known.first[1:])])
        phrases = words_of(pa.array([*PHRASES]), NOT_ALPHANUMERIC, LOWER_CASE)
        for batch in pieces(batches, "__text"):
            words = words_of(batch.column("__text"), NOT_ALPHANUMERIC, LOWER_CASE)
            n, h = len(words.hashes), words.hashes
            labels: list[set[str]] = [set() for _ in range(batch.num_rows)]
            places = []
            for label, a, b in zip(PHRASES.values(), phrases.first, phrases.first[1:]):
                size = int(b - a)
                at = np.flatnonzero(h[: max(0, n - size + 1)] == phrases.hashes[a])
                for j in range(1, size):
                    at = at[h[at + j] == phrases.hashes[a + j]]
                at = at[words.text_of[at] == words.text_of[at + size - 1]]
                for row in np.unique(words.text_of[at]):
                    labels[row].add(label)
                places.append(at)
            at = np.sort(np.concatenate(places))
            row = words.text_of[at]
            n_base = np.bincount(row, minlength=batch.num_rows)
            ends = np.cumsum(n_base)
            local = at - words.first[row]
            some = n_base > 0
            first, last = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            first[some], last[some] = local[(ends - n_base)[some]], local[ends[some] - 1]
            base = [",".join(sorted(x)) for x in labels]

            # Only runs of words that occur in notices can match; elsewhere the automaton starts anew.
            token = np.minimum(np.searchsorted(vocabulary, h), len(vocabulary) - 1)
            inside = vocabulary[token] == h if len(vocabulary) else np.zeros(n, bool)
            breaks = np.ones(n + 1, bool)
            breaks[1:n] = words.text_of[1:] != words.text_of[:-1]
            starts = np.flatnonzero(inside & (breaks[:n] | ~np.concatenate([[False], inside[:-1]])))
            stops = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
            long = stops - starts >= MIN_MATCH
            found: dict[int, list] = {}
            for a, b in zip(starts[long].tolist(), stops[long].tolist()):
                for end, length, state in automaton.matches(token[a:b].tolist()):
                    if length >= MIN_MATCH:
                        r = int(words.text_of[a])
                        found.setdefault(r, []).append((a + end - int(words.first[r]), length, automaton.ends[state]))
            scores = some.astype(float)
            spans = [""] * batch.num_rows
            for r, matches in found.items():
                whole, best = _chains(matches, sizes)
                labels[r] |= {notices[i][0] for *_, i in whole}
                scores[r] = max(scores[r], best)
                spans[r] = ",".join(f"{notices[i][0]}:{a}:{b - 1}" for a, b, i in whole)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts), pa.array(n_base), pa.array(first, mask=~some), pa.array(last, mask=~some), pa.array(base), pa.array([",".join(sorted(x)) for x in labels]), pa.array(scores), pa.array(spans)],
                [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"],
            )

    return texts.mapInArrow(
        look,
        f"{key} {texts.schema[0].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans string",
    )
