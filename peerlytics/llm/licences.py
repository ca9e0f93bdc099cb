"""Licence scans with a generalised suffix automaton over licence texts.

The automaton accepts every run of words that stands in any of the texts. A document is streamed
through it word by word, which gives at each word the longest run ending there that some licence text
contains (matching statistics). Long matches that follow each other in document and licence text are
chained, and a licence is found when its chain covers enough of its text. Where the spans of several texts
overlap, the one with the most covered words counts, so the notice of a licence wins over the similar notice
of another one.

The folder ``licence_texts`` holds whole licences, each named after its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from peerlytics.llm.common import read_table
from peerlytics.llm.words import WordHasher, row_runs

#: Phrases that name a licence wherever their words follow each other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Characteristic passages of common licences and of the notices that refer to them.
PASSAGES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions"""),
    ("mit", "released under the MIT License"),
    ("apache-2", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at"""),
    ("apache-2", "licensed under the Apache License, Version 2.0"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer"""),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at"""),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    ("agpl-3", """if you modify the Program, your modified version must prominently offer all users interacting with it remotely
        through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source
        of your version by providing access to the Corresponding Source from a network server at no charge"""),
]
#: The notice by which files refer to a GNU licence, and the licences, their versions and what they call the work.
NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation"""
NOTICE_END = """, either version {version} of the License, or (at your option) any later version. This {work} is distributed in the
    hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {name} Public License for more details."""
GNU = [("gpl", "General", "program", ["2", "3"]), ("lgpl", "Lesser General", "library", ["2.1", "3"]),
       ("lgpl", "Lesser General", "program", ["2.1", "3"]), ("agpl", "Affero General", "program", ["3"])]
#: Labels whose passage can stand within the text of another licence that is the same but for it.
WITHIN = {"agpl-3": "gpl-3"}
#: Words of the shortest match that is chained, words that may be missing between two matches, and the
#: share of a licence text that a chain must cover. In long texts a tenth of the words may be missing at a time.
SHORTEST, GAP, COVERED = 3, 12, 0.75
#: Words of the match that a chain begins with, in texts of more words than ``LONG``.
LONG, OPENING = 200, 8


def licence_texts() -> list[tuple[str, str]]:
    """Labels and texts: passages, notices and the whole licences."""
    notices = []
    for label, name, work, versions in GNU:
        notices.append((label, NOTICE.format(name=name, work=work)))
        notices += [(f"{label}-{v}", (NOTICE + NOTICE_END).format(name=name, work=work, version=v)) for v in versions]
    whole = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return PASSAGES + notices + [(path.stem, path.read_text(encoding="utf-8")) for path in whole]


class SuffixAutomaton:
    """All runs of words in several texts, each with a place where it ends in one of them."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [()]
        for number, text in enumerate(texts):
            last = 0
            for place, word in enumerate(text):
                last = self._extend(last, word, (number, place))
        # A shorter run stands wherever the longer ones that end in it do. Runs too short to be chained need no places.
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            if self.length[self.link[state]] >= SHORTEST:
                self.ends[self.link[state]] = tuple(dict.fromkeys(self.ends[self.link[state]] + self.ends[state]))

    def _state(self, length: int, follow: dict[int, int], link: int, ends: tuple) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the run ``state`` + ``word`` alone, apart from longer runs that it was merged with."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to], ())
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int, end: tuple[int, int]) -> int:
        if word in self.next[last]:
            state = self._split(last, word)
            self.ends[state] += (end,)
            return state
        new = self._state(self.length[last] + 1, {}, 0, (end,))
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """The matches that can't be made longer: last word, length and state."""
        state, length = 0, 0
        for place, word in enumerate(words):
            if state and word not in self.next[state]:
                yield place - 1, length, state
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if state:
            yield len(words) - 1, length, state


def _words_of(texts: list[str]) -> list[np.ndarray]:
    hasher = WordHasher()
    return [hasher(data, at)[0] for text in texts for _, data, at in row_runs(pa.array([text]))]


class LicenceScanner:
    """Finds phrases and licence texts in runs of word hashes."""

    def __init__(self) -> None:
        self.labels, texts = zip(*licence_texts())
        phrases, texts = _words_of(list(PHRASES)), _words_of(texts)
        self.words = np.unique(np.concatenate(phrases + texts))
        self.phrases = [np.searchsorted(self.words, p) for p in phrases]
        self.sizes = [len(t) for t in texts]
        numbered = [np.searchsorted(self.words, t) for t in texts]
        self.runs = np.unique(np.concatenate([self._runs(t) for t in numbered]))
        self.automaton = SuffixAutomaton([t.tolist() for t in numbered])

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        """The runs of ``SHORTEST`` words as one number each; negative with a word that no licence has."""
        n = max(0, len(ids) - SHORTEST + 1)
        run, known = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(SHORTEST):
            run = run * len(self.words) + ids[i : i + n]
            known &= ids[i : i + n] >= 0
        return np.where(known, run, -1)

    def scan(self, hashes: np.ndarray, first: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], list[tuple[int, int, int, float]]]]:
        """By row: places of phrases as (word, phrase), and spans of licence texts as (first word,
        last word, text, share covered). ``first`` has the number of words before each row."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        ids = np.where(self.words[at] == hashes, at, -1)
        found: dict[int, tuple[list, list]] = {}
        row_of = lambda word: int(np.searchsorted(first, word, side="right")) - 1
        for number, phrase in enumerate(self.phrases):
            if len(ids) >= len(phrase):
                starts = np.flatnonzero(np.logical_and.reduce([ids[i : len(ids) - len(phrase) + 1 + i] == w for i, w in enumerate(phrase)]))
                for word in starts.tolist():
                    if (row := row_of(word)) == row_of(word + len(phrase) - 1):
                        found.setdefault(row, ([], []))[0].append((word - int(first[row]), number))
        # A match that is long enough consists of the licences' shortest runs; all other words are passed over.
        runs = self._runs(ids)
        at = np.searchsorted(self.runs, runs)
        at[at == len(self.runs)] = 0
        begins = np.flatnonzero(self.runs[at] == runs)
        known = np.zeros(len(ids) + 2, bool)
        for i in range(SHORTEST):
            known[begins + i + 1] = True
        starts, stops = np.flatnonzero(~known[:-1] & known[1:]), np.flatnonzero(known[:-1] & ~known[1:])
        matches: dict[int, list[tuple[int, int, int]]] = {}
        for start, stop in zip(starts.tolist(), stops.tolist()):
            while start < stop:
                row = row_of(start)
                end = min(stop, int(first[row + 1]))
                matches.setdefault(row, []).extend(
                    (start - int(first[row]) + last, length, state)
                    for last, length, state in self.automaton.matches(ids[start:end].tolist()) if length >= SHORTEST)
                start = end
        for row, some in matches.items():
            if spans := self._most_covered(self._chained(some)):
                found.setdefault(row, ([], []))[1].extend(spans)
        return found

    def _chained(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Joins matches of one licence text that follow each other in both texts."""
        spans: list[tuple[int, int, int, float]] = []
        open_: dict[int, list[int]] = {}

        def close(text: int) -> None:
            start, last, _, covered = open_.pop(text)
            if covered >= COVERED * self.sizes[text]:
                spans.append((start, last, text, covered / self.sizes[text]))
        for last, length, state in sorted(matches):
            for text, place in self.automaton.ends[state]:
                if text in open_:
                    _, before, reached, _ = open_[text]
                    gap = max(GAP, self.sizes[text] // 10)
                    if last - before <= gap + length and reached < place <= reached + gap + length:
                        open_[text][1:] = last, place, open_[text][3] + min(length, last - before, place - reached)
                        continue
                    if length <= open_[text][3] and last - before <= gap:
                        continue
                    close(text)
                if length < OPENING and self.sizes[text] > LONG:
                    continue
                open_[text] = [last - length + 1, last, place, length]
        for text in list(open_):
            close(text)
        return spans

    def _most_covered(self, spans: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
        """``spans`` without those that lie half or more in a span with more covered words."""
        kept: list[tuple[int, int, int, float]] = []
        for span in sorted(spans, key=lambda s: (-s[3] * self.sizes[s[2]], s)):
            start, last, text, _ = span
            over = [k for k in kept if 2 * (min(last, k[1]) - max(start, k[0]) + 1) >= min(last - start, k[1] - k[0]) + 1]
            if over and all(WITHIN.get(self.labels[text]) == self.labels[k[2]] for k in over):
                kept = [k for k in kept if k not in over]
                over = []
            if not over:
                kept.append(span)
        return kept


_RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label: string, first: long, last: long, covered: double>>"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every whole text.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (where the first and the last of them begin, from 0; null without
    any), ``base_labels`` (of the phrases), ``labels`` (also of the licence texts found; both distinct,
    sorted and joined by commas), ``score`` (1 with a phrase, else the largest share of a licence text
    that is covered) and ``spans`` (the licence texts found, by first and last word). Null texts have no
    words.
    """
    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_RESULT}"

    scanner = LicenceScanner()  # built once; every task gets a copy

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, labels = WordHasher(), list(PHRASES.values())
        nothing = {"n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0, "spans": []}
        span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("covered", pa.float64())]))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), span]
        for batch in batches:
            for row, data, at in row_runs(batch.column("text")):
                hashes, first = hasher(data, at)
                results = [nothing] * (len(at) - 1)
                for i, (places, spans) in scanner.scan(hashes, first).items():
                    named = {labels[p] for _, p in places}
                    results[i] = {
                        "n_base": len(places), "first_word": min((w for w, _ in places), default=None),
                        "last_word": max((w for w, _ in places), default=None), "base_labels": ",".join(sorted(named)),
                        "labels": ",".join(sorted(named | {scanner.labels[t] for _, _, t, _ in spans})),
                        "score": 1.0 if places else max(min(1.0, c) for *_, c in spans),
                        "spans": [{"label": scanner.labels[t], "first": a, "last": b, "covered": min(1.0, c)} for a, b, t, c in sorted(spans)]}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(results)), pa.array(np.diff(first), pa.int64())]
                    + [pa.array([r[k] for r in results], t) for k, t in zip(nothing, types)], names=["doc_id", "n_words", *nothing])

    return docs.select("doc_id", "text").mapInArrow(scan, kind)


def run_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the table ``documents``."""
    return scan_licences(read_table(spark, folder, "documents"))
