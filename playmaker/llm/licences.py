"""Licence notices in texts, by matching statistics against a generalised suffix automaton.

The automaton holds every run of words of all notices and of whole licence texts. Reading a text word by word, it tells at each
place how long a run ending there occurs in some notice. Long runs of the same notice, in order and
close together, are chained into the part of the notice that the text covers, so that notices with
changed or missing words are found too. A long part is enough, however little of the licence it is. Where
notices of several licences match the same words, the one that covers most of them counts. Whole phrases are found by the same reading.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from playmaker.llm.batches import text_function
from playmaker.llm.decontamination import folded

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of public licence notices, and short statements in common use.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                 "in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("agpl", "Notwithstanding any other provision of this License, if you modify the Program, your modified version "
             "must prominently offer all users interacting with it remotely through a computer network"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
RESULT = StructType([
    StructField("n_words", LongType()), StructField("phrase_starts", ArrayType(LongType())),
    StructField("phrase_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
    StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([
        StructField("label", StringType()), StructField("first_word", IntegerType()),
        StructField("last_word", IntegerType()), StructField("coverage", DoubleType())])))])


def whole_texts() -> list[tuple[str, str]]:
    """Licence texts with their labels; what follows an underscore in a file's name is the version."""
    found = sorted((file.name, file) for file in files("playmaker.llm").joinpath("licence_texts").iterdir())
    return [(name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")) for name, file in found]


class SuffixAutomaton:
    """All runs of words of several sequences. ``ends`` has a place of each state: sequence, last word."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(sequences):
            last = 0
            for at, word in enumerate(words):
                last = self.extend(last, word)
                self.ends[last].append((number, at))
        # What ends at a state also ends at the states of its shorter suffixes.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] = list({*self.ends[self.link[state]], *self.ends[state]})

    def state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def split(self, source: int, word: bytes) -> int:
        """The state reached over ``word`` that holds just the runs one word longer than ``source``."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self.state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = clone
            source = self.link[source]
        return clone

    def extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self.split(last, word)
        new, source = self.state(self.length[last] + 1, {}, 0), last
        while source >= 0 and word not in self.next[source]:
            self.next[source][word] = new
            source = self.link[source]
        if source >= 0:
            self.link[new] = self.split(source, word)
        return new

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """The longest run that ends with ``word``, after one of ``length`` words at ``state``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], length + 1
        return 0, 0


@dataclass
class Match:
    """A run of document words, and its place in a notice."""

    first: int
    last: int
    notice: int
    at: int


class LicenceScanner:
    """min_run: words of the shortest run that counts. max_gap: words that may lie between two runs.
    min_coverage: the share of a notice's words that must be found. long_part: so many words are enough
    whatever their share. notices: by default ``NOTICES`` and whole licence texts."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] | None = None,
                 min_run: int = 4, max_gap: int = 8, min_coverage: float = 0.6, long_part: int = 30):
        notices = NOTICES + whole_texts() if notices is None else notices
        self.long_part = long_part
        self.min_run, self.max_gap, self.min_coverage = min_run, max_gap, min_coverage
        texts = [(label, phrase, True) for phrase, label in phrases.items()]
        texts += [(label, notice, False) for label, notice in notices]
        self.labels = [label for label, _, _ in texts]
        self.words = [folded(text).split() for _, text, _ in texts]
        self.phrase = [is_phrase for _, _, is_phrase in texts]
        self.automaton = SuffixAutomaton(self.words)
        # The phrases that end wherever a state is reached: those of its shorter suffixes, and its own.
        self.closing: list[list[int]] = [[] for _ in self.automaton.link]
        for number in filter(self.phrase.__getitem__, range(len(self.words))):
            state = 0
            for word in self.words[number]:
                state = self.automaton.next[state][word]
            self.closing[state].append(number)
        for state in sorted(range(1, len(self.closing)), key=self.automaton.length.__getitem__):
            self.closing[state] = self.closing[state] + self.closing[self.automaton.link[state]]
        self.known = frozenset(word for words in self.words for word in words)
        self.shortest = min([min_run, *(len(w) for w, p in zip(self.words, self.phrase) if p)])

    def read(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[Match]]:
        """Places of whole phrases (first word, notice), and the runs that can't be made longer."""
        phrases, matches = [], []
        inside = list(map(self.known.__contains__, words)) + [False]
        end = -1
        while True:
            try:
                start = inside.index(True, end + 1)
            except ValueError:
                return phrases, matches
            end = inside.index(False, start)
            if end - start >= self.shortest:
                self.read_run(words, start, end, phrases, matches)

    def read_run(self, words: list[bytes], start: int, end: int, phrases: list, matches: list[Match]) -> None:
        state = length = 0
        for i in range(start, end):
            before, held = state, length
            state, length = self.automaton.step(state, length, words[i])
            if held >= self.min_run and length <= held:
                matches += self.places(before, held, i - 1)
            for number in self.closing[state]:
                if length >= len(self.words[number]):
                    phrases.append((i - len(self.words[number]) + 1, number))
        if length >= self.min_run:
            matches += self.places(state, length, end - 1)

    def places(self, state: int, length: int, last: int) -> list[Match]:
        return [Match(last - length + 1, last, number, at - length + 1)
                for number, at in self.automaton.ends[state] if not self.phrase[number]]

    def chains(self, matches: list[Match]) -> list[tuple[str, int, int, float]]:
        """Covered parts of notices: label, first and last word in the document, share covered."""
        by_notice: dict[int, list[Match]] = defaultdict(list)
        for match in matches:
            by_notice[match.notice].append(match)
        found = []
        for notice, own in by_notice.items():
            done, live = [], []
            for match in sorted(own, key=lambda m: (m.first, m.at)):
                done += [c for c in live if match.first - c[-1].last > self.max_gap + 1]
                live = [c for c in live if match.first - c[-1].last <= self.max_gap + 1]
                # A run can stand at several places of a notice; it belongs to the longest part it continues.
                fits = [c for c in live if match.first > c[-1].first and match.at > c[-1].at]
                if fits:
                    max(fits, key=lambda c: c[-1].last - c[0].first).append(match)
                else:
                    live.append([match])
            for chain in done + live:
                covered = len({m.at + i for m in chain for i in range(m.last - m.first + 1)})
                share = covered / len(self.words[notice])
                if share >= self.min_coverage or covered >= self.long_part:
                    found.append((covered, (self.labels[notice], chain[0].first, chain[-1].last, share)))
        return sorted(self.best(found), key=lambda x: x[1:3])

    def best(self, found: list[tuple[int, tuple[str, int, int, float]]]) -> list[tuple[str, int, int, float]]:
        """Without the parts that lie within one of another licence that covers more words."""
        kept: list[tuple[int, tuple[str, int, int, float]]] = []
        for covered, part in sorted(found, key=lambda x: -x[0]):
            if not any(more > covered and other[0] != part[0] and other[1] <= part[1] and part[2] <= other[2]
                       for more, other in kept):
                kept.append((covered, part))
        return [part for _, part in kept]

    def scan(self, text: str | None) -> tuple:
        words = folded(text).split()
        phrases, matches = self.read(words)
        spans = self.chains(matches)
        named = sorted({self.labels[number] for _, number in phrases})
        score = max([float(bool(phrases)), *(share for *_, share in spans)])
        return (len(words), sorted(first for first, _ in phrases), named,
                sorted({*named, *(label for label, *_ in spans)}), score, spans)


def licences(text: Column | str, scanner: LicenceScanner) -> Column:
    """Scan a text column: n_words, where phrases start and their labels, all labels, score and spans.

    Words count from 0; score is the largest share of a notice that is covered, 1 with a whole
    phrase. A null or empty text has no words and no labels.
    """
    return text_function(lambda texts: [scanner.scan(t) for t in texts], RESULT)(text)
