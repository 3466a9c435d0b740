"""Licences that texts carry, found by matching templates word for word.

A template holds a licence's mandatory wording, optional regions in square brackets, and replaceable regions such as
``<12>``, which stand for up to so many words of any kind. All templates are compiled into one automaton over words. It
starts at every word of a text that can begin a template, and accepts a place if all mandatory words are there in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import text_slices
from larder.sources.files import read_table

#: Phrases that name a licence by themselves.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_GNU = "[as published by the free software foundation] [either] [v] [version]"
_BSD = """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
    conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice
    this list of conditions and the following disclaimer in the documentation and or other materials provided with the
    distribution"""

#: Wording of licence texts and notices.
TEMPLATES = [
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files [the software] to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
        and this permission notice [including the next paragraph] shall be included in all copies or substantial portions
        of the software"""),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd-2", _BSD),
    ("bsd-3", _BSD + """ [3] neither the name of <12> nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission"""),
    ("zlib", """this software is provided as is without any express or implied warranty in no event will the authors be held
        liable for any damages arising from the use of this software"""),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("apache-2", "apache license [v] 2 0"),
    ("mpl-2", "mozilla public license [v] [version] 2 0"),
    ("bsl-1", "boost software license version 1 0"),
    ("gpl-2", f"gnu general public license {_GNU} 2"),
    ("gpl-3", f"gnu general public license {_GNU} 3"),
    ("lgpl-2.1", f"gnu lesser general public license {_GNU} 2 1"),
    ("lgpl-3", f"gnu lesser general public license {_GNU} 3"),
    ("agpl-3", f"gnu affero general public license {_GNU} 3"),
    ("cc0", "cc0 1 0 universal"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike"),
]

PLACES = "array<struct<label: string, phrase: boolean, start: bigint, stop: bigint, share: double>>"

# Letters and digits of ASCII, in lower case, and all other characters make up words; the rest separates them.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def licence_words(text: str) -> list[bytes]:
    """The words of a text in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


class Template(NamedTuple):
    label: str
    phrase: bool
    size: int


class Automaton:
    """All templates as one automaton over words; its combined states are made when a text first needs them."""

    def __init__(self, phrases: Iterable[tuple[str, str]], templates: Iterable[tuple[str, str]]):
        self.templates: list[Template] = []
        self._next: list[dict[bytes, int]] = []  # state and word: the state behind that word
        self._any: list[int | None] = []  # the state behind any word
        self._skip: list[list[int]] = []  # states reached without a word
        self._accepts: dict[int, int] = {}  # final state: its template
        starts = [self._compile(label, text, True) for label, text in phrases]
        starts += [self._compile(label, text, False) for label, text in templates]
        self._sets: dict[frozenset[int], int] = {}
        self._members: list[frozenset[int]] = []
        self._moves: list[dict[bytes, int]] = []
        self._found: list[list[int]] = []
        self.start = self._combined(starts)
        self.first = {word for state in self._members[self.start] for word in self._next[state]}

    def _state(self) -> int:
        self._next.append({})
        self._any.append(None)
        self._skip.append([])
        return len(self._next) - 1

    def _compile(self, label: str, text: str, phrase: bool) -> int:
        """Add one template and return its first state."""
        first = at = self._state()
        opened, size = [], 0
        for mark in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", text):
            if mark == "[":
                opened.append(at)
            elif mark == "]":
                self._skip[opened.pop()].append(at)
            elif mark[0] == "<":
                before = [at]
                for _ in range(int(mark[1:-1])):
                    self._any[at] = at = self._state()
                    before.append(at)
                for state in before[:-1]:
                    self._skip[state].append(at)
            else:
                self._next[at][mark.encode()] = at = self._state()
                size += 1
        self._accepts[at] = len(self.templates)
        self.templates.append(Template(label, phrase, size))
        return first

    def _combined(self, states: Iterable[int]) -> int:
        """The combined state for being in several states at once."""
        reached, todo = set(), list(states)
        while todo:
            state = todo.pop()
            if state not in reached:
                reached.add(state)
                todo += self._skip[state]
        members = frozenset(reached)
        if members not in self._sets:
            self._sets[members] = len(self._members)
            self._members.append(members)
            self._moves.append({})
            self._found.append([self._accepts[state] for state in members if state in self._accepts])
        return self._sets[members]

    def _move(self, state: int, word: bytes) -> int:
        members = self._members[state]
        nexts = [self._next[s][word] for s in members if word in self._next[s]]
        nexts += [self._any[s] for s in members if self._any[s] is not None]
        target = self._combined(nexts)
        if any(word in self._next[s] for s in members):  # other words are too many to remember
            self._moves[state][word] = target
        return target

    def places(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Accepted places: label, whether a phrase, first word, word after the last, and share of the template's words.

        All phrases that begin at a word count. Of the templates that begin there, the longest match stands.
        """
        places = []
        for start in [i for i, word in enumerate(words) if word in self.first]:
            state, at, ends = self.start, start, {}
            while self._members[state] and at < len(words):
                target = self._moves[state].get(words[at])
                state = self._move(state, words[at]) if target is None else target
                at += 1
                ends.update(dict.fromkeys(self._found[state], at))
            matches = [(*self.templates[t][:2], start, end, min(1.0, (end - start) / self.templates[t].size)) for t, end in ends.items()]
            places += sorted(m for m in matches if m[1])
            places += sorted((m for m in matches if not m[1]), key=lambda m: (-m[3], m[0]))[:1]
        return places


def find_licences(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """For each row its doc_id, number of words ``n_words``, and ``places`` where a phrase or template matches.

    Places are in text order and count words from 0; they may overlap. A null text is an empty one. Repeated rows and rows
    without a doc_id each give a row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    def scan(batches):
        automaton = Automaton(phrases, templates)
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("stop", pa.int64()),
                                   ("share", pa.float64())]))
        names = [field.name for field in kind.value_type]
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                counts, places = [], []
                for text in texts:
                    words = licence_words(text.as_py())
                    counts.append(len(words))
                    places.append([dict(zip(names, place)) for place in automaton.places(words)])
                ids = batch.column(0)[at : at + len(texts)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), pa.array(places, kind)], ["doc_id", "n_words", "places"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(scan, f"doc_id bigint, n_words bigint, places {PLACES}")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents: where their phrases stand, and labels from phrases and from all templates.

    ``score`` says how much of the best match's template is there, without optional regions left out; 0 without a match.
    """
    found = find_licences(read_table(spark, folder, "documents"))
    phrases = F.filter("places", lambda place: place["phrase"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    starts = F.transform("phrases", lambda place: place["start"])
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(F.col("phrases")).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda place: place["share"])), F.lit(0.0)).alias("score"), "places")
