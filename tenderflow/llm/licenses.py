"""License scan: find license wording in texts by matching template markup.

A template is wording with marked regions.  ``<<beginOptional>> ... <<endOptional>>`` may be
missing, ``<<var;name="...";words="a-b">>`` stands for any a to b words, and everything else
is mandatory.  Only words count: case, punctuation and line breaks don't.  Templates are
compiled together into one automaton over words, which accepts a stretch of text exactly
when its mandatory wording is all there, in order and with nothing in between.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.common import row_of

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r"<<(.*?)>>", re.S)
RANGE = re.compile(r'words="(\d+)-(\d+)"')


@dataclass(frozen=True)
class Template:
    name: str
    label: str
    markup: str


# Names of licenses as running text has them.
PHRASES = [
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
]

# Whole licenses and notices, with the regions that differ between copies marked.  Wording that
# tells a license from its relatives is mandatory.
NOTICES = [
    Template("mit", "mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
        above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the Software. <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<var;name="holder";words="1-12">> BE LIABLE
        FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
        IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.<<endOptional>>"""),
    Template("isc", "isc", """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. <<beginOptional>>THE SOFTWARE IS PROVIDED "AS IS" AND
        <<var;name="holder";words="1-12">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS.<<endOptional>>"""),
    # Other licenses begin with the same two conditions; what follows them tells this one.
    Template("bsd", "bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
        of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
        <<beginOptional>><<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder";words="1-12">> nor the names
        of <<var;name="whose";words="1-3">> may be used to endorse or promote products derived from this software without
        specific prior written permission.<<endOptional>> THIS SOFTWARE IS PROVIDED BY <<var;name="by";words="1-12">> "AS IS"
        AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""),
    Template("apache-notice", "apache", """Licensed under the Apache License, Version 2.0
        <<beginOptional>>(the "License"); you may not use this file except in compliance with the License.<<endOptional>>"""),
    Template("gpl-notice", "gpl", """This <<var;name="work";words="1-4">> is free software: you can redistribute it and/or
        modify it under the terms of the GNU <<beginOptional>>Lesser<<endOptional>><<beginOptional>>Library<<endOptional>>
        <<beginOptional>>Affero<<endOptional>> General Public License <<beginOptional>>version
        <<var;name="number";words="1-2">><<endOptional>> as published by the Free Software Foundation
        <<beginOptional>>; either version <<var;name="version";words="1-2">> of the License, or (at your option) any later
        version<<endOptional>>"""),
    Template("gpl-version", "gpl", """licensed under the GNU <<beginOptional>>Lesser<<endOptional>><<beginOptional>>Affero<<endOptional>>
        General Public License <<beginOptional>>, version <<var;name="version";words="1-2">><<endOptional>>"""),
    Template("cc-notice", "cc-by", """Licensed under <<beginOptional>>a<<endOptional>><<beginOptional>>the<<endOptional>> CC BY
        <<beginOptional>>-NC<<endOptional>><<beginOptional>>-SA<<endOptional>><<beginOptional>>-ND<<endOptional>>
        <<var;name="version";words="2-2">>"""),
    Template("cc-name", "cc-by", "Creative Commons Attribution"),
]


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and any other characters outside ASCII, with A-Z lowered."""
    return WORDS.findall(text.encode(errors="replace").lower())


class Automaton:
    """All templates as one nondeterministic automaton; state 0 begins every template."""

    def __init__(self, templates: list[Template]):
        self.steps: list[dict[bytes, set[int]]] = [defaultdict(set)]
        self.any: list[set[int]] = [set()]
        self.free: list[set[int]] = [set()]
        self.accepts: dict[int, int] = {}
        for i, t in enumerate(templates):
            start = self._state()
            self.free[0].add(start)
            self.accepts[self._compile(t, start)] = i
        self.closed = [self._closure(s) for s in range(len(self.steps))]
        self.begins = frozenset(w for s in self.closed[0] for w in self.steps[s])
        self.begins_with_any = any(self.any[s] for s in self.closed[0])

    def _state(self) -> int:
        self.steps.append(defaultdict(set))
        self.any.append(set())
        self.free.append(set())
        return len(self.steps) - 1

    def _compile(self, template: Template, at: int) -> int:
        """Add the states of a template from ``at`` on; returns the last."""
        opened = []
        for i, part in enumerate(MARKUP.split(template.markup)):
            if i % 2 == 0:
                for word in words_of(part):
                    self.steps[at][word].add(after := self._state())
                    at = after
            elif part == "beginOptional":
                opened.append(at)
            elif part == "endOptional":
                self.free[opened.pop()].add(after := self._state())
                self.free[at].add(after)
                at = after
            elif part.startswith("var;") and (span := RANGE.search(part)):
                least, most = map(int, span.groups())
                end = self._state()
                for n in range(most):
                    if n >= least:
                        self.free[at].add(end)
                    self.any[at].add(after := self._state())
                    at = after
                self.free[at].add(end)
                at = end
            else:
                raise ValueError(f"unknown markup <<{part}>> in template {template.name}")
        if opened:
            raise ValueError(f"an optional region is not closed in template {template.name}")
        return at

    def _closure(self, state: int) -> frozenset[int]:
        reached, waiting = {state}, [state]
        while waiting:
            for s in self.free[waiting.pop()] - reached:
                reached.add(s)
                waiting.append(s)
        return frozenset(reached)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(template, first word, end) of every place where a template begins and is accepted, the longest way."""
        starts = range(len(words)) if self.begins_with_any else [i for i, w in enumerate(words) if w in self.begins]
        for start in starts:
            states, at, found = self.closed[0], start, {}
            while states and at < len(words):
                word = words[at]
                after = {t for s in states for t in (*self.steps[s].get(word, ()), *self.any[s])}
                states = frozenset().union(*[self.closed[s] for s in after])
                at += 1
                found.update((self.accepts[s], at) for s in states if s in self.accepts)
            for template, end in found.items():
                yield template, start, end


SCANNED = "n_words long, places array<struct<template:string,label:string,start:long,words:long>>, score double"


def licenses(text: Column, templates: list[Template]) -> Column:
    """Struct of the text's word count, the places of license wording, and the share of words in them."""
    @F.arrow_udf(SCANNED)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(templates)
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(
            [("template", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))), ("score", pa.float64())])

        def scan(text: str | None) -> dict:
            words = words_of(text or "")
            places, covered, reach = [], 0, 0
            for i, start, end in automaton.matches(words):
                places.append({"template": templates[i].name, "label": templates[i].label, "start": start, "words": end - start})
            for place in sorted(places, key=lambda p: p["start"]):
                end = place["start"] + place["words"]
                covered += max(0, end - max(reach, place["start"]))
                reach = max(reach, end)
            return {"n_words": len(words), "places": places, "score": covered / len(words) if words else 0.0}

        for texts in batches:
            yield pa.array([scan(t.as_py()) for t in texts], type=kind)

    return compute(text)


def scan(docs: DataFrame, templates: list[Template] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` in ``doc`` with ``n_words``, the ``places`` of license wording and a ``score``.

    A place has its template and label, its first word counted from 0 and its length in
    words.  ``score`` is the share of the text's words that lie in any place.  NULL and
    empty texts have no words and no places.
    """
    found = licenses(F.col(f"`{text}`"), PHRASES + NOTICES if templates is None else templates)
    return docs.select(row_of(docs), found.alias("found")).select("doc", "found.*")
