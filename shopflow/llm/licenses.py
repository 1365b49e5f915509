"""License notices in texts, by patience alignment with templates.

A text and a template are anchored on the words that occur once in both. The
longest run of anchors in the same order in both is kept, and the stretches between
anchors are aligned the same way. The share of the template's words that find
their place is its coverage.

A stretch that covers a template shares enough words with it in any order, so only
stretches that do are aligned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.common import keeps_other_columns, read

WORD = re.compile(r"\w+")
LEAST_COVERAGE = 0.8

KEY = re.compile(r"\{\{(.*?)\}\}", re.DOTALL)


def _templates() -> dict[str, list[str]]:
    """Texts by license: usual sentences, standard file headers and the whole
    licenses. What tells a license from its relatives stands in double braces."""
    texts = {
        "MIT": [
            "Released under the {{MIT}} License.",
            "Licensed under the {{MIT}} license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ],
        "Apache-2.0": [
            "Licensed under the {{Apache}} License, {{Version 2.0}}.",
            "Licensed under the {{Apache}} License, {{Version 2.0}} (the License); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ],
        "MPL-2.0": [
            "subject to the terms of the {{Mozilla Public}} License, {{v. 2.0}}.",
            "Licensed under the {{Mozilla Public}} License, {{version 2.0}}.",
        ],
        "EPL-2.0": ["made available under the terms of the {{Eclipse Public}} License {{2.0}}"],
        "EPL-1.0": ["made available under the terms of the {{Eclipse Public}} License {{v1.0}}"],
        "BSL-1.0": ["Distributed under the {{Boost Software}} License, {{Version 1.0}}."],
        "ISC": ["Licensed under the {{ISC}} license."],
        "Unlicense": ["This is free and {{unencumbered}} software released into the public domain."],
        "BSD": [
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a {{BSD}} style license",
        ],
    }
    for short, family, version in [
        ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3"),
    ]:
        title, number = f"{{{{GNU {family}General Public}}}} License", f"{{{{version {version}}}}}"
        texts[f"{short}-{version if '.' in version else version + '.0'}"] = [
            f"This work is licensed under the {title}, {number}.",
            f"Licensed under the {title}, {number}.",
            f"under the terms of the {title} {number} as published by the Free Software Foundation",
            f"under the terms of the {title} as published by the Free Software Foundation, either {number} of the License, "
            "or (at your option) any later version",
            f"{{{{GNU {family}General Public License version {version}}}}}",
        ]
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            texts[f"CC-{terms}-{version}"] = [
                f"Licensed under {{{{CC {terms} {version}}}}}.",
                f"under a Creative Commons {{{{{'-'.join(words[t] for t in terms.split('-'))} {version}}}}}",
            ]
    for file in files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            texts.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return {name: [*known, f"{{{{SPDX-License-Identifier: {name}}}}}"] for name, known in texts.items()}


TEMPLATES = _templates()


def _rising(places: list[int]) -> list[int]:
    """Indices of a longest increasing subsequence, dealt into piles."""
    tops: list[int] = []
    piles: list[int] = []
    below: list[int] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [i]
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(i)
        i = below[i]
    return run[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in ``a`` and ``b``, rising in both."""
    pairs: list[tuple[int, int]] = []
    open_ = [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        ours, theirs = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if theirs[b[j]] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if ours[a[i]] == 1 and a[i] in place]
        anchors = [anchors[k] for k in _rising([j for _, j in anchors])]
        pairs += anchors
        ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
        if anchors:
            open_ += [(i + 1, k, j + 1, n) for (i, j), (k, n) in zip(ends, ends[1:], strict=False) if i + 1 < k and j + 1 < n]
    return sorted(pairs)


class Template:
    """A text to look for. Phrases in double braces must occur word for word."""

    def __init__(self, name: str, text: str, least_coverage: float = LEAST_COVERAGE):
        self.name, self.words, self.keys = name, [], []
        for k, part in enumerate(KEY.split(text.lower())):
            start = len(self.words)
            self.words += WORD.findall(part)
            if k % 2:
                self.keys.append((start, len(self.words)))
        if not self.words:
            raise ValueError(f"the template for {name} has no words")
        self.counts = Counter(self.words)
        self.needed = math.ceil(len(self.words) * least_coverage - 1e-9)
        self.slack = math.ceil(len(self.words) * (1 - least_coverage))
        self.key_words = {w for i, j in self.keys for w in self.words[i:j]}
        # So many words can't all be missing. Longer ones are rarer in other texts.
        self.signs = set(sorted(self.words, key=lambda w: (-len(w), w))[: len(self.words) - self.needed + 1])

    def possible(self, vocabulary: set[str]) -> bool:
        """Whether a text of these words can cover the template."""
        if not self.key_words <= vocabulary or self.signs.isdisjoint(vocabulary):
            return False
        return sum(n for w, n in self.counts.items() if w in vocabulary) >= self.needed

    def _shared(self, words: list[str], width: int) -> np.ndarray:
        """How many words the template shares, in any order, with the ``width``
        words from each place on."""
        change = np.zeros(len(words) + 1, int)
        seen: dict[str, list[int]] = {}
        for i, w in enumerate(words):
            if n := self.counts.get(w):
                before = seen.setdefault(w, [])
                change[max(before[-n] + 1 if len(before) >= n else 0, i - width + 1)] += 1
                change[i + 1] -= 1
                before.append(i)
        return change[:-1].cumsum()

    def _covered(self, words: list[str], start: int, end: int) -> list[tuple[int, int]]:
        """The aligned places, if they suffice and hold all key phrases."""
        start = max(0, start)
        pairs = [(i, start + j) for i, j in align(self.words, words[start:end])]
        place = dict(pairs)
        whole = all(i in place and all(place.get(k) == place[i] + k - i for k in range(i, j)) for i, j in self.keys)
        return pairs if whole and len(pairs) >= self.needed else []

    def find(self, words: list[str]) -> list[tuple[float, int, int, int, str]]:
        """(coverage, words matched, first word, end word, name) of each covered
        stretch."""
        n, found, at = len(self.words), {}, 0
        width, step = n + 2 * self.slack, self.slack // 2 + 1
        shared = self._shared(words, width)
        starts = np.flatnonzero(shared >= self.needed)
        while (k := int(np.searchsorted(starts, at))) < len(starts):
            at = int(starts[k])
            best = at + int(shared[at : at + step].argmax())
            at += step
            if pairs := self._covered(words, best, best + width):
                first = pairs[0][1] - pairs[0][0]
                pairs = max(pairs, self._covered(words, first - self.slack, first + n + self.slack), key=len)
                found[(pairs[0][1], pairs[-1][1] + 1)] = len(pairs)
                at = max(at, pairs[-1][1] + 1 - 2 * self.slack)
        return [(matched / n, matched, *span, self.name) for span, matched in found.items()]


def find_licenses(text: str | None, templates: list[Template]) -> list[dict]:
    """Licenses whose templates a text covers, in order. Of overlapping finds
    the one with more words matched stays, then the better covered."""
    vocabulary = set(WORD.findall((text or "").lower()))
    templates = [t for t in templates if t.possible(vocabulary)]
    if not templates:
        return []
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[i:j].lower() for i, j in spans]
    found: list[tuple[int, int, str, float]] = []
    all_found = (f for t in templates for f in t.find(words))
    for coverage, _, i, j, name in sorted(all_found, key=lambda f: (-f[1], -f[0], f[2:])):
        at = bisect_left(found, (i,))
        if (at == 0 or found[at - 1][1] <= i) and (at == len(found) or found[at][0] >= j):
            found.insert(at, (i, j, name, coverage))
    return [
        {"license": name, "coverage": coverage, "start": spans[i][0], "end": spans[j - 1][1]}
        for i, j, name, coverage in found
    ]


@keeps_other_columns("text", adds="licenses")
def with_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``docs`` with ``licenses``, an array of (license, coverage, start, end) in
    code points, in place of text. Null and empty texts have none; rows stay."""
    known = [Template(name, text, least_coverage) for name, texts in (templates or TEMPLATES).items() for text in texts]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find_licenses(text, known) for text in texts], dtype=object)

    schema = "array<struct<license:string,coverage:double,start:int,end:int>>"
    return docs.withColumn("licenses", F.pandas_udf(run, schema)("text")).drop("text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document."""
    return with_licenses(read(spark, folder, "documents", "doc_id", "text"))
