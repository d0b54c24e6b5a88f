"""Licence notices in texts, found by patience alignment with known notices.

Where several of a notice's telling words stand in the right places, the text
there is aligned with the notice: words that occur once in both are anchors,
the longest run of anchors in the same order is kept, and the gaps between them
are aligned in the same way. The share of the notice's words that are aligned
is its coverage; from `coverage` on it counts. Related licences differ in a word
or a number only, so those words must all be there, and no other one among them.

`BSD` is a BSD notice whose clauses do not follow or are changed.

Odd input: NULL and empty texts hold no notice. Of notices that overlap the one
with more aligned words stays, then the first by name. Repeated rows are each
reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table

COVERAGE = 0.8
#: Words of at least this length are telling.
TELLING = 3

#: SPDX name and wording of common notices; a name may have several wordings.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("MIT", "The MIT License (MIT)"),
    ("GPL-1.0", "licensed under the GNU General Public License, version 1"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
             "and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
]
#: The GNU licences have the same notices but for name and version.
for _name, _kind, _version in [("GPL-3.0", "", "3"), ("GPL-2.0", "", "2"), ("LGPL-3.0", "Lesser ", "3"),
                               ("LGPL-2.1", "Lesser ", "2.1"), ("AGPL-3.0", "Affero ", "3")]:
    NOTICES += [
        (_name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{_kind}General Public License as published by the Free Software Foundation, either version {_version} "
                "of the License, or (at your option) any later version"),
        (_name, f"under the terms of the GNU {_kind}General Public License version {_version} as published by the Free "
                "Software Foundation")]
    if _kind:
        NOTICES.append((_name, f"licensed under the GNU {_kind}General Public License, version {_version}"))

#: So have the BSD and Creative Commons licences.
_CONDITIONS = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met: Redistributions of source code must retain the above copyright "
               "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
               "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
               "documentation and/or other materials provided with the distribution. ")
_ENDORSEMENT = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                "promote products derived from this software without specific prior written permission. ")
NOTICES += [("BSD-2-Clause", _CONDITIONS), ("BSD-3-Clause", _CONDITIONS + _ENDORSEMENT)]
for _name in ("BSD-2-Clause", "BSD-3-Clause"):
    _title = _name.replace("BSD-", "BSD ")
    NOTICES += [(_name, f"{_verb} under the {_title} License") for _verb in ("Released", "Licensed")]
for _short, _kind in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES += [
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}"),
            (f"CC-{_short}-{_version}", f"licensed under a Creative Commons {_kind} {_version} {_reach} License")]
#: Source files may name their licence in one line.
NOTICES += [(_name, f"SPDX-License-Identifier: {_name}{_end}") for _name in dict.fromkeys(name for name, _ in NOTICES)
            for _end in (("", "-only", "-or-later") if "GPL" in _name else ("",)) if _name != "BSD"]

#: Words that tell related licences apart, beside numbers.
DECIDING = frozenset("affero apache bsd eclipse gnu isc lesser mit mozilla zlib".split())
DECIDING_FORM = re.compile(r"v?\d+(\.\d+)*|\d-clause|by(-\w+)*|attribution(-\w+)*")

WORD = re.compile(r"\w+(?:[.-]\w+)*")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def decides(word: str) -> bool:
    return word in DECIDING or DECIDING_FORM.fullmatch(word) is not None


def same_licence(words: list[str], notice: list[str], pairs: list[tuple[int, int]]) -> bool:
    """Are the deciding words of a notice all aligned, with no other licence's
    name between them? Notices without such words may hold any, as an owner's name."""
    if sum(decides(notice[at]) for _, at in pairs) < sum(map(decides, notice)):
        return False
    aligned = {at for at, _ in pairs}
    return not any(word in DECIDING for at, word in enumerate(words[pairs[0][0]:pairs[-1][0]], pairs[0][0])
                   if at not in aligned) or not any(map(decides, notice))


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, whose second rises."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for at, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        tops[pile:pile + 1] = [value]
        ends[pile:pile + 1] = [at]
        before.append(ends[pile - 1] if pile else -1)
    run, at = [], ends[-1] if ends else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def align(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Positions of aligned words."""
    found, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        counts, others = Counter(left[a:b]), Counter(right[c:d])
        places = {word: at for at, word in enumerate(right[c:d], c)}
        anchors = longest_rising([(at, places[word]) for at, word in enumerate(left[a:b], a)
                                  if counts[word] == others[word] == 1])
        for (p, q), (r, s) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
            if anchors:
                gaps.append((p + 1, r, q + 1, s))
        found += anchors
    return sorted(found)


class NoticeFinder:
    def __init__(self, notices: list[tuple[str, str]] = NOTICES, coverage: float = COVERAGE):
        self.coverage = coverage
        self.notices = [(name, words_of(text)) for name, text in notices]
        self.telling: list[list[tuple[str, int]]] = []
        for _, words in self.notices:
            counts = Counter(words)
            own = [(word, at) for at, word in enumerate(words) if counts[word] == 1 and len(word) >= TELLING]
            self.telling.append(own or list(zip(words, range(len(words)))))
        self.votes = [max(1, len(own) // 3) for own in self.telling]
        self.needed = [frozenset(filter(decides, words)) for _, words in self.notices]
        self.places: dict[tuple[int, ...], dict[str, list[tuple[int, int]]]] = {}

    def _places(self, numbers: tuple[int, ...]) -> dict[str, list[tuple[int, int]]]:
        """Where the telling words of these notices stand in them."""
        if numbers in self.places:
            return self.places[numbers]
        places = defaultdict(list)
        for number in numbers:
            for word, at in self.telling[number]:
                places[word].append((number, at))
        if len(self.places) >= 1000:  # few sets of notices recur; the rest is made again
            self.places.clear()
        self.places[numbers] = dict(places)
        return self.places[numbers]

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(name, coverage, first word, words) of every notice, in order."""
        words = words_of(text)
        present = set(words)
        # A notice counts only with all its deciding words, so look for no other.
        places = self._places(tuple(number for number, needed in enumerate(self.needed) if needed <= present))
        starts: Counter = Counter()
        for place, word in enumerate(words):
            for number, at in places.get(word, ()):
                starts[number, place - at] += 1
        found = []
        for (number, start), votes in starts.items():
            if votes < self.votes[number]:
                continue
            name, notice = self.notices[number]
            slack = len(notice) // 4
            first = max(0, start - slack)
            part = words[first:start + len(notice) + slack]
            pairs = align(part, notice)
            if len(pairs) >= self.coverage * len(notice) and same_licence(part, notice, pairs):
                found.append((-len(pairs), -len(pairs) / len(notice), name, first + pairs[0][0], first + pairs[-1][0] + 1))
        taken: set[int] = set()
        kept = []
        for _, share, name, first, end in sorted(found):
            if taken.isdisjoint(range(first, end)):
                taken.update(range(first, end))
                kept.append((name, -share, first, end - first))
        return sorted(kept, key=lambda notice: notice[2])


def license_notices(text: str | Column = "text", **options) -> Column:
    """An array of (license, coverage, first_word, n_words) for a text column."""
    finder = NoticeFinder(**options)
    names = ("license", "coverage", "first_word", "n_words")

    @F.pandas_udf("array<struct<license: string, coverage: double, first_word: int, n_words: int>>")
    def notices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(names, notice)) for notice in finder.find(text)] for text in texts], dtype=object)

    return notices(F.col(text) if isinstance(text, str) else text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and licence notice in it."""
    return (read_table(spark, folder, "documents").select("doc_id", F.explode(license_notices()).alias("notice"))
            .select("doc_id", "notice.*"))
