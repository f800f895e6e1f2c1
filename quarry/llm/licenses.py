"""Find licence notices in texts by fingerprints of templates and a banded alignment.

Templates and texts are fingerprinted by winnowing: of any three consecutive
three-word shingles the one with the smallest hash is kept.  An inverted
index of the templates' fingerprints proposes where a template may start in a
text; aligning the two word by word within a band tells how much of the
template is there, and where.  Notices of different licences often differ in
a single word, so names and versions must be the template's own.  Notices too
short for fingerprints are read by :mod:`quarry.llm.notices`.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.notices import named_licenses
from quarry.llm.texts import map_texts
from quarry.llm.words import Words

SHINGLE = 3
WINDOW = 3
# Words that a text may have more or fewer than the template before a place; half a short template's at most.
BAND = 8

# Notices of common licences by their SPDX names: one-line forms and the start of full notices.
TEMPLATES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD", "Licensed under the BSD License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1"),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0"),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
       ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
for _name, _title, _version in GNU:
    TEMPLATES += [(_name, notice.format(f"GNU {_title} Public License", _version)) for notice in (
        "licensed under the {}, version {}", "licensed under the {} v{}",
        "under the terms of the {} version {} as published by the Free Software Foundation",
        "you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
        "Foundation, either version {} of the License")]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
    for _name, _title in CREATIVE_COMMONS:
        TEMPLATES += [(f"CC-{_name}-{_version}", f"Licensed under CC {_name} {_version}"),
                      (f"CC-{_name}-{_version}",
                       f"licensed under a Creative Commons {_title} {_version} {_scope} License")]

# Words that tell licences apart, besides numbers; different spellings of a condition count as one.
MARKS = {word: word for word in ("mit", "apache", "bsd", "isc", "mozilla", "eclipse", "boost", "gnu", "general", "library",
                                 "lesser", "affero", "cc0", "nc", "nd", "sa")}
MARKS |= {"noncommercial": "nc", "commercial": "nc", "sharealike": "sa", "alike": "sa", "noderivatives": "nd",
          "noderivs": "nd", "derivatives": "nd", "derivs": "nd", "cc": "cc", "creative": "cc"}
NUMBER = re.compile(rb"v?([0-9]+)")


def _marks(words: Words, raw: bytes, bound: int, first: int, last: int) -> list[str]:
    """Names, conditions and versions in a stretch of words; version 2.0 is version 2.

    ``raw`` is the text the words are from, which starts at ``bound`` in the buffer.
    """
    # A version may go on behind the stretch, as 2.1 does behind 2.
    while (last + 1 < len(words.starts) and words.starts[last + 1] == words.ends[last] + 1
           and raw[words.ends[last] - bound:words.starts[last + 1] - bound] == b"."
           and NUMBER.fullmatch(words.buffer[words.starts[last]:words.ends[last]])
           and words.buffer[words.starts[last + 1]:words.ends[last + 1]].isdigit()):
        last += 1
    marks = []
    for i in range(first, last + 1):
        word = words.buffer[words.starts[i]:words.ends[i]]
        number = NUMBER.fullmatch(word)
        mark = number[1].decode() if number else MARKS.get(word.decode("utf-8", "replace"))
        if mark and mark != "0":
            marks.append(mark)
    return marks


def _winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept shingles of all texts."""
    size = min(SHINGLE, max(1, len(words.prints)))
    hashes = words.runs(size)
    places = np.arange(len(hashes))
    places = places[words.within(places, size)]
    hashes = hashes[places]
    if len(hashes) < WINDOW:
        return places, hashes
    groups = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    kept = np.unique(np.arange(len(groups)) + groups.argmin(axis=1))
    # Groups may reach over the end of a text, so its outermost shingles are always kept.
    edge = np.flatnonzero(np.diff(words.owner[places], prepend=-1, append=-1))
    kept = np.unique(np.r_[kept, edge[:-1], edge[1:] - 1])
    return places[kept], hashes[kept]


def align(template: list[int], text: list[int], start: int = 0, band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order in ``text``, and the first and last of their positions.

    The template is expected at position ``start``; each word may stand up to
    ``band`` positions from where that puts it.  Among equal numbers of
    matches the shortest stretch wins.
    """
    # best[j]: (matches, less the length of the stretch, first position) using text before position j.
    best = [(0, 0, 0)] * (len(text) + 1)
    for i, word in enumerate(template):
        low, high = max(0, i + start - band), min(len(text), i + start + band + 1)
        before = best[low] if low < high else None
        for j in range(low, high):
            above = best[j + 1]
            found = above
            if text[j] == word:
                first = before[2] if before[0] else j
                found = max(above, (before[0] + 1, first - j, first))
            before, best[j + 1] = above, max(found, best[j])
        if low < high < len(text):
            best[high + 1] = max(best[high + 1], best[high])
    matches, length, first = max(best)
    return matches, first, first - length


class Templates:
    """An inverted index of the fingerprints of all templates."""

    def __init__(self, templates: list[tuple[str, str]], coverage: float):
        self.names, self.coverage = [name for name, _ in templates], coverage
        words = Words([text for _, text in templates])
        self.words = [words.prints[a:b].tolist() for a, b in zip(words.firsts, words.firsts[1:])]
        self.marks = [_marks(words, text.encode(), bound, a, b - 1) for (_, text), bound, a, b
                      in zip(templates, words.bounds, words.firsts, words.firsts[1:])]
        places, hashes = _winnow(words)
        order = np.argsort(hashes, kind="stable")
        self.hashes, owners = hashes[order], words.owner[places[order]]
        self.owners, self.offsets = owners, places[order] - words.firsts[owners]

    def find(self, texts: list[str]) -> list[list]:
        """Per text the notices found: name, share of the template's words, start and end in code points."""
        words = Words(texts)
        # Licences named in short notices; a template that covers the name tells more of the notice.
        found = [[(a, b, name, 1.0, -1) for a, b, name in names] for names in named_licenses(texts)]
        places, hashes = _winnow(words)
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        tried: dict[tuple[int, int], int] = {}
        for hit in np.flatnonzero(high > low).tolist():
            place = int(places[hit])
            doc = int(words.owner[place])
            for entry in range(low[hit], high[hit]):
                owner = int(self.owners[entry])
                start, band = place - int(self.offsets[entry]), min(BAND, len(self.words[owner]) // 2)
                if (doc, owner) in tried and start - tried[doc, owner] <= band:
                    continue
                tried[doc, owner] = start
                begin = max(int(words.firsts[doc]), start - band)
                end = min(int(words.firsts[doc + 1]), start + len(self.words[owner]) + band)
                matched, first, last = align(self.words[owner], words.prints[begin:end].tolist(), start - begin, band)
                size = len(self.words[owner])
                share = matched / size
                if share >= self.coverage:
                    raw = texts[doc].encode("utf-8", "surrogatepass")
                    marks = self.marks[owner]
                    # Some full notices name no licence; their wording alone tells which it is.
                    if marks and marks != _marks(words, raw, words.bounds[doc], begin + first, begin + last):
                        continue
                    a, b = (int(x - words.bounds[doc]) for x in (words.starts[begin + first], words.ends[begin + last]))
                    at = len(raw[:a].decode("utf-8", "surrogatepass"))
                    found[doc].append((at, at + len(raw[a:b].decode("utf-8", "surrogatepass")), self.names[owner], share,
                                       3 * matched - size - (last - first + 1)))
        return [[[{"license": n, "coverage": c, "start": a, "end": b} for a, b, n, c, _ in _distinct(f)] for f in found]]


def _distinct(found: list[tuple]) -> list[tuple]:
    """Of notices that overlap, the one with most words matched less those missing or added."""
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda f: (f[0], -f[4], f[2])):
        if kept and notice[0] < kept[-1][1]:
            kept[-1] = max(kept[-1], notice, key=lambda f: f[4])
        else:
            kept.append(notice)
    return kept


def find_licenses(docs: DataFrame, keep: list[str], text: str = "text",
                  templates: list[tuple[str, str]] | None = None, coverage: float = 0.8) -> DataFrame:
    """The ``keep`` columns of every row with ``licenses``: name, coverage, start and end of each notice.

    A notice counts if at least ``coverage`` of a template's words stand in
    the text in order, with the same licence names, conditions and versions.
    So does a name that follows the opening of a notice; then start and end
    are the name's.  Null and empty texts have none.  ``templates`` are pairs
    of a name and a text of three words or more.
    """
    index = Templates(templates or TEMPLATES, coverage)
    return map_texts(docs, keep, text,
                     "licenses array<struct<license: string, coverage: double, start: long, end: long>>", index.find)
