"""Licences that short notices name, such as "released under the MIT License" or an SPDX identifier line.

Such notices are too short for winnowed fingerprints.  Instead every pair of
neighbouring words is looked up among the openings of notices, and names are
read from there on, in any of their usual spellings.  Several names may
follow one opening.  Line breaks and comment marks may stand between words.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from quarry.llm.texts import map_texts
from quarry.llm.words import Words

# Word pairs that a name may follow; "under" may have "the terms of the" behind it.
OPENINGS = ["license identifier"] + [f"{word} under" for word in (
    "licensed", "licenced", "released", "distributed", "redistributed", "available", "published", "provided", "offered",
    "covered", "shared", "issued", "made", "is", "are", "it", "file", "code", "software", "program", "library", "work",
    "modify", "redistribute", "used")]

GAP = r"[\s*#/;,.:()\"'!<>-]+"
VERSION = rf"(?:,?{GAP}(?:version|v\.?))?(?:{GAP})?v?(?P<{{0}}>[0-9](?:\.[0-9]+)?)"
LATER = rf"(?:{GAP}only\b|\+|,?{GAP}or{GAP}(?:\(?at{GAP}your{GAP}option\)?{GAP})?(?:any{GAP})?later\b(?:{GAP}version\b)?)?"
LICENSE = rf"(?:{GAP}licen[sc]e\b)?"
CONDITIONS = {"NC": r"non-?commercial|nc", "SA": r"share-?alike|sa", "ND": r"no-?deriv(?:ative)?s|nd"}
# Versions there are of each licence.
VERSIONS = {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("1.0", "3.0"),
            "Apache": ("1.0", "1.1", "2.0"), "MPL": ("1.0", "1.1", "2.0"), "EPL": ("1.0", "2.0"), "BSL": ("1.0",),
            "CC": ("1.0", "2.0", "2.5", "3.0", "4.0")}


def _spaced(words: str) -> str:
    return words.replace(" ", GAP)


# One group per family of licences; those inside tell version and conditions.
NAME = re.compile("|".join([
    rf"(?P<cc0>{_spaced('(?:cc0|creative commons zero)')}(?:{GAP}(?:v\.?)?1\.0)?(?:{GAP}universal\b)?)" + LICENSE,
    rf"(?P<cc>(?:cc|creative{GAP}commons){GAP}(?:by|attribution)\b"
    rf"(?P<conditions>(?:{GAP}(?:{'|'.join(CONDITIONS.values())})\b)*){VERSION.format('cc_version')}"
    rf"(?:{GAP}(?:international|unported|generic)\b)?)" + LICENSE,
    rf"(?P<gnu>(?:gnu{GAP})?(?:(?P<short>[al]?)gpl|(?P<long>(?:affero|lesser|library)?)(?:(?<=[a-z]){GAP})?"
    rf"{_spaced('general public licen[sc]e')}(?:{GAP}[al]?gpl\b)?)" + LICENSE
    + rf"(?:{_spaced(' as published by the free software foundation')})?(?:{GAP}either)?"
    + VERSION.format("gnu_version") + LATER + ")" + LICENSE,
    rf"(?P<apache>apache(?:{GAP}software)?" + LICENSE + VERSION.format("apache_version") + ")" + LICENSE,
    rf"(?P<mpl>(?:mpl|{_spaced('mozilla public licen[sc]e')})" + VERSION.format("mpl_version") + ")" + LICENSE,
    rf"(?P<epl>(?:epl|{_spaced('eclipse public licen[sc]e')})" + VERSION.format("epl_version") + ")" + LICENSE,
    rf"(?P<bsl>(?:bsl|{_spaced('boost software licen[sc]e')})" + VERSION.format("bsl_version") + ")" + LICENSE,
    rf"(?P<bsd>bsd{GAP}(?P<after>[0-4]){GAP}clause\b|(?P<before>[0-4]){GAP}clause{GAP}bsd\b"
    rf"|(?P<kind>new|modified|revised|simplified){GAP}bsd\b|bsd\b)" + LICENSE,
    rf"(?P<plain>mit|isc|zlib|unlicense)\b" + LICENSE]), re.IGNORECASE)
PLAIN = {"mit": "MIT", "isc": "ISC", "zlib": "Zlib", "unlicense": "Unlicense"}
CLAUSES = {"new": "3", "modified": "3", "revised": "3", "simplified": "2"}
FAMILIES = {"cc": "CC", "apache": "Apache", "mpl": "MPL", "epl": "EPL", "bsl": "BSL"}
GNU = {"a": "AGPL", "affero": "AGPL", "l": "LGPL", "lesser": "LGPL", "library": "LGPL", "": "GPL"}

BEFORE = re.compile(rf"{GAP}(?:{_spaced('(?:the )?terms (?:and conditions )?of')}{GAP})?(?:(?:either|the|an?){GAP}){{0,2}}",
                    re.IGNORECASE)
BETWEEN = re.compile(rf"(?:{GAP}(?:and|or|and/or){GAP}|\s*[/,]\s*)(?:(?:under|the|an?){GAP}){{0,2}}", re.IGNORECASE)


def _identifier(name: re.Match) -> str | None:
    """SPDX identifier of a licence name, without what it says of later versions; None if there is no such version."""
    found = {key: value.lower() for key, value in name.groupdict().items() if value is not None}
    if "plain" in found:
        return PLAIN[found["plain"]]
    if "cc0" in found:
        return "CC0-1.0"
    if "bsd" in found:
        clauses = found.get("after") or found.get("before") or CLAUSES.get(found.get("kind"))
        return f"BSD-{clauses}-Clause" if clauses else "BSD"
    version = next(value for key, value in found.items() if key.endswith("version"))
    version = version if "." in version else version + ".0"
    if "gnu" in found:
        family = GNU[found.get("short") or found.get("long") or ""]
    else:
        family = next(FAMILIES[key] for key in FAMILIES if key in found)
    if version not in VERSIONS[family]:
        return None
    if family == "CC":
        family = "-".join(["CC-BY", *(mark for mark in ("NC", "SA", "ND")
                                      if re.search(CONDITIONS[mark], found["conditions"]))])
    return f"{family}-{version}"


_openings = np.sort(Words(OPENINGS).runs(2)[::2])


def named_licenses(texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Start, end (in code points) and SPDX identifier of each licence named in a notice, per text."""
    words, found = Words(texts), [{} for _ in texts]
    if len(words.prints) < 2:
        return [[] for _ in texts]
    places = np.flatnonzero(np.isin(words.runs(2), _openings))
    last_doc, at, byte = -1, 0, 0
    for place in places[words.within(places, 2)].tolist():
        doc = int(words.owner[place])
        if doc != last_doc:
            raw, last_doc, at, byte = texts[doc].encode("utf-8", "surrogatepass"), doc, 0, 0
        end = int(words.ends[place + 1] - words.bounds[doc])
        # Code points are counted on from the opening before.
        at, byte = at + len(raw[byte:end].decode("utf-8", "surrogatepass")), end
        gap = BEFORE.match(texts[doc], at)
        while gap:
            name = NAME.match(texts[doc], gap.end())
            known = name and _identifier(name)
            if not known:
                break
            found[doc][name.start()] = (name.start(), name.end(), known)
            gap = BETWEEN.match(texts[doc], name.end())
    return [sorted(f.values()) for f in found]


def find_named_licenses(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``names``: start, end and license of each licence its notices name.

    Null and empty texts have none; repeated rows count each time.
    """
    return map_texts(docs, keep, text, "names array<struct<start: long, end: long, license: string>>", lambda texts: [[
        [{"start": a, "end": b, "license": name} for a, b, name in names] for names in named_licenses(texts)]])
