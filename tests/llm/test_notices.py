"""Licences named in short notices; the notices and the prose around them are made up for the test."""

import pytest

from quarry.llm.licenses import find_licenses
from quarry.llm.notices import find_named_licenses, named_licenses

NOTICES = {
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "# SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)": ["MIT", "GPL-2.0"],
    "é licensed under the GPLv3": ["GPL-3.0"],
    "Licensed under the Apache 2.0 license": ["Apache-2.0"],
    "Licensed under the Apache License, Version 2.0 or MIT license": ["Apache-2.0", "MIT"],
    "// Dual-licensed under the Creative Commons Attribution 4.0\n// International License and the Mozilla Public\n"
    "// License 2.0.": ["CC-BY-4.0", "MPL-2.0"],
    "THIS WORK IS LICENSED UNDER THE GNU LESSER GENERAL PUBLIC\r\n * LICENSE, VERSION 2.1.": ["LGPL-2.1"],
    "distributed under the terms of the CC BY-NC-SA 3.0\n * license": ["CC-BY-NC-SA-3.0"],
    "Released under the GNU GPL version 2.": ["GPL-2.0"], "Released under the 3-clause BSD license": ["BSD-3-Clause"],
    "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
    "either version 3 of the License": ["AGPL-3.0"],
    "You may use this file under the BSD 2-Clause License or the AGPLv3+, at your option": ["BSD-2-Clause", "AGPL-3.0"],
}
PROSE = ["The MIT campus was closed.", "Nobody had read the Apache 2.0 license.", "The GNU GPL version 2 is short.",
         "A driving licence is needed.", "licensed under", "released under the bridge", "Released under the GPL 9.1", "", "a"]


@pytest.mark.parametrize("before", ["", "Ünder ä 🦊. "])
def test_notices_and_prose(before):
    texts = [before + notice for notice in [*NOTICES, *PROSE]]
    got = named_licenses(texts)
    assert [[name for *_, name in found] for found in got] == [*NOTICES.values(), *([] for _ in PROSE)]
    alone = [named_licenses([text])[0] for text in texts]
    assert alone == got
    joined = named_licenses([".\n".join(texts)])[0]
    assert [name for *_, name in joined] == [name for names in NOTICES.values() for name in names]


def test_places_are_those_of_the_names():
    text = "ß 🦊 licensed under the GNU GPL v2 or later,\nor the MIT License."
    assert [text[a:b] for a, b, _ in named_licenses([text])[0]] == ["GNU GPL v2 or later", "MIT License"]


def test_rows(spark):
    rows = [(1, None), (2, ""), (3, "SPDX-License-Identifier: MIT"), (3, "SPDX-License-Identifier: MIT"),
            (None, "x " * 50_000 + "released under the GPLv2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, [tuple(n) for n in r.names]) for r in find_named_licenses(docs, ["doc_id"]).collect())
    assert got == [(0, [(100_019, 100_024, "GPL-2.0")]), (1, []), (2, []), (3, [(25, 28, "MIT")]), (3, [(25, 28, "MIT")])]
    assert [r.licenses[0].license for r in find_licenses(docs.where("doc_id = 3"), ["doc_id"]).collect()] == ["MIT"] * 2
    assert find_named_licenses(docs.limit(0), ["doc_id"]).collect() == []
