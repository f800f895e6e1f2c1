import random

from quarry.llm.licenses import TEMPLATES, Templates, align, find_licenses
from tests.llm.rows import documents, table, words


def test_align():
    assert align([1, 2, 3], [9, 1, 2, 7, 3, 9], 1) == (3, 1, 4)
    assert align([1, 2, 3, 4], [1, 2, 4]) == (3, 0, 2)
    assert align([1, 2], [1, 1, 2]) == (2, 1, 2)
    assert align([1, 2], [3])[0] == 0 and align([1], [])[0] == 0


def test_every_template_is_found_with_its_place(spark):
    rnd, rows, want = random.Random(3), documents(), {}
    for i, (name, notice) in enumerate(TEMPLATES):
        before = " ".join(words(rnd, rnd.randint(0, 40))) + "é. "
        rows.append((2000 + i, before + notice + "\n" + " ".join(words(rnd, 30))))
        want[2000 + i] = (name, len(before), len(before) + len(notice))
    long = TEMPLATES[2][1].split()
    rows += [(3000, " ".join(long[:9] + ["changed"] + long[10:])), (3001, " ".join(long[:12])),
             (3002, (TEMPLATES[0][1] + ". x y z ") * 500)]
    got = {r.doc_id: r.licenses for r in find_licenses(table(spark, rows), ["doc_id"]).collect()}
    for i, (name, start, end) in want.items():
        assert [(x.license, x.start, x.end) for x in got[i]] == [(name, start, end)], i
    assert got[3000][0].license == "MIT" and 0.9 < got[3000][0].coverage < 1 and got[3001] == []
    assert len(got[3002]) == 500
    assert not any(v for i, v in got.items() if i is None or i < 2000)
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).collect() == []


def test_licences_that_differ_in_a_word_keep_their_names():
    terms = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
             "Public License as published by the Free Software Foundation; either version {} of the License, or later.")
    want = {terms.format("General", "2"): ["GPL-2.0"], terms.format("General", "3"): ["GPL-3.0"],
            terms.format("Library General", "2"): ["LGPL-2.0"], terms.format("Lesser General", "2.1"): ["LGPL-2.1"],
            terms.format("Lesser General", "3"): ["LGPL-3.0"], terms.format("Affero General", "3"): ["AGPL-3.0"],
            "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
            "licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License":
                ["CC-BY-NC-4.0"],
            "Licensed under CC BY 4.0 2024 the authors": ["CC-BY-4.0"],
            "Licensed under the BSD License": ["BSD"], "Released under the ISC License": ["ISC"],
            "licensed under the GNU General Public License, version 3.0": ["GPL-3.0"],
            "licensed under the GNU General Public License, version 2.7": [],
            "Licensed under the Unheard License": []}
    found = Templates(TEMPLATES, 0.8).find(list(want))[0]
    assert {text: [x["license"] for x in f] for text, f in zip(want, found)} == want
