import random
from collections import Counter

import pytest

from quarry.llm.repeats import keyed_texts, remove_repeats
from tests.llm.rows import documents, table


def plain(rows, length):
    """Kept bytes and removed runs of every row by comparing all strings."""
    raws = [(t or "").encode() for _, t in rows]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        out.append((bytes(b for b, g in zip(r, gone) if not g), runs, sum(gone)))
    return out


@pytest.mark.parametrize("length", [20, 200])
def test_equals_comparing_all_strings(spark, length):
    rnd = random.Random(length)
    rows = documents() + [(1000 + i, "".join(rnd.choices("ab", k=rnd.randint(0, 60)))) for i in range(60)]
    rows += [(2000, "x" * 199), (2001, "y" * 200), (2002, "z" * 201), (2003, "z" * 230 + "é")]
    texts = keyed_texts(table(spark, rows))
    changed = {(r.doc, r.copy): r for r in remove_repeats(texts, length).collect()}
    got = []
    for r in texts.collect():
        c = changed.get((r.doc, r.copy))
        got.append((r.doc_id, *((bytes(c.kept), len(c.runs), sum(x.end - x.first for x in c.runs)) if c
                                else (bytes(r.raw), 0, 0))))
    want = [(i, *w) for (i, _), w in zip(rows, plain(rows, length))]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(w[2] > 0 for w in want) > 10 and sum(w[2] == 0 for w in want) > 10


def test_empty_table(spark):
    assert remove_repeats(keyed_texts(spark.createDataFrame([], "doc_id long, text string"))).collect() == []
