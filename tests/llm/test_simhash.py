import random

import numpy as np
import pytest
import xxhash

from quarry.llm.simhash import _links, _places, fingerprint, simhash_components
from tests.llm.rows import documents, table


def plain_fingerprint(text, size=4):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ")
             .split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    parts = []
    for p in set(prints):
        near = [part for part in parts if any((p ^ q).bit_count() <= bits for q in part)]
        parts = [part for part in parts if part not in near] + [{p}.union(*near)]
    return {p: i for i, part in enumerate(parts) for p in part}


def test_fingerprint_equals_plain_form():
    for _, text in documents():
        assert fingerprint(text or "") % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("bits", [0, 1, 4, 7])
def test_links_join_the_same_components_as_all_pairs(bits):
    rnd = random.Random(bits)
    prints = {rnd.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:60]:
        for _ in range(12):
            q = p
            for b in rnd.sample(range(64), rnd.randint(1, bits + 2)):
                q ^= 1 << b
            prints.add(q)
    values = np.array(sorted(prints), np.uint64)
    keys, owners = _places(values, bits)
    order = np.argsort(keys, kind="stable")
    one, other = _links(keys[order], owners[order], bits) if bits else ([], [])
    part = {p: {p} for p in prints}
    for a, b in zip(map(int, one), map(int, other)):
        assert 0 < (a ^ b).bit_count() <= bits
        if part[a] is not part[b]:
            part[a] |= part[b]
            for p in part[b]:
                part[p] = part[a]
    want = plain_components(prints, bits)
    assert len({id(s) for s in part.values()}) == len(set(want.values()))
    assert all(len({want[p] for p in s}) == 1 for s in part.values())


def test_components(spark):
    rows = documents()
    got = simhash_components(table(spark, rows)).collect()
    want = plain_components([plain_fingerprint(t) for _, t in rows], 4)
    least = {}
    for i, text in rows:
        key = want[plain_fingerprint(text)]
        least[key] = min(x for x in (least.get(key), i) if x is not None) if i is not None else least.get(key)
    def order(r):
        return r[0] is None, r[0] or 0, r[1]
    assert (sorted([(r[0], r[1] % 2**64, r[2]) for r in got], key=order)
            == sorted([(i, plain_fingerprint(t), least[want[plain_fingerprint(t)]]) for i, t in rows], key=order))


def test_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
