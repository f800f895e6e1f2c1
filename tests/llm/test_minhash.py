import random

import numpy as np
import pytest

from quarry.llm import minhash
from quarry.llm.minhash import BANDS, ROWS, minhash_components, shingle_set, signatures
from tests.llm.rows import documents, table, words


def plain_set(text, size=4):
    found = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "")
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    return ({" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set())


def plain_components(rows, percent):
    """Smallest id reachable from each row, by comparing all rows with all."""
    sets = [plain_set(text) for _, text in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and part[i] != part[j]:
                old = part[i]
                part = [part[j] if p == old else p for p in part]
    least = {p: min((row[0] for row, q in zip(rows, part) if q == p and row[0] is not None), default=None)
             for p in set(part)}
    return sorted([(row[0], len(s), least[p]) for row, s, p in zip(rows, sets, part)], key=str)


def found(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


def near_copies(seed, groups, copies):
    """Groups of texts that share most words: some within reach of each other, some just beyond."""
    rnd, rows = random.Random(seed), []
    for _ in range(groups):
        source = words(rnd, rnd.randint(5, 150), 5000)
        for _ in range(copies):
            text = list(source)
            for _ in range(rnd.randint(0, max(1, len(text) // 25))):
                text[rnd.randrange(len(text))] = "changed" + str(rnd.randrange(3))
            rows.append((len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize("rows", [documents(), near_copies(3, 12, 14)], ids=["odd", "near"])
def test_components_equal_comparing_all_pairs(spark, rows):
    assert found(minhash_components(table(spark, rows))) == plain_components(rows, 80)


def test_sets_compared_across_small_blocks(spark, monkeypatch):
    """Without leaders, every link comes from the comparison of blocks; here a block holds a few sets."""
    monkeypatch.setattr(minhash, "LEADERS", 0)
    monkeypatch.setattr(minhash, "BLOCK_SIZE", 500)
    rows = near_copies(5, 6, 12)
    assert found(minhash_components(table(spark, rows))) == plain_components(rows, 80)


def test_copies_changed_in_different_places_are_not_paired(spark, monkeypatch):
    """Copies of one made-up source, most of them changed too much to be linked, cost few comparisons."""
    rnd, asked = random.Random(7), []
    source = words(rnd, 150, 5000)
    rows = []
    for i in range(400):
        text = list(source)
        for at in rnd.sample(range(len(text)), rnd.randint(1, 10)):
            text[at] = f"changed{i}at{at}"
        rows.append((i, " ".join(text)))
    confirm = minhash._confirmed_in_cells
    monkeypatch.setattr(minhash, "_confirmed_in_cells",
                        lambda pairs, *rest: asked.append(pairs.count()) or confirm(pairs, *rest))
    assert found(minhash_components(table(spark, rows))) == plain_components(rows, 80)
    assert sum(asked) <= 2 * len(rows)


def test_sets_are_those_of_plain_words():
    for _, text in documents():
        assert len(shingle_set(text or "")) == len(plain_set(text))


def test_coordinates_agree_as_often_as_sets_do():
    source = np.random.default_rng(2)
    agree, bands = [], []
    for _ in range(300):
        one = np.unique(source.integers(0, 2**63, 90).astype(np.uint64))
        other = np.r_[one[:80], source.integers(0, 2**63, 10).astype(np.uint64)]
        same = np.equal(*signatures([one, np.unique(other)]))
        agree.append(same.mean())
        bands.append(same[:BANDS * ROWS].reshape(BANDS, ROWS).all(axis=1).sum())
    assert abs(np.mean(agree) - 0.8) < 0.01
    # As for independent permutations: 0.8 ** 3 of 21 bands, and the spread of 64 draws.
    assert abs(np.mean(bands) - 10.75) < 0.8 and min(bands) > 0
    assert np.std(agree) < 0.06


def test_empty_table(spark):
    assert minhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
