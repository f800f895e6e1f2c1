import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import Encoder, choose_cuts, pack_documents
from quarry.llm.vocabulary import vocabulary_path
from tests.llm.rows import documents, table


@pytest.fixture(scope="module")
def reference():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: made.encode(text, add_special_tokens=False).ids


def test_ids_equal_those_of_the_tokenizers_library(reference):
    encoder, rnd = Encoder(vocabulary_path()), random.Random(1)
    texts = ["", "<|endoftext|>", "a  <|endoftext|> b\n<|endoftext|><|endoftext|>", "<|endoftext|", "it's  'll fine\n\n x"] + [
        "".join(rnd.choice("ab \n'sé1. \x1c\x85\xa0 ²字") for _ in range(rnd.randint(0, 14)))
        for _ in range(3000)]
    for text in texts:
        assert encoder.ids(text).tolist() == reference(text), repr(text)


def test_cuts_are_the_cheapest():
    rnd = random.Random(3)
    for _ in range(200):
        ends = np.cumsum([rnd.randint(1, 6) for _ in range(rnd.randint(1, 12))])
        costs = np.array([rnd.choice([0, 1, 3]) for _ in ends])
        place, cost = [0, *ends.tolist()], [0, *costs.tolist()]
        best = [0.0]
        for j in range(1, len(place)):
            best.append(cost[j] + min(best[i] + 8 - (place[j] - place[i]) for i in range(j)
                                      if place[j] - place[i] <= 8))
        cuts = choose_cuts(ends, costs, 8)
        total = sum(8 - (b - a) + cost[place.index(b)] for a, b in zip([0, *cuts], cuts))
        assert total == best[-1] and cuts[-1] == place[-1]


def test_lengths_of_a_power_of_two_need_no_padding():
    rnd, used = random.Random(5), 0
    for _ in range(150):
        ends = np.cumsum([rnd.choice([64, 128, 192, 256, 300]) for _ in range(rnd.randint(1, 14))])
        place, best = [0, *ends.tolist()], [0]

        def padding(length):
            return 0 if length in (256, 512, 1024) else 1024 - length

        for j in range(1, len(place)):
            best.append(min(best[i] + padding(place[j] - place[i]) for i in range(j) if place[j] - place[i] <= 1024))
        cuts = choose_cuts(ends, np.zeros(len(ends)), 1024)
        lengths = [b - a for a, b in zip([0, *cuts], cuts)]
        assert sum(map(padding, lengths)) == best[-1]
        used += any(n in (256, 512) for n in lengths)
    assert used > 20


def test_every_id_lies_in_one_piece(spark, reference):
    rows = documents()
    got = pack_documents(table(spark, rows)).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = defaultdict(list)
    for i, text in rows:
        want[i] += [*reference(text or ""), 1]
    for i, parts in pieces.items():
        assert sorted(sum((p[1] for p in parts), [])) == sorted(want[i])
        if sum(i == j for j, _ in rows) == 1:
            assert sum((p[1] for p in sorted(parts)), []) == want[i]
            assert {p[2] for p in parts} == {len(want[i])}
    assert pieces.keys() == want.keys()
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_little_padding_for_a_long_text(spark):
    rows = [(i, text) for i, text in documents() if i == 907]
    lengths = defaultdict(int)
    for r in pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        lengths[r.sequence_id] += r.length
    assert sum(lengths.values()) > 0.97 * 2048 * (len(lengths) - 1)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
