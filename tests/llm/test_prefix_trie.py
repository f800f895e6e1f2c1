"""The conversations in these tests are made up."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm.prefix_trie import prefix_trie


def plain_trie(turns, extra=()):
    """All nodes, each found by comparing whole sequences of turns."""
    paths = {c: [] for c in extra}
    for conv, _, role, text in sorted((r for r in turns if r[0] is not None),
                                      key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    made = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in convs if len(paths[c]) == len(node))
        made.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(made, key=str)


def conversations(seed):
    rnd, rows = random.Random(seed), []
    for conv in range(60):
        for turn in range(rnd.choice([1, 2, 3, 3, 6])):
            rows.append((conv, turn, rnd.choice(["user", "assistant", None]), rnd.choice(["hi", "oh é", "", None])))
    rows += [(100 + c, t, "user", f"a long one, {t}") for c in (0, 1) for t in range(300)]
    rows += [(200, None, "system", "no number"), (200, 1, "user", "hi"), (None, 1, "user", "nowhere")]
    return rows


def test_nodes_equal_comparing_whole_sequences(spark):
    rows = conversations(4)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    more = spark.createDataFrame([(7,), (900,), (901,), (None,)], "conv_id long")
    got = prefix_trie(turns.withColumn("depth", F.lit("extra")), more)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(rows, (900, 901))


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
