import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import vectors
from quarry.llm.vectors import scaled, top_k


def plain(rows, asked, k):
    out = []
    for q, a in rows:
        if q in asked and a:
            found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if b and i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(found[:k])]
    return sorted(out)


@pytest.mark.parametrize("block", [3, 8192])
def test_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", block)
    rnd = random.Random(4)
    rows = [(i, [rnd.randint(-50, 50) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[i % 7][1]) for i in range(40)] + [(500, None), (501, [1, 2]), (502, [3, 4]), (503, [0] * 6)]
    rows += [(504, [10**6] * 6), (505, [-10**6] * 6)]
    table = spark.createDataFrame(rows, "id long, vector array<long>").withColumn("score", F.lit("extra")).repartition(3)
    got = sorted(map(tuple, top_k(table, table.where("id % 5 = 0 or id > 500"), 10).collect()))
    assert got == plain(rows, {i for i, _ in rows if i % 5 == 0 or i > 500}, 10)


def test_scaled_and_empty(spark):
    rows = [(1, [0.5, -0.0004]), (2, [math.nan]), (3, [math.inf]), (4, [None, 1.0]), (5, None), (6, [])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", scaled(F.col("v"), 1024).alias("vector"))
    assert {r.id: r.vector for r in table.collect()} == {1: [512, -1], 2: None, 3: None, 4: None, 5: None, 6: None}
    assert top_k(table, table.limit(0)).collect() == []
    assert top_k(table, table).collect() == []
