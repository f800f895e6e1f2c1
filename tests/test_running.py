import random

from pyspark.sql import functions as F

from quarry.operators.running import running
from quarry.session import session_conf

# Small inputs stay in one range unless Spark is kept from joining ranges.
MANY_RANGES = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_totals_of_a_group_that_spans_ranges(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice("abc"), i, rnd.choice([None, 1, 5, 9])) for i in range(2000)]
    rows += [(None, i, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(6)
    totals = {"total": ("sum", "v"), "most": ("max", "v"), "mixed": ("xor", "v")}
    with session_conf(spark, MANY_RANGES):
        got = {(r.k, r.at): (r.total, r.most, r.mixed) for r in running(df, "k", [F.desc("at")], totals).collect()}
    state = {}
    for k, at, v in sorted(rows, key=lambda r: -r[1]):
        total, most, mixed = state.get(k, (0, None, 0))
        state[k] = (total + (v or 0), max((x for x in (most, v) if x is not None), default=None), mixed ^ (v or 0))
        assert got[k, at] == state[k]
    assert len(got) == len(rows)


def test_a_large_group_is_walked_in_several_tasks(spark):
    df = spark.range(20_000).select(F.lit(1).alias("k"), F.col("id").alias("at"), F.lit(1).alias("v"))
    with session_conf(spark, MANY_RANGES):
        made = running(df, "k", [F.col("at")], {"total": ("sum", "v")})
    assert made.where("total <> at + 1").count() == 0
    assert len(made.inputFiles()) > 4
