"""Ranks of nodes by how much flows to them along weighted links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

# Steps taken before the ranks are written and compared.
STEPS = 6


def link_ranks(links: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """``(node, rank)`` for every node of ``links`` (``src``, ``dst``, ``weight``); ranks sum to 1.

    A node hands ``damping`` of its rank on along its links, by weight, and the
    rest to all nodes alike.  Nodes without links hand on everything to all
    alike.  What all nodes get is the same for each of them, so it is left at
    1 while the ranks settle, and they are brought to the sum of 1 at the end.
    Steps are repeated until no share changes by more than ``precision`` of itself.
    """
    merged = links.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    leaving = merged.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = materialize(merged.join(leaving, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("part")),
                         "link_shares")
    ranks = materialize(shares.select(F.col("src").alias("node")).union(shares.select("dst")).distinct()
                        .withColumn("rank", F.lit(1.0)), "ranks")
    while True:
        for _ in range(STEPS):
            given = shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
                F.col("dst").alias("node")).agg(F.sum(F.col("part") * F.col("rank")).alias("given"))
            ranks = ranks.select("node", F.col("rank").alias("before")).join(given, "node", "left").select(
                "node", "before", (1 + damping * F.coalesce("given", F.lit(0.0))).alias("rank"))
        ranks = materialize(ranks, "ranks")
        total, before = ranks.agg(F.sum("rank"), F.sum("before")).first()
        if total is None:
            return ranks.select("node", "rank")
        change = F.abs(F.col("before") / F.lit(before) * F.lit(total) / F.col("rank") - 1)
        if ranks.agg(F.max(change)).first()[0] <= precision:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
