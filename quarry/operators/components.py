"""Connected components of a graph given as links, by alternating star contractions.

Each step points every node at the smallest node it can see: first from
nodes to their larger neighbours, then to their smaller ones.  The links end
up as stars around each component's smallest node.  The number of steps
grows with the logarithm of the longest path.  Links stay in Spark; the
driver reads only a count, a checksum and the few hottest nodes per step.
The links of a node that has a large share of them are dealt over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import salted_join
from quarry.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (salted_join(both.where("b > a"), least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller node ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = salted_join(links, least, "a").where("b <> low").select(F.col("b").alias("a"),
                                                            F.col("low").alias("b"))
    return moved.union(least.select("a", F.col("low").alias("b"))).distinct()


def component_roots(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node with a link, except the roots themselves.

    ``root`` is the smallest node of the component.  Repeated links and links
    from a node to itself change nothing; an empty table gives an empty one.
    """
    stars = materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        stars = materialize(_small_star(_large_star(stars)), "links")
