"""Breadth-first search over edge DataFrames.

Each step joins the current frontier with the edges and anti-joins the
result with everything already reached, so every node is expanded once.

Scale choices:

* The distinct edges are written once to the shared folder.
* Each level is written to the shared folder and counted.  The count
  decides whether the next step needs to run, and whether the frontier is
  small enough (at most ``BROADCAST_ROWS`` rows) to be broadcast, which
  leaves the edges unshuffled; beyond that a shuffled join is used.
* Nodes and groups that hold a large share of the edges are found once, and
  their edges are dealt over several tasks in every shuffled join.
* The loop on the driver only reads those counts; no data passes through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import hot_keys, salted_join
from quarry.session import materialize

# Largest frontier, in rows, that a step broadcasts instead of shuffling.
BROADCAST_ROWS = 1_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _sized(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` and count it; it is broadcast later only if the count is small."""
    stored = materialize(df, "search_level")
    n = stored.count()
    return (F.broadcast(stored) if n <= BROADCAST_ROWS else stored), n


def hop_distances(edges: DataFrame, source, src: str = "src", dst: str = "dst",
                  node: str = "node", depth: str = "depth") -> DataFrame:
    """Least number of directed edges from ``source`` to every reachable node.

    ``edges`` holds ``(src, dst)`` pairs; repeated pairs change nothing.  The
    source itself is reached at depth 0.
    """
    links = materialize(
        edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
        .where(F.col("_s").isNotNull() & F.col("_d").isNotNull()).distinct(), "search_edges")
    hot = hot_keys(links, "_s")["_s"]
    spark = edges.sparkSession
    frontier, _ = _sized(spark.range(1).select(F.lit(source).alias(node), F.lit(0).alias(depth)))
    levels = [frontier]
    step = 0
    while True:
        step += 1
        reached = _union(levels).select(node)
        nxt = (
            salted_join(links, frontier.select(F.col(node).alias("_s")), "_s", "left_semi", hot=hot)
            .select(F.col("_d").alias(node))
            .distinct()
            .join(reached, node, "left_anti")
            .withColumn(depth, F.lit(step))
        )
        frontier, n = _sized(nxt)
        if n == 0:
            break
        levels.append(frontier)
    return _union(levels).select(node, F.col(depth).cast("int").alias(depth))


def shared_group_distances(memberships: DataFrame, source, member: str = "member",
                           group: str = "group", node: str = "node",
                           depth: str = "depth") -> DataFrame:
    """Least number of links from ``source`` to every member reachable through shared groups.

    Two members are linked when they belong to the same group.  Each step
    goes frontier members -> their groups -> those groups' members, over the
    membership rows, so the pairs of members within a group are never
    formed: a group with many members costs its membership rows, not their
    square.  A group first met at one step has all its members reached by
    the next, so it is expanded at most twice; in exchange no set of groups
    has to be written per step.
    """
    rows = materialize(
        memberships.select(F.col(member).alias("_m"), F.col(group).alias("_g"))
        .where(F.col("_m").isNotNull() & F.col("_g").isNotNull()).distinct(),
        "search_memberships")
    hot = hot_keys(rows, "_m", "_g")
    spark = memberships.sparkSession
    frontier, _ = _sized(spark.range(1).select(F.lit(source).alias(node), F.lit(0).alias(depth)))
    levels = [frontier]
    step = 0
    while True:
        step += 1
        members = frontier.select(F.col(node).alias("_m"))
        groups = salted_join(rows, members, "_m", "left_semi", hot=hot["_m"]).select("_g").distinct()
        reached = _union(levels).select(F.col(node).alias("_m"))
        nxt = (
            salted_join(rows, groups, "_g", "left_semi", hot=hot["_g"])
            .select("_m").distinct()
            .join(reached, "_m", "left_anti")
            .select(F.col("_m").alias(node), F.lit(step).alias(depth))
        )
        frontier, n = _sized(nxt)
        if n == 0:
            break
        levels.append(frontier)
    return _union(levels).select(node, F.col(depth).cast("int").alias(depth))
