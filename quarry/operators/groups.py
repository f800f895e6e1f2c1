"""Sets of items that keep occurring together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.skew import salted_join
from quarry.session import materialize


def _common(sets: DataFrame, baskets: DataFrame, index: DataFrame, least: int) -> DataFrame:
    """The different intersections of ``sets`` with ``baskets`` that have ``least`` items.

    Items are in the order of rarity.  Two sets with ``least`` items in common
    share one that is not among the last ``least - 1`` of either, so the most
    frequent items bring nothing together.
    """
    starts = sets.select("items", F.explode(F.slice("items", F.lit(1), F.size("items") - (least - 1))).alias("item"))
    pairs = salted_join(starts, index, "item").select("items", "basket").distinct()
    return (pairs.join(baskets.select("basket", F.col("items").alias("others")), "basket")
            .select(F.array_intersect("items", "others").alias("items"))
            .where(F.size("items") >= least).distinct())


def lasting_groups(members: DataFrame, basket: str, item: str, least_items: int = 3, least_baskets: int = 2) -> DataFrame:
    """Largest groups of items for the baskets they share: ``items``, ascending, and the number of ``baskets``.

    A group has ``least_items`` items that are together in ``least_baskets``
    baskets, and no other item is in all of these.  Such a group is what some
    baskets have in common, so groups are found by intersecting baskets, and
    then groups with baskets, until no new one comes up.  Equal baskets are
    merged before.  Repeated rows change nothing; rows with a null are left out.
    """
    rows = materialize(members.select(F.col(basket).alias("b"), F.col(item).alias("item"))
                       .where("b is not null and item is not null").distinct(), "memberships")
    counts = rows.groupBy("item").agg(F.count("*").alias("n"))
    filled = salted_join(rows, counts, "item").groupBy("b").agg(F.sort_array(F.collect_list(
        F.struct("n", "item"))).alias("ranked")).where(F.size("ranked") >= least_items)
    baskets = materialize(filled.groupBy(F.col("ranked.item").alias("items")).agg(F.count("*").alias("copies"))
                          .withColumn("basket", F.monotonically_increasing_id()), "baskets")
    index = materialize(baskets.select("basket", F.explode(
        F.slice("items", F.lit(1), F.size("items") - (least_items - 1))).alias("item")), "basket_items")
    found = new = materialize(baskets.select("items"), "groups")
    while not new.isEmpty():
        new = materialize(_common(new, baskets, index, least_items).join(found, "items", "left_anti"), "groups")
        found = found.union(new)
    # A group lies in a basket only if its rarest item does, and then not among the last ones there.
    inside = salted_join(found.withColumn("item", F.get("items", F.lit(0))), index, "item").join(
        baskets.select("basket", "copies", F.col("items").alias("others")), "basket").where(
        F.size(F.array_except("items", "others")) == 0)
    return inside.groupBy(F.array_sort("items").alias("items")).agg(F.sum("copies").alias("baskets")).where(
        F.col("baskets") >= least_baskets)
