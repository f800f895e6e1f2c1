"""Running totals within groups, also where one group holds a large share of all rows.

A window over a group sorts and walks all its rows in one task.  Here the
rows are cut into ranges that follow the order of the groups and of the rows
within them, so a large group lies in many ranges.  Each range is walked on
its own and starts with what the ranges before it add up to.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

# For each kind of total: the aggregate, and how two of its results make one.
KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
}


def running(rows: DataFrame, by: str, order: list[Column], totals: Mapping[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with a column for each of ``totals``: a name, the kind of total, and the column it runs over.

    A total covers the rows of the same ``by`` up to the row itself.  Rows
    that ``order`` does not tell apart are taken in any order.  Null values
    count nothing.  At most one group goes on from one range to the next, so
    what ranges hand over is no more than one row each.
    """
    cut = materialize(rows.repartitionByRange(F.asc_nulls_first(by), *order)
                      .withColumn("_range", F.spark_partition_id()), "ranges")
    whole = cut.groupBy(by, "_range").agg(*(KINDS[kind][0](column).alias(name)
                                            for name, (kind, column) in totals.items()))
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("_range", F.col(by).alias("_by"), F.count("*").over(earlier).alias("_n"),
                           *(KINDS[kind][0](name).over(earlier).alias(f"_{name}")
                             for name, (kind, _) in totals.items())).where("_n > 0").withColumnRenamed("_range", "_at")
    walked = Window.partitionBy("_range", by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    made = cut.select("*", *(KINDS[kind][0](column).over(walked).alias(name) for name, (kind, column) in totals.items()))
    joined = made.join(F.broadcast(carried), (F.col("_range") == F.col("_at")) & F.col(by).eqNullSafe(F.col("_by")), "left")
    return joined.select(*rows.columns, *(KINDS[kind][1](F.col(f"_{name}"), F.col(name)).alias(name)
                                          for name, (kind, _) in totals.items()))
