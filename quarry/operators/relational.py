"""Relational compositions shared by the analyses.

Most relational operators are single Spark calls (``select``, ``where``,
``join``, ``groupBy().agg()``, ``orderBy``, ``limit``, ``union``) and the
analyses call them directly.  This module holds the few compositions that
carry a rule of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: every task
    keeps only its own best ``k`` rows, so no full sort or shuffle of the input
    happens.  Callers end ``order`` with the grouping key so ties resolve the
    same way on every run.
    """
    return df.orderBy(*order).limit(k)


def share(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def conditional_counts(
    df: DataFrame, keys: Sequence[str], predicate: Column, counted: Column | None = None
) -> DataFrame:
    """Per group: ``total`` rows (or non-null ``counted`` values), ``matching`` rows and their share.

    A null predicate counts as not matching.  One aggregation, partially
    combined on the map side.
    """
    total = F.count(counted) if counted is not None else F.count(F.lit(1))
    return (
        df.groupBy(*keys)
        .agg(total.alias("total"), F.count_if(predicate).alias("matching"))
        .withColumn("ratio", share(F.col("matching"), F.col("total")))
    )


def cogroup_counts(
    left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str
) -> DataFrame:
    """Count rows of two relations side by side on ``key``; a missing side counts 0.

    Each side is aggregated before the join, so the join sees one row per key
    and per side whatever the skew of the inputs.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias(left_name))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias(right_name))
    return lc.join(rc, key, "full").select(
        key,
        F.coalesce(F.col(left_name), F.lit(0)).alias(left_name),
        F.coalesce(F.col(right_name), F.lit(0)).alias(right_name),
    )
