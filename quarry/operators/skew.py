"""Joins that keep every row of a table in which a few keys hold most rows.

Aggregating before a join removes skew when only totals are needed.  When
every row must survive the join (each booking with its hotel, each cast
entry with its artist), a key holding a third of the rows would otherwise
make one task of the shuffled join handle a third of the data.

``salted_join`` deals the rows of such a key over several tasks.  The other
side's rows of the key are repeated once per task.  A key gets as many tasks
as its rows would fill average partitions, so with ``parts`` partitions at
most ``parts`` keys are split, into at most ``2 * parts`` shares together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _partitions(df: DataFrame, parts: int | None) -> int:
    return parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, *keys: str, parts: int | None = None) -> dict[str, dict]:
    """For each column of ``keys``, its values holding more than ``1/parts`` of the rows.

    Each such value comes with the number of average partitions its rows
    fill, rounded up.  ``parts`` defaults to the session's shuffle
    partitions.  All columns are counted in one pass.
    """
    total = df.count()
    found: dict[str, dict] = {key: {} for key in keys}
    if total == 0:
        return found
    share = total / _partitions(df, parts)
    counts = (df.groupingSets([[k] for k in keys], *keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")))
    for row in counts.where(F.col("_n") > F.lit(share)).collect():
        for i, key in enumerate(keys):
            # In the set grouped by column i, every other column is rolled up (bit set).
            if row["_set"] == (2 ** len(keys) - 1) - 2 ** (len(keys) - 1 - i) and row[key] is not None:
                found[key][row[key]] = math.ceil(row["_n"] / share)
    return found


def hot_shares(counts: DataFrame, key: str, n: str, total: int, parts: int | None = None) -> dict:
    """An entry of ``hot_keys`` from known counts: ``n`` rows for each ``key``, of ``total`` rows."""
    share = max(1.0, total / _partitions(counts, parts))
    return {row[key]: math.ceil(row[n] / share) for row in counts.where(F.col(n) > F.lit(share)).collect()}


def _shares(key: str, hot: Mapping) -> Column:
    """Number of tasks that the rows of a key are dealt to."""
    if not hot:
        return F.lit(1)
    table = F.create_map(*(F.lit(x) for pair in hot.items() for x in pair))
    return F.when(F.col(key).isin(list(hot)), F.element_at(table, F.col(key))).otherwise(F.lit(1))


def salted_join(big: DataFrame, other: DataFrame, key: str, how: str = "inner",
                parts: int | None = None, hot: Mapping | None = None) -> DataFrame:
    """``big.join(other, key, how)`` with the rows of hot keys dealt over several tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.  Rows of
    ``big`` with a null key match nothing and are dealt over all tasks.  The
    share a row goes to depends on its values alone, so a task that runs
    again after an executor is lost deals its rows alike.  ``hot`` is an
    entry of ``hot_keys``, for use where the hot keys were found on a cheaper
    input, such as the table ``big`` was derived from.
    """
    if hot is None:
        hot = hot_keys(big, key, parts=parts)[key]
    if not hot and how in ("inner", "left_semi"):
        return big.join(other, key, how)
    shares = F.when(F.col(key).isNull(), F.lit(_partitions(big, parts))).otherwise(_shares(key, hot))
    dealt = big.withColumn("_share", F.pmod(F.xxhash64(*big.columns), shares).cast("int"))
    copies = other.withColumn("_share", F.explode(F.sequence(F.lit(0), _shares(key, hot) - 1)))
    return dealt.join(copies, [key, "_share"], how).drop("_share")
