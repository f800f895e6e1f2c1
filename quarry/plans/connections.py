"""Connections with one stop, from the flown schedule."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.flights import scheduled
from quarry.tables import read_table

DATE = ["Year", "Month", "DayofMonth"]
# More minutes than any connection takes.
FAR = np.int64(1) << 60
# Entries of the largest table made at a time.
CELLS = 1 << 22


def _minutes(clock: str) -> Column:
    """Minutes since midnight of a time written as hhmm."""
    return F.floor(F.col(clock) / 100).cast("int") * 60 + F.col(clock) % 100


def _best_of_day(origins: np.ndarray, arrives: np.ndarray, came: np.ndarray,
                 dests: np.ndarray, leaves: np.ndarray, goes: np.ndarray, wait: int) -> np.ndarray:
    """Shortest connection from each different origin (row) to each different destination (column).

    ``dests`` must be sorted.  The best arrival from every origin is carried
    forward through the times of departure, so a departure is compared once
    with each origin and not with each arrival.
    """
    times, at = np.unique(leaves, return_inverse=True)
    row = np.unique(origins, return_inverse=True)[1]
    width = row.max() + 1
    reached = np.full((len(times) + 1) * width, FAR)
    np.minimum.at(reached, np.searchsorted(times, arrives + wait) * width + row, came - arrives)
    reached = np.minimum.accumulate(reached.reshape(-1, width)[:-1], axis=0)
    starts = np.flatnonzero(np.diff(dests, prepend=-1))
    return np.concatenate([
        np.minimum.reduceat(some[at] + (leaves + goes)[:, None], starts, axis=0).T
        for some in np.array_split(reached, min(width, len(at) * width // CELLS + 1), axis=1)])


def _best_of_days(legs: pa.Table, wait: int) -> pa.Table:
    """Shortest connection of each pair of airports, with its stop, within the ``legs`` of some days of a month."""
    names = pc.unique(pa.chunked_array(legs["Origin"].chunks + legs["Dest"].chunks))
    names = names.take(pc.sort_indices(names))
    origin, dest = (pc.index_in(legs[c], value_set=names).to_numpy().astype(np.int64) for c in ("Origin", "Dest"))
    leaves, arrives, takes = (legs[c].to_numpy().astype(np.int64) for c in ("leaves", "arrives", "takes"))
    days, day = np.unique(legs["DayofMonth"].to_numpy(), return_inverse=True)
    # Legs meet at an airport on a day; these are numbered by airport first.
    lands, starts = dest * len(days) + day, origin * len(days) + day
    ins = np.flatnonzero(arrives > leaves)
    ins = ins[np.argsort(lands[ins])]
    outs = np.lexsort((dest, starts))
    meets = np.intersect1d(lands[ins], starts)
    bounds = (np.searchsorted(at[order], meets, side) for at, order in ((lands, ins), (starts, outs))
              for side in ("left", "right"))
    best = np.full((len(names),) * 2, FAR)
    via = np.zeros(best.shape, np.int32)
    for stop, first_in, last_in, first_out, last_out in zip(meets // len(days), *bounds):
        i, o = ins[first_in:last_in], outs[first_out:last_out]
        pairs = np.ix_(np.unique(origin[i]), np.unique(dest[o]))
        found = _best_of_day(origin[i], arrives[i], takes[i], dest[o], leaves[o], takes[o], wait)
        # Stops come in the order of their codes, so the first of equally short connections stays.
        via[pairs] = np.where(found < best[pairs], stop, via[pairs])
        best[pairs] = np.minimum(best[pairs], found)
    np.fill_diagonal(best, FAR)
    start, end = np.nonzero(best < FAR // 2)
    return pa.table({"origin": names.take(pa.array(start)), "dest": names.take(pa.array(end)),
                     "via": names.take(pa.array(via[start, end])), "minutes": best[start, end]})


def one_stop_connections(f: DataFrame, wait: int = 45) -> DataFrame:
    """Shortest same-day connection of each ordered pair of airports, with its stop.

    The second leg leaves at least ``wait`` minutes after the first arrives.
    A leg that arrives the next day connects to nothing.  Among equally short
    connections the stop with the smallest code is named.

    Legs only connect within a day, so they are compared by thirds of a month:
    each leg moves once, and a busy airport is spread over all of them.  Of each
    third only the shortest connection of a pair of airports goes on, so the
    rows that follow do not grow with the flights of a day.
    """
    legs = (scheduled(f).where(~F.col("Cancelled").eqNullSafe(1))
            .select(*DATE, "Origin", "Dest", _minutes("CRSDepTime").alias("leaves"),
                    _minutes("CRSArrTime").alias("arrives"), F.col("CRSElapsedTime").alias("takes")).dropna())
    return (legs.groupBy("Year", "Month", F.ceil(F.col("DayofMonth") / 11))
            .applyInArrow(lambda some: _best_of_days(some, wait), "origin string, dest string, via string, minutes long")
            .groupBy("origin", "dest").agg(F.min(F.struct("minutes", "via")).alias("best"))
            .select("origin", "dest", F.col("best.minutes").cast("int").alias("minutes"), "best.via"))


def flight_one_stop_connections(spark: SparkSession, tables_dir: str, wait: int = 45) -> DataFrame:
    return one_stop_connections(read_table(spark, tables_dir, "flights"), wait)


FLIGHT_ONE_STOP_CONNECTIONS_SQL = """
WITH legs AS (
  SELECT DISTINCT Year, Month, DayofMonth, Origin, Dest, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
         CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arrives, CRSElapsedTime AS takes
  FROM flights WHERE Year > 1900 AND Cancelled IS DISTINCT FROM 1 AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL
    AND CRSElapsedTime IS NOT NULL)
SELECT a.Origin AS origin, b.Dest AS dest, a.takes + b.leaves - a.arrives + b.takes AS minutes, a.Dest AS via
FROM legs a JOIN legs b ON a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth AND a.Dest = b.Origin
WHERE a.arrives > a.leaves AND b.leaves >= a.arrives + 45 AND a.Origin <> b.Dest
QUALIFY row_number() OVER (PARTITION BY a.Origin, b.Dest ORDER BY minutes, a.Dest) = 1"""
