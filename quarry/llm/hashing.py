"""Rolling hashes of text and sets of hashes with a fixed size."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
# A bit set holds 64 bits in each of this many slots: 8 MB.
SLOTS = 1 << 20


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    made = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        made.append(np.multiply.accumulate(factors))
    return made[0], made[1]


def bit_set(prints: DataFrame, column: str) -> np.ndarray:
    """A bit for each value of ``column``, a hash; the driver gets one row per slot at most.

    Membership may be reported wrongly for values that are not in the set,
    more often the fuller it is, but never denied to one that is.
    """
    value = F.col(column)
    rows = (prints.select(F.shiftrightunsigned(value, 44).alias("slot"),
                          F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
            .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toPandas())
    found = np.zeros(SLOTS, np.int64)
    found[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return found.view(np.uint64)


def in_set(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return bits[prints >> np.uint64(44)] >> (prints & np.uint64(63)) & np.uint64(1) == 1


def drawn(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """The ``size`` different rows, all if fewer, whose ``columns`` have the smallest hashes."""
    return rows.distinct().orderBy(F.xxhash64(*columns, F.lit("draw")), *columns).limit(size)
