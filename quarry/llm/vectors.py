"""Exact nearest vectors by inner product, with a vector-approximation scan.

Each task approximates the vectors it reads by cells: every component is
rounded to one of 64 levels between the least and the largest value around.
One matrix product gives the approximate scores, and the cells' widths bound
their error.  Only vectors whose best possible score can still be among the
largest are scored exactly, most promising first, until the k-th result is
certain.

Queries are sent to the tasks in blocks of a fixed size, so neither their
number nor that of the vectors is limited by memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

LEVELS = 64
# Queries of one block, and vectors and queries of one matrix product.
QUERY_BLOCK = 8192
VECTORS_AT_ONCE = 4096
QUERIES_AT_ONCE = 512
NONE = np.iinfo(np.int64).min


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite, or there is none."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Best:
    """The k best scores so far of each query, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), NONE)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        width = np.maximum((high - low).astype(float) / LEVELS, 1e-300)
        cells = np.minimum(((vectors - low) / width).astype(np.uint8), LEVELS - 1)
        centres = low + (cells + 0.5) * width
        for at in range(0, len(self.own), QUERIES_AT_ONCE):
            queries = self.queries[at:at + QUERIES_AT_ONCE].astype(float)
            error = np.abs(queries) @ (width / 2 + 1e-9 * np.maximum(abs(low), abs(high)) + 1e-6)
            bounds = queries @ centres.T + error[:, None]
            floor = self.scores[at:at + QUERIES_AT_ONCE, -1].astype(float)
            if len(ids) > self.k:
                # One more than k, since the query itself may be among them.
                certain = np.partition(bounds, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1] - 2 * error
                floor = np.maximum(floor, certain)
            for row in np.flatnonzero((bounds >= floor[:, None]).any(axis=1)):
                self._refine(at + row, ids, vectors, bounds[row], floor[row])

    def _refine(self, q: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, floor: float) -> None:
        left = np.flatnonzero((bounds >= floor) & (ids != self.own[q]))
        left = left[np.argsort(-bounds[left], kind="stable")]
        for at in range(0, len(left), 64):
            part = left[at:at + 64]
            if bounds[part[0]] < self.scores[q, -1]:
                break
            scores = np.r_[self.scores[q], vectors[part] @ self.queries[q]]
            found = np.r_[self.ids[q], ids[part]]
            order = np.lexsort((found, ~scores))[:self.k]
            self.scores[q], self.ids[q] = scores[order], found[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score`` of the ``k`` best vectors for each query.

    Both tables have a bigint ``id`` and ``vector``, an array of bigint.  Ids
    tell vectors apart: a query is not compared with vectors of its own id.
    Null vectors take no part, and only vectors with as many components as the
    query are compared.  Scores must fit in 64 bits.
    """
    spark = vectors.sparkSession
    usable = F.expr("id is not null and vector is not null")
    queries = materialize(queries.where(usable).select("id", "vector").dropDuplicates(["id"]), "vector_queries")
    sizes = queries.groupBy(F.size("vector").alias("size")).count().collect()
    parts = []
    for size, count in sizes:
        blocks = -(-count // QUERY_BLOCK)
        for block in range(blocks):
            rows = (queries.where(F.size("vector") == size)
                    .where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks())
            if not rows.num_rows:
                continue
            shared = spark.sparkContext.broadcast(
                (rows.column("id").to_numpy(), _matrix(rows.column("vector").combine_chunks())))

            def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                best = Best(*shared.value, k)
                for batch in batches:
                    for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
                        part = batch.slice(at, VECTORS_AT_ONCE)
                        best.add(part.column(0).to_numpy(zero_copy_only=False), _matrix(part.column(1)))
                found = best.scores != NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(best.own, found.sum(axis=1))), pa.array(best.ids[found]),
                     pa.array(best.scores[found])], ["query_id", "id", "score"])

            parts.append(vectors.where(usable).where(F.size("vector") == size).select("id", "vector")
                         .mapInArrow(search, "query_id long, id long, score long"))
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
