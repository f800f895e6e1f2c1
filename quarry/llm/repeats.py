"""Remove long strings that occur more than once in a table's texts, wherever they start.

A suffix array of all texts would find them but needs many times the input
in memory or on disk.  Here equal strings are brought together by anchors
that the text itself chooses, so nothing but repeated places is looked at
closely:

1. Every window of ``length`` bytes picks an anchor, its 32-byte string with
   the smallest hash; equal windows pick the same one.  Consecutive windows
   with one anchor form a stretch, of which a text has one in about 85 bytes.
2. Stretches are counted by their anchor.  An anchor that occurs once rules
   all its windows out.  If all stretches of an anchor are equal, or a stretch
   has an equal one, all its windows are repeated.
3. Only where stretches of an anchor differ, as they do at the ends of repeated
   passages, are their windows compared one by one, each distinct stretch once.

Equality is that of two independent 64-bit hashes.  Counting needs no group
of copies in one place, however large it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import bit_set, in_set, powers
from quarry.session import materialize

ANCHOR = 100


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of each stretch of a text."""
    if len(raw) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.frombuffer(raw, np.uint8)
    power, inverse = powers(max(17, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * power[:len(raw)], out=sums[1:])
    anchor = min(ANCHOR, length)
    hashes = (sums[anchor:] - sums[:-anchor]) * inverse[:len(raw) - anchor + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The position in the low half settles ties for the leftmost anchor.
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_least(ranked, length - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return first, np.diff(np.r_[first, len(chosen)]), hashes[chosen[first]].view(np.int64)


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, columns = batch.slice(at, 200), [[], [], [], [], [], []]
                for doc, copy, raw in zip(*(c.to_pylist() for c in part.columns)):
                    first, count, anchor = stretches(raw, length)
                    ends = first + count + length - 1
                    body = [_signed(xxhash.xxh3_64_intdigest(raw[a:b])) for a, b in zip(first.tolist(), ends.tolist())]
                    for column, values in zip(columns, (np.full(len(first), doc), np.full(len(first), copy), first,
                                                        count, anchor, np.array(body, np.int64))):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in columns],
                    ["doc", "copy", "first", "count", "anchor", "body"])

    return docs.select("doc", "copy", "raw").mapInArrow(run, "doc long, copy long, first long, count long, anchor long, body long")


def _find_windows(contested: DataFrame, length: int) -> DataFrame:
    """A row for each window of the stretches listed per text in ``parts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                docs, copies, starts, anchors, hashes, single = [], [], [], [], [], []
                for doc, copy, raw, parts in zip(*(c.to_pylist() for c in batch.slice(at, 50).columns)):
                    for p in parts:
                        where = range(p["first"], p["first"] + p["count"])
                        docs += [doc] * len(where)
                        copies += [copy] * len(where)
                        starts += where
                        anchors += [p["anchor"]] * len(where)
                        single += [p["single"]] * len(where)
                        hashes += [_signed(xxhash.xxh3_64_intdigest(raw[s:s + length])) for s in where]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in (docs, copies, starts, anchors, hashes)),
                     pa.array(single, pa.bool_())], ["doc", "copy", "first", "anchor", "window", "single"])

    return contested.select("doc", "copy", "raw", "parts").mapInArrow(
        run, "doc long, copy long, first long, anchor long, window long, single boolean")


def _texts_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc``, ``copy``, ``raw`` and the rest of ``keys``, once per key.

    Most texts without a key are left out before the join.
    """
    spot = F.xxhash64("doc", "copy").alias("spot")
    shared = docs.sparkSession.sparkContext.broadcast(bit_set(keys.select(spot), "spot"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = batch.column(3).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(in_set(shared.value, spots))).select([0, 1, 2])

    chosen = docs.select("doc", "copy", "raw", spot).mapInArrow(choose, "doc long, copy long, raw binary")
    return chosen.join(keys, ["doc", "copy"]).dropDuplicates(["doc", "copy"])


def _repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc``, ``copy``, ``first`` and ``end`` of strings that start elsewhere, too; they may overlap."""
    found = materialize(_find_stretches(docs, length), "stretches")
    anchors = materialize(found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("body").alias("low"),
                                                      F.max("body").alias("high"))
                          .where("n > 1").select("anchor", F.expr("low = high").alias("same")), "anchors")
    shared = materialize(found.join(anchors, "anchor"), "shared_stretches")
    bodies = materialize(
        shared.where("not same").groupBy("anchor", "body")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc", "copy", "first", "count")).alias("one")), "bodies")
    copied = shared.where("not same").join(bodies.where("n > 1").select("anchor", "body"), ["anchor", "body"])
    contested = materialize(
        bodies.select("one.*", "anchor", F.expr("n = 1").alias("single")).groupBy("doc", "copy")
        .agg(F.collect_list(F.struct("first", "count", "anchor", "single")).alias("parts")), "contested")
    windows = _find_windows(_texts_of(docs, contested), length)
    twice = materialize(windows.groupBy("anchor", "window").count().where("count > 1").drop("count"),
                        "repeated_windows")
    parts = windows.where("single").join(twice, ["anchor", "window"]).withColumn("count", F.lit(1).cast("long"))
    columns = ["doc", "copy", "first", (F.col("first") + F.col("count") + length - 1).alias("end")]
    return shared.where("same").select(*columns).union(copied.select(*columns)).union(parts.select(*columns))


def _without(raw: bytes, spans: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """The bytes outside all spans, and the maximal runs removed."""
    runs: list[list[int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    edges = [0, *(edge for run in runs for edge in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(run) for run in runs]


def keyed_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id`` and bytes ``raw`` (null text: none) under a key that equal rows share."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id), F.lit(0)).alias("doc"),
                       F.xxhash64(F.col(doc_id), body).alias("copy"), body.cast("binary").alias("raw"))


def remove_repeats(keyed: DataFrame, length: int = 200) -> DataFrame:
    """The keys of the texts that lose bytes, with what is ``kept`` and the maximal ``runs`` removed.

    ``keyed`` comes from ``keyed_texts``.  A byte is removed if a string of
    ``length`` bytes that covers it also starts anywhere else, in the same
    text or another; strings are judged on the input.  Repeated rows are
    occurrences of their own, so those of ``length`` bytes lose everything.
    """
    spans = materialize(_repeated_spans(keyed, length).groupBy("doc", "copy").agg(
        F.collect_set(F.struct("first", "end")).alias("spans")), "repeated_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                made = [_without(*row) for row in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([kept for kept, _ in made], pa.binary()),
                     pa.array([[{"first": a, "end": b} for a, b in runs] for _, runs in made], runs_type)],
                    ["doc", "copy", "kept", "runs"])

    return _texts_of(keyed, spans).mapInArrow(
        cut, "doc long, copy long, kept binary, runs array<struct<first: long, end: long>>")
