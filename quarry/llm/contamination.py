"""Find documents that hold passages of benchmark items, by a prefix-filtered set join.

An item is looked for in windows of 13 consecutive words.  A document that
holds a window also holds the window's rarest shingle (five consecutive
words), at a known place, so only that one shingle per window has to be
looked up:

1. the benchmark's shingles are counted over all documents;
2. each window is filed under its rarest shingle;
3. documents are scanned for those shingles; around each one, the windows
   that place it where it belongs are candidates, and those whose fingerprint
   no benchmark window has are dropped;
4. what is left is joined with the benchmark's windows on the words themselves.

Scans look shingles up in bit sets of a fixed size, the only data sent to
every task.  They never hide a match; an enormous benchmark would only let
more candidates through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import bit_set, in_set
from quarry.llm.texts import map_texts
from quarry.llm.words import Words
from quarry.session import materialize

WINDOW = 13
SHINGLE = 5

def _windows(items: list[str]) -> list[list]:
    """Per item its windows: the words, their number, a fingerprint, and those of the shingles."""
    words, out = Words(items), []
    for first, last in zip(words.firsts, words.firsts[1:]):
        length = min(WINDOW, last - first)
        size = min(SHINGLE, length)
        at = np.arange(first, last - length + 1) if length else np.zeros(0, np.int64)
        prints = words.runs(length, at).view(np.int64)
        shingles = [words.runs(size, a + np.arange(length - size + 1)).view(np.int64).tolist() for a in at]
        out.append([{"words": words.text(a, length), "length": int(length), "print": int(p), "shingles": s}
                    for a, p, s in zip(at, prints, shingles)])
    return [out]


def _shingle_counts(docs: DataFrame, text: str, shingles: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often the shingles in a bit set occur in all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                words, found = Words(batch.column(0).slice(at, 500).to_pylist()), []
                for size in sizes:
                    prints = words.runs(size)
                    hits = np.flatnonzero(in_set(shared.value, prints))
                    found.append(prints[hits[words.within(hits, size)]])
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                                 ["shingle", "n"])

    return (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the document's words inside an occurrence of a window of
    any item, ``items`` lists the distinct ids of the items found.  An item of
    fewer than 13 words is one window; one without words is never found.
    Null and empty texts have no words.  Repeated rows are judged one by one.
    """
    sc = docs.sparkSession.sparkContext
    windows = materialize(
        map_texts(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), ["item_id"],
                  "text", "windows array<struct<words: string, length: int, print: long, shingles: array<long>>>",
                  _windows).select("item_id", F.explode("windows").alias("w")).select("item_id", "w.*"),
        "benchmark_windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    sizes = sorted({min(SHINGLE, n) for n in lengths})
    if lengths:
        shingles = windows.select("print", F.explode("shingles").alias("shingle"))
        counts = _shingle_counts(docs, text, bit_set(shingles, "shingle"), sizes)
        rarest = (shingles.distinct().join(counts, "shingle", "left").groupBy("print")
                  .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle")).alias("first")))
        # A shingle that no document holds rules its windows out.
        keys = sc.broadcast(bit_set(rarest.where("first.n > 0").select("first.shingle"), "shingle"))
        whole = sc.broadcast(bit_set(windows, "print"))

    def scan(texts: list[str]) -> list[list]:
        words = Words(texts)
        found: list[list[dict]] = [[] for _ in texts]
        near = {size: np.flatnonzero(in_set(keys.value, words.runs(size))) for size in sizes}
        for length in lengths:
            size = min(SHINGLE, length)
            places = near[size][:, None] - np.arange(length - size + 1)
            places = np.unique(places)
            places = places[words.within(places, length)]
            places = places[in_set(whole.value, words.runs(length, places))]
            for at in places.tolist():
                owner = words.owner[at]
                found[owner].append({"at": at - int(words.firsts[owner]), "length": length,
                                     "words": words.text(at, length)})
        return [np.diff(words.firsts).tolist(), found]

    scanned = materialize(
        map_texts(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"),
                              F.col(text).alias("text")), ["row", "doc_id"], "text",
                  "n_words long, found array<struct<at: int, length: int, words: string>>", scan),
        "contamination_scan")
    hits = (scanned.select("row", F.explode("found").alias("f")).select("row", "f.*")
            .join(windows.select("words", "item_id").distinct(), "words"))
    joined = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("at", "length"))).alias("spans"),
                                     F.collect_set("item_id").alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["at"] + s["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), s["at"] + s["length"] - F.greatest(done["end"], s["at"]))).alias("n")),
        lambda done: done["n"])
    return (scanned.select("row", "doc_id", "n_words").join(joined.select("row", covered.alias("n_hit"), "items"),
                                                            "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.expr("filter(array(cast(null as long)), x -> x is not null)"))
                    .alias("items")))
