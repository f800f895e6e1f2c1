"""Near-duplicate texts by SimHash fingerprints and a pigeonring filter.

A text's fingerprint has a bit for each majority among the hashes of its
word shingles.  Texts whose fingerprints differ in few bits are linked, and
linked texts form components.

Finding the links: cut the 64 bits into one segment more than the largest
allowed distance and place the segments on a ring.  For two fingerprints in
reach of each other, some segment starts a chain whose first ``l`` segments
differ in fewer than ``l`` bits in total, for every ``l``.  So the first
segment is equal and the second differs in one bit at most: fingerprints are
dealt to tasks by these two segments, once as they are and once for each
zero bit of the second turned on.  The rest of the chain condition prunes
the candidates that meet there before their whole distance is taken.

Equal fingerprints are merged before, so copies cost one row.  A group of
candidates is walked from member to member, each leaving those it reaches,
and yields at most one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.operators.components import component_roots
from quarry.session import materialize

SEED = 42
BITS = 64


def fingerprint(text: str, words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    text of fewer than ``words`` words is one shingle.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = (map(b" ".join, zip(*(found[i:] for i in range(words))))
                if len(found) > words else [b" ".join(found)])
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    total, count = np.zeros(BITS, np.int64), len(digests) // 8
    # Sums of up to 255 bits fit in a byte, which keeps the additions short.
    for at in range(0, len(digests), 8 * 255 * 256):
        bits = np.unpackbits(np.frombuffer(digests[at:at + 8 * 255 * 256], np.uint8)).reshape(-1, BITS)
        whole = len(bits) // 255 * 255
        total += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        total += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big", signed=True)


def _ring(bits: int) -> list[tuple[int, int]]:
    """Start and width of each segment for distances up to ``bits``."""
    edges = [BITS * i // (bits + 1) for i in range(bits + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _mask(start: int, width: int) -> np.uint64:
    return np.uint64(((1 << width) - 1) << start)


def _places(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys at which each fingerprint meets its candidates, with the fingerprint."""
    ring, keys, owners = _ring(bits), [], []
    for i, (start, width) in enumerate(ring):
        after, long = ring[(i + 1) % len(ring)]
        base = prints & (_mask(start, width) | _mask(after, long))
        for bit in [None, *range(after, after + long)]:
            if bit is None:
                chosen, value = prints, base
            else:
                off = prints & np.uint64(1 << bit) == 0
                chosen, value = prints[off], base[off] | np.uint64(1 << bit)
            # Odd factor and ring position: keys of different positions stay apart.
            keys.append(value * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i))
            owners.append(chosen)
    return np.concatenate(keys), np.concatenate(owners)


def _near(one: np.ndarray, other: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs differ in at most ``bits`` bits, asked only where a chain holds."""
    apart, ring = one ^ other, _ring(bits)
    counts = [np.bitwise_count(apart & _mask(*part)).astype(np.int64) for part in ring]
    chained = np.zeros(len(apart), bool)
    for i in range(len(ring)):
        total, holds = 0, np.ones(len(apart), bool)
        for step in range(len(ring)):
            total = total + counts[(i + step) % len(ring)]
            holds &= total <= step
        chained |= holds
    chained[chained] = np.bitwise_count(apart[chained]) <= bits
    return chained


def _walk(prints: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join each connected part of one group, one for each member reached."""
    links, left = [], prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = _near(np.full(len(left), at), left, bits)
            reached, left = left[close], left[~close]
            links.append((np.full(len(reached), at), reached))
            queue.extend(reached)
    return links


def _links(keys: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of equal key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    small = np.repeat(sizes <= 8, sizes)
    for lag in range(1, 8):
        first = np.flatnonzero(small[:-lag] & (keys[lag:] == keys[:-lag]))
        if not len(first):
            break
        near = first[_near(prints[first], prints[first + lag], bits)]
        found.append((prints[near], prints[near + lag]))
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        found += _walk(np.unique(prints[start:start + size]), bits)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(side) for side in zip(*found))


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` joining distinct values of ``fingerprint`` up to ``bits`` bits apart.

    Members of a connected part may be joined through others rather than
    directly; the components are those of all pairs in reach.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(values), 20_000):
                keys, owners = _places(values[at:at + 20_000], bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)),
                                                  pa.array(owners.view(np.int64))], ["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys = held = np.zeros(0, np.uint64)
        for batch in _ended(batches):
            if batch is not None:
                keys = np.r_[held_keys, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)]
                prints = np.r_[held, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
                # The last key may go on in the next batch.
                cut = int(np.argmax(keys == keys[-1])) if len(keys) else 0
            else:
                keys, prints, cut = held_keys, held, len(held)
            held_keys, held = keys[cut:], prints[cut:]
            if cut > 1:
                one, other = _links(keys[:cut], prints[:cut], bits)
                yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)),
                                                  pa.array(other.view(np.int64))], ["a", "b"])

    dealt = prints.select("fingerprint").distinct().mapInArrow(deal, "key long, print long")
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(meet, "a long, b long").distinct())


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def simhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       words: int = 4, bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach from the row, its own
    included.  Null and wordless texts have fingerprint 0 and link like any
    other; rows with a null id never name a component unless no other row is
    in it.  Repeated rows are kept and share their component.
    """
    prints = materialize(map_texts(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                   ["doc_id"], "text", "fingerprint long",
                                   lambda texts: [[fingerprint(t, words) for t in texts]]), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    if bits > 0:
        roots = component_roots(fingerprint_links(prints, bits)).withColumnRenamed("node", "fingerprint")
        groups = groups.join(roots, "fingerprint", "left")
    else:
        groups = groups.withColumn("root", F.lit(None).cast("long"))
    groups = materialize(groups.withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint_groups")
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
