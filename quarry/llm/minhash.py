"""Near-duplicate texts by Jaccard similarity, with circulant MinHash signatures.

A text is the set of its word shingles.  One permutation of the shingles'
hashes spreads them over a circle of 32-bit places; a second one, turned by
one place for each coordinate, gives all coordinates of the signature: the
smallest value it takes over the set.  Sets that agree in one band of
coordinates become candidates.

Equal sets are merged before, so copies cost one row.  Candidates are not
compared all with all.  First every set is held against the leader of a band
it is in: the set that meets most others, which is near the source that
copies were made from.  Sets linked that way form groups.  Only sets of bands that still
hold different groups are then compared with each other, by what tells them
from their common source: only those are paired that have one of the rarest of
these differences in common.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import bit_set, in_set
from quarry.llm.texts import map_texts
from quarry.operators.components import component_roots
from quarry.operators.skew import hot_shares, salted_join
from quarry.session import materialize

# Sets with a similarity of 0.8 share no band with a chance of 3 in 10 million.
BANDS, ROWS = 21, 3
# The last coordinate is in no band.
COORDINATES = 64
# Most of the lowest bits of two signatures that may differ: 6 do on average at a similarity of 0.8.
MOST_APART = 24
# A leader's members are compared in at most so many tasks.
SHARES = 16
# Times that each band names a new leader before the rest is compared.
LEADERS = 2
# Shingles that a task holds of each of two blocks of sets, each set counting as at least BLOCK_ROW.
BLOCK_SIZE, BLOCK_ROW = 1 << 18, 128
# Sets are told apart by their differences from a source with so many hundredths of the union in common.
NEAR = 50
# Places, a multiple of 64, whose parities bound how much two sets differ.
PARITY = 1024
# Stands for the source of sets that are compared whole.
NO_SOURCE = -1

_SPREAD = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
_TURNED = np.uint32(0xC2B2AE35), np.uint32(0x27D4EB2F), np.uint32(0x165667B1)
_BLOCK = 1 << 15


def shingle_set(text: str, words: int = 4) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of ``words`` words.

    Words are what ASCII white space separates, with A-Z in lower case.  A
    text of fewer words is one shingle, a text without words none.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    shingles = (map(b" ".join, zip(*(found[i:] for i in range(words))))
                if len(found) > words else [b" ".join(found)])
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(0))), np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of coordinates for each set; sets must not be empty."""
    made = np.empty((len(sets), COORDINATES), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= _BLOCK):
            size += len(sets[last])
            last += 1
        places = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        places *= _SPREAD[0]
        places ^= places >> np.uint32(16)
        places *= _SPREAD[1]
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        value, moved = np.empty_like(places), np.empty_like(places)
        for turn in range(COORDINATES):
            np.add(places, np.uint32(turn), out=value)
            for factor, shift in zip(_TURNED, (16, 15, 0)):
                np.multiply(value, factor, out=value)
                if shift:
                    np.right_shift(value, np.uint32(shift), out=moved)
                    np.bitwise_xor(value, moved, out=value)
            made[first:last, turn] = np.minimum.reduceat(value, starts)
        first = last
    return made


def _print(shingles: np.ndarray) -> str | None:
    """A 128-bit digest of a set; None for the empty one."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def _describe(texts: list[str], words: int) -> list[list]:
    """Size, digest, bands and lowest bits of the signature for the set of each text."""
    sets = [shingle_set(t, words) for t in texts]
    full = [i for i, s in enumerate(sets) if len(s)]
    bands, low = [None] * len(sets), [None] * len(sets)
    if full:
        made = signatures([sets[i] for i in full])
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
        for row in range(ROWS):
            keys = (keys ^ made[:, row:BANDS * ROWS:ROWS]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        bits = np.packbits(made.astype(np.uint8) & 1, axis=1).view(np.int64).ravel().tolist()
        for at, keys_of_one, bits_of_one in zip(full, keys.view(np.int64), bits):
            bands[at], low[at] = keys_of_one, bits_of_one
    return [[len(s) for s in sets], [_print(s) for s in sets], bands, low]


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures leave room for the similarity asked for."""
    sizes = [F.col(f"{s}.size") for s in (a, b)]
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & (F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low"))) <= MOST_APART))


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY`` places, whether an odd number of shingles falls there.

    Two sets differ in at least as many shingles as in places.
    """
    places = np.bincount((shingles % np.uint64(PARITY)).astype(np.int64), minlength=PARITY)
    return np.packbits((places & 1).astype(np.uint8)).view(np.int64)


def _full_sets(rows: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """``(set_id, shingles, parity)`` for the sets in ``chosen``, each made again from one of its texts.

    A bit set of fixed size tells the tasks which texts to read, so the other
    texts are not shuffled.  Texts that it lets through by mistake are dropped.
    """
    bits = rows.sparkSession.sparkContext.broadcast(bit_set(chosen, "row_hash"))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = in_set(bits.value, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            for at in np.array_split(np.flatnonzero(wanted), wanted.sum() // 500 + 1):
                sets = [shingle_set(t, words) for t in batch.column(1).take(pa.array(at)).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([_print(s) for s in sets], pa.string()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary()),
                                                  pa.array([_parity(s) for s in sets], pa.list_(pa.int64()))],
                                                 ["print", "shingles", "parity"])

    made = rows.where("text is not null").select("row_hash", "text").mapInArrow(
        make, "print string, shingles binary, parity array<long>")
    return materialize(made.join(chosen.select("print", "set_id"), "print").dropDuplicates(["set_id"])
                       .select("set_id", "shingles", "parity"), "shingle_sets")


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` hundredths of their union in common."""
    at = np.searchsorted(one, other)
    common = int((one[np.minimum(at, len(one) - 1)] == other).sum())
    return 100 * common >= percent * (len(one) + len(other) - common)


def _beside_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``(a, share, b, shingles)`` with the set ``a``, then all sets ``b`` that ``pairs`` hold against it.

    The set ``a`` has no ``b``.  It travels once for each task that compares it, the set ``b`` once for each pair.
    """
    pairs = materialize(pairs.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES)).cast("int")), "pairs")
    named = [sets.select(F.col("set_id").alias(side), "shingles") for side in ("a", "b")]
    leaders = pairs.select("a", "share").distinct().join(named[0], "a").select(
        "a", "share", F.lit(None).cast("long").alias("b"), "shingles")
    members = salted_join(pairs, named[1], "b").select("a", "share", "b", "shingles")
    return (leaders.unionByName(members).repartition("a", "share")
            .sortWithinPartitions("a", "share", F.asc_nulls_first("b")))


def _held_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """``a``, ``b`` and their sets for the pairs in each batch of ``_beside_leaders``."""
    held = np.zeros(0, np.uint64)
    for batch in batches:
        found = []
        for a, b, raw in zip(*(batch.column(i) for i in (0, 2, 3))):
            shingles = np.frombuffer(raw.as_buffer(), np.uint64)
            if b.is_valid:
                found.append((a.as_py(), b.as_py(), held, shingles))
            else:
                held = shingles.copy()
        yield found


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have at least ``percent`` hundredths of their union in common."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held_pairs(batches):
            found = [(a, b) for a, b, one, other in held if _similar(one, other, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)],
                                             ["a", "b"])

    return _beside_leaders(pairs, sets).mapInArrow(compare, "a long, b long").distinct()


def _in_blocks(homes: DataFrame) -> DataFrame:
    """``homes`` with a ``block`` for each set.

    Sets with the same home are dealt into blocks of their own, of bounded
    size, so that most pairs lie within few pairs of blocks.
    """
    blocks = homes.groupBy("home").agg(
        F.ceil(F.sum(F.greatest("one.size", F.lit(BLOCK_ROW))) / BLOCK_SIZE).alias("blocks"))
    return salted_join(homes, blocks, "home").select(
        "set_id", "root", "one", "parity", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "blocks")).alias("block"))


def _differences(members: DataFrame, homes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, source, elements)``: what tells each set from the sources of its bands.

    The source of a band is the home of its lead.  ``elements`` are the
    shingles that only one of set and source has.  A set with too little of a
    source in it has a row with all its shingles and ``NO_SOURCE``.  Two
    similar sets of a band have a row with the same source: distances to it
    differ by no more than the distance between the two, and sets within that
    reach of the border have both rows.
    """
    leads = homes.select(F.col("set_id").alias("lead"), F.col("home").alias("a"))
    pairs = salted_join(members.select("lead", "set_id").distinct(), leads, "lead").select(
        "a", F.col("set_id").alias("b")).distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held_pairs(batches):
            rows = []
            for source, set_id, one, other in held:
                apart = np.setxor1d(one, other, assume_unique=True)
                union = (len(one) + len(other) + len(apart)) // 2
                if 100 * len(apart) <= (100 - NEAR) * union:
                    rows.append((set_id, source, apart.tobytes()))
                if 100 * len(apart) > (percent - NEAR) * union:
                    rows.append((set_id, NO_SOURCE, None))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
                ["set_id", "source", "elements"])

    found = materialize(_beside_leaders(pairs, sets).mapInArrow(
        compare, "set_id long, source long, elements binary"), "differences")
    whole = found.where(F.col("source") == NO_SOURCE).select("set_id", "source").distinct().join(
        sets.select("set_id", "shingles"), "set_id")
    return found.where(F.col("source") != NO_SOURCE).union(whole)


def _pairs_apart(differences: DataFrame, blocks: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)``, and pairs ``(a, b, cell)`` from different groups that leave room for one.

    ``cell`` is the same for all pairs from the same two blocks.

    Sets are similar when their differences from one source are: few shingles
    may be in one difference only, at most a share of both sets' sizes.  What
    a set has left of its own share is its ``room``.  If two sets have room
    for both differences, they are linked whatever these hold.  All such sets
    are linked to the one with most room.  Others must have some of
    their differences in common, and so one of the rarest.  Copies changed in
    different places meet nearly no other.
    """
    share = 100 + percent
    parts = differences.withColumn("n", (F.length("elements") / 8).cast("long")).join(blocks, "set_id").withColumn(
        "room", (100 - percent) * F.col("one.size") - share * F.col("n"))
    best = parts.groupBy("source").agg(F.max(F.struct("room", "set_id", "root")).alias("best"))
    linked = F.col("room") + F.col("best.room") >= 0
    parts = materialize(salted_join(parts, best, "source").withColumn("linked", linked), "parts")
    links = parts.where(F.col("linked") & (F.col("root") != F.col("best.root"))).select(
        F.col("best.set_id").alias("a"), F.col("set_id").alias("b"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for set_id, source, raw in zip(*(batch.column(i).to_pylist() for i in (0, 1)), batch.column(2)):
                elements = np.frombuffer(raw.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(elements), i)) for i in (set_id, source)] + [pa.array(elements)],
                    ["set_id", "source", "element"])

    elements = parts.select("set_id", "source", "elements").mapInArrow(
        spread, "set_id long, source long, element long")
    common = elements.groupBy("source", "element").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    of_set = Window.partitionBy("set_id", "source")
    root = F.when(F.col("linked"), F.col("best.root")).otherwise(F.col("root"))
    # Most room of a set in another group: those with more are linked to the best.
    other = F.when(F.col("root") == F.col("best.root"), F.least("best.room", -F.col("best.room") - 1)).otherwise(
        F.col("best.room"))
    # Elements that no other set has come first; they are counted, not joined.
    rare = materialize(
        elements.join(common, ["source", "element"])
        .select("set_id", "source", "element", F.row_number().over(of_set.orderBy("n_sets", "element")).alias("place"),
                F.count("*").over(of_set).alias("n_common"))
        .join(parts.drop("elements").withColumn("root", root).withColumn("other", other), ["set_id", "source"])
        .withColumn("place", F.col("place") + F.col("n") - F.col("n_common"))
        .withColumn("rest", F.col("n") - F.col("place"))
        .where((F.col("place") - 1) * F.when(F.col("source") == NO_SOURCE, 100).otherwise(percent)
               <= (100 - percent) * F.col("one.size"))
        .where(2 * share * (F.col("rest") + 1) >= -F.col("room") - F.col("other"))
        .select("set_id", "source", "element", "rest", "room", "root", "one", "block", "parity"), "rare_elements")
    # The set with more room needs fewer of its elements looked at.
    nearer = rare.where(share * (F.col("rest") + 1) >= -F.col("room")).alias("x")
    least_apart = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY // 64)),
                      F.lit(0))
    pairs = nearer.join(rare.alias("y"), (
        (F.col("x.source") == F.col("y.source")) & (F.col("x.element") == F.col("y.element"))
        & (F.col("x.root") != F.col("y.root"))
        & (F.struct("x.room", "x.set_id") > F.struct("y.room", "y.set_id"))
        # True of the first element that two similar sets have in common: all others come after it.
        & (2 * share * (1 + F.least("x.rest", "y.rest")) >= -F.col("x.room") - F.col("y.room"))
        & (share * least_apart <= (100 - percent) * (F.col("x.one.size") + F.col("y.one.size")))
        & _may_link("x.one", "y.one", percent))).select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"),
        F.xxhash64(F.least("x.block", "y.block"), F.greatest("x.block", "y.block")).alias("cell")).distinct()
    return links, pairs


def _confirmed_in_cells(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """As ``_confirmed``, but every set travels once for each cell it has pairs in."""
    pairs = materialize(pairs, "pairs")
    held = (pairs.select(F.col("cell").alias("held_in"), F.explode(F.array("a", "b")).alias("set_id")).distinct()
            .join(sets.select("set_id", "shingles"), "set_id"))

    def compare(asked: pa.Table, members: pa.Table) -> pa.Table:
        found = {i: np.frombuffer(raw.as_buffer(), np.uint64)
                 for i, raw in zip(members["set_id"].to_pylist(), members["shingles"])}
        kept = [_similar(found[a], found[b], percent)
                for a, b in zip(asked["a"].to_pylist(), asked["b"].to_pylist())]
        return asked.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.groupBy("cell").cogroup(held.groupBy("held_in")).applyInArrow(compare, "a long, b long")


def minhash_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       words: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Texts are linked when their sets have at least ``percent`` hundredths of
    their union in common; 80 is the least the bands are made for.
    ``component_id`` is the smallest id that links reach from the row, its own
    included.  Null and wordless texts have an empty set and link with
    nothing.  Rows with a null id never name a component unless no other row
    is in it.  Repeated rows are kept and share their component.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(doc_id, text).alias("row_hash"))
    signed = materialize(map_texts(rows, ["doc_id", "row_hash"], "text",
                                   "n_shingles long, print string, bands array<long>, low long",
                                   lambda texts: _describe(texts, words)), "signatures")
    # One row for all copies of a set; the number it gets here is stored with it.
    unique = materialize(signed.where("print is not null").dropDuplicates(["print"]).select(
        F.monotonically_increasing_id().alias("set_id"), "print", "row_hash", "bands",
        F.struct(F.col("n_shingles").alias("size"), "low").alias("one")), "sets")
    bands = unique.select("set_id", F.explode("bands").alias("band"))
    met = materialize(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared_bands")
    hot = hot_shares(met, "band", "n", BANDS * unique.count())
    shared = salted_join(bands, met, "band", hot=hot)
    met_sets = shared.groupBy("set_id").agg(F.sum("n").alias("meets")).join(unique.select("set_id", "one"), "set_id")
    candidates = materialize(shared.drop("n").join(met_sets, "set_id"), "candidates")
    sets = _full_sets(rows, unique.join(candidates, "set_id", "left_semi"), words)

    links = roots = None
    for turn in range(LEADERS + 1):
        grouped = (candidates.withColumn("root", F.lit(None).cast("long")) if roots is None
                   else candidates.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left"))
        grouped = grouped.withColumn("alone", F.col("root").isNull()).withColumn("root", F.coalesce("root", "set_id"))
        apart = grouped.groupBy("band").agg(
            F.min("root").alias("least"), F.max("root").alias("most"),
            F.max(F.struct("alone", "meets", "set_id", "one", "root")).alias("lead"),
            F.max(F.struct("meets", "set_id")).alias("central")).where(
            "least <> most")
        if turn < LEADERS:
            pairs = (salted_join(grouped, apart.select("band", "lead"), "band", hot=hot)
                     .where(F.col("root") != F.col("lead.root")).where(_may_link("one", "lead.one", percent))
                     .groupBy("set_id", F.col("lead.set_id").alias("leader")).count()
                     .groupBy("set_id").agg(F.max(F.struct("count", "leader")).alias("best"))
                     .select(F.col("best.leader").alias("a"), F.col("set_id").alias("b")))
        else:
            members = materialize(salted_join(grouped, apart.select("band", F.col("central.set_id").alias("lead")),
                                              "band", hot=hot).select("set_id", "root", "one", "lead"), "members")
            homes = materialize(members.groupBy("set_id", "root", "one", "lead").count()
                                .groupBy("set_id", "root", "one").agg(
                F.max(F.struct("count", "lead"))["lead"].alias("home"))
                                .join(sets.select("set_id", "parity"), "set_id"), "open_sets")
            certain, pairs = _pairs_apart(_differences(members, homes, sets, percent),
                                          materialize(_in_blocks(homes), "blocks"), percent)
        found = materialize(_confirmed(pairs, sets, percent) if turn < LEADERS
                            else _confirmed_in_cells(pairs, sets, percent).union(certain), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = component_roots(links)

    groups = signed.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("first_id")).join(
        unique.select("print", F.col("set_id").alias("node")), "print")
    groups = groups.join(roots, "node", "left") if roots is not None else groups.withColumn("root", F.col("node"))
    groups = materialize(groups.withColumn("root", F.coalesce("root", "node")), "set_groups")
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(least, "root").select("print", "component_id")
    return salted_join(signed.select("doc_id", "n_shingles", "print"), named, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(
            F.col("component_id")).alias("component_id"))
