"""Prefixes that conversations share, as a tree of turns.

Each conversation is a path from the root; conversations with the same first
turns share that part.  A prefix is known by a digest of its turns.  A
count-min sketch of the digests is made first.  Where it estimates one
conversation, the prefix is in no other, and its node is given out at once.
Only prefixes that may be shared are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from quarry.llm.hashing import bit_set, in_set
from quarry.operators.running import running
from quarry.operators.skew import salted_join
from quarry.session import materialize

NOBODY = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth, from 0, with digests of the prefix and of the one above."""
    lengths = turns.groupBy("conv").agg(F.count("*").alias("length"))
    known = conversations.join(lengths, "conv", "left").select("conv", F.coalesce("length", F.lit(0)).alias("length"))
    known = materialize(known, "conversations")
    numbered = running(turns.withColumn("one", F.lit(1).cast("long")), "conv",
                       [F.asc_nulls_first("turn"), F.col("role"), F.col("h1"), F.col("h2")], {"depth": ("sum", "one")})
    digests = running(numbered.select("conv", "depth", "chars", F.xxhash64("depth", "h1", "h2").alias("x"),
                                      F.xxhash64("h2", "depth", "h1").alias("y")),
                      "conv", [F.col("depth")], {"px": ("xor", "x"), "py": ("xor", "y")})
    below = salted_join(digests, known, "conv").select(
        "conv", "depth", "length", "chars", "px", "py", F.col("px").bitwiseXOR(F.col("x")).alias("ux"),
        F.col("py").bitwiseXOR(F.col("y")).alias("uy"))
    none = F.lit(0).cast("long")
    top = known.select("conv", none.alias("depth"), "length", none.alias("chars"), none.alias("px"), none.alias("py"),
                       none.alias("ux"), none.alias("uy"))
    return materialize(below.unionByName(top), "prefixes")


def _screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``shared`` and ``up_shared``: whether it and the one above may be in other conversations.

    The sketch has two rows of 64 million cells, each of which only tells
    whether it was hit more than once.
    """
    def row(digest: str):
        cells = prefixes.groupBy(F.shiftrightunsigned(digest, 44), F.col(digest).bitwiseAND(F.lit(63))).agg(
            F.min(digest).alias("digest"), F.count("*").alias("n"))
        return prefixes.sparkSession.sparkContext.broadcast(bit_set(cells.where("n > 1"), "digest"))

    sketch = row("px"), row("py")
    schema = StructType([*prefixes.schema.fields, StructField("shared", BooleanType()),
                         StructField("up_shared", BooleanType())])
    arrow = to_arrow_schema(schema)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, up_x, up_y = (batch.column(c).to_numpy(zero_copy_only=False).view("u8") for c in ("px", "py", "ux", "uy"))
            one, other = (bits.value for bits in sketch)
            marks = in_set(one, x) & in_set(other, y), in_set(one, up_x) & in_set(other, up_y)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, marks)], schema=arrow)

    return prefixes.mapInArrow(estimate, schema)


def _ends(members: DataFrame) -> DataFrame:
    """For each ``node`` the SHA-256 of its ``conv`` values, ascending and joined by commas, taken in passing."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if at != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256(str(conv).encode())
                else:
                    state.update(f",{conv}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["node", "ends"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (node, state.hexdigest())], ["node", "ends"])

    return (members.select("node", "conv").repartition("node").sortWithinPartitions("node", "conv")
            .mapInArrow(digest, "node string, ends string"))


def _name(x: str, y: str) -> Column:
    return F.concat_ws(":", x, y)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each different sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that starts with it, ``depth`` its
    number of turns and ``parent_conv_id`` the ``conv_id`` of the sequence
    without its last turn.  ``n_convs`` conversations start with it,
    ``n_children`` sequences continue it by one turn, and ``n_leaves`` sequences
    from it on are continued by none.  ``saved_tokens`` is what storing shared
    turns once saves from it on, in characters.  ``ends_sha256`` is a digest of
    the conversations that end there.

    Null roles and texts are empty.  Turns follow ``turn``, nulls first; those
    of one number follow their role and then a digest of their text.  Rows
    without a conversation are left out.  ``conversations`` may name further
    ones, which have no turns.  Without any conversation there is no row.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), said[0].alias("role"),
        F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit("turn"), *said).alias("h2"),
        F.length(said[1]).cast("long").alias("chars"))
    known = rows.select("conv")
    if conversations is not None:
        known = known.union(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long")))
    marked = materialize(_screened(_prefixes(rows, known.distinct())), "screened")

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    itself = F.when(F.col("depth") == F.col("length"), F.sha2(F.col("conv").cast("string"), 256)).otherwise(NOBODY)
    single = marked.where("not shared").select(
        F.col("conv").alias("conv_id"), "depth", F.col("conv").alias("parent_conv_id"), one.alias("n_convs"),
        F.when(F.col("length") > F.col("depth"), one).otherwise(none).alias("n_children"), one.alias("n_leaves"),
        none.alias("saved_tokens"), itself.alias("ends_sha256"), "up_shared", _name("ux", "uy").alias("up"))
    tails = single.where("not up_shared or depth = 0").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    first = single.where("up_shared and depth > 0")

    shared = marked.where("shared").select("conv", "depth", "length", "chars", _name("px", "py").alias("node"),
                                           F.when(F.col("depth") > 0, _name("ux", "uy")).alias("up"))
    nodes = materialize(shared.groupBy("node").agg(
        F.min("conv").alias("owner"), F.count("*").alias("n"), F.max("length").alias("longest"),
        F.max("depth").alias("depth"), F.max("up").alias("up")), "shared_prefixes")
    # The smallest conversation of a node speaks for it, so that each node counts once in the sums below.
    spoken = salted_join(shared, nodes.select("node", "owner", "n", "longest"), "node").select(
        "conv", "depth", "node", F.when(F.col("conv") == F.col("owner"), (F.col("n") - 1) * F.col("chars")).alias("saved"),
        F.expr("cast(conv = owner and depth = longest as long)").alias("leaf"))
    ended = marked.where("not shared and depth = length").select(
        "conv", "depth", F.lit(None).cast("string").alias("node"), none.alias("saved"), one.alias("leaf"))
    sums = (running(spoken.unionByName(ended), "conv", [F.desc("depth")],
                    {"saved_below": ("sum", "saved"), "leaves_below": ("sum", "leaf")})
            .where("node is not null").groupBy("node")
            .agg(F.sum("saved_below").alias("saved_tokens"), F.sum("leaves_below").alias("n_leaves")))
    children = nodes.select("up").union(first.select("up")).where("up is not null").groupBy(
        F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    counted = (nodes.join(sums, "node").join(children, "node", "left")
               .join(_ends(shared.where("depth = length")), "node", "left")
               .select(F.col("owner").alias("conv_id"), "depth", F.col("n").alias("n_convs"),
                       F.coalesce("n_children", none).alias("n_children"), "n_leaves", "saved_tokens",
                       F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"), "up"))
    above = nodes.select(F.col("node").alias("up"), F.col("owner").alias("parent_conv_id"))
    waiting = counted.unionByName(first.drop("parent_conv_id", "up_shared"))
    names = tails.drop("up", "up_shared").columns
    return salted_join(waiting, above, "up", "left").select(names).union(tails.select(names))
