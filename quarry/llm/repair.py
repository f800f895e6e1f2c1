"""Repair the structure of conversations with the fewest and cheapest edits.

A whole conversation is nothing, or an optional system turn followed by
user and assistant turns in pairs.  Every way to bring the rest of a
conversation into that form is an item; an edit derives an item from the one
behind it.  An agenda gives out items from the lightest on, by cost and then
by the letters of the edits, so an item is final when it is first taken, and
the search ends with the item for the whole conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import running
from quarry.session import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = START, ASSISTANT
LEGAL = {"su", "ua", "au"}
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _next(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def _kept(state: int, role: str) -> int | None:
    """The state after a turn with this initial, or None where it may not stand."""
    if state == START and role == "s":
        return SYSTEM
    return _next(state) if role == ("a" if state == USER else "u") else None


@lru_cache(maxsize=10_000)
def lightest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Least cost and the letters of its edits, the first in the alphabet among equals.

    ``roles`` holds the initial of each turn.  ``faults`` marks turns that must
    go with ``b`` or ``d``, and those cut short with ``t``.  Items of one cost
    are taken from the end of the conversation on.  Each letter leads from an
    item to one other, so its first letter orders the ways to make an item.
    """
    size = len(roles)
    final: dict[tuple[int, int], str] = {}
    agenda = [(0, 0, "", size, state) for state in WHOLE]
    while True:
        cost, done, letter, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final[at, state] = letter
        if (at, state) == (0, START):
            break
        for before in range(4):
            if _next(before) == state:
                heapq.heappush(agenda, (cost + COSTS[INSERT], done, INSERT, at, before))
            if at == 0:
                continue
            role, fault = roles[at - 1], faults[at - 1]
            if before == state:
                heapq.heappush(agenda, (cost + COSTS[DELETE], done + 1, DELETE, at - 1, before))
            if fault in "bd":
                continue
            extra = TRUNCATED_COST if fault == "t" else 0
            if _kept(before, role) == state:
                heapq.heappush(agenda, (cost + COSTS[KEEP] + extra, done + 1, KEEP, at - 1, before))
            if _next(before) == state:
                heapq.heappush(agenda, (cost + COSTS[REROLE] + extra, done + 1, REROLE, at - 1, before))
    letters, at, state = [], 0, START
    while letter := final[at, state]:
        letters.append(letter)
        if letter == KEEP:
            state = _kept(state, roles[at])
        elif letter != DELETE:
            state = _next(state)
        at += letter != INSERT
    return cost, "".join(letters)


class _Conversation:
    """What the search needs of a conversation: two letters for each turn, and counts."""

    def __init__(self, conv: int):
        self.conv, self.roles, self.faults = conv, bytearray(), bytearray()
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, role: str, fault: str) -> None:
        self.roles += (role if role and role in "sua" else "-").encode()
        self.faults += fault.encode()
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        roles, faults = self.roles.decode(), self.faults.decode()
        cost, audit = lightest_edits(roles, faults)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *(faults.count(f) for f in "bdt"),
                sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), cost, audit)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and edits of each conversation, whose turns come one after the other."""
    names = ["conv", *_COUNTS, "audit"]
    types = [*[pa.int64()] * 7, pa.string()]

    def made(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], names)

    here = None
    for batch in batches:
        done = []
        for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if here is None or here.conv != conv:
                if here:
                    done.append(here.row())
                here = _Conversation(conv)
            here.add(turn, role, fault)
        yield made(done)
    if here:
        yield made([here.row()])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each repaired conversation, taken while its turns pass; the edits come before them."""
    def write(role: str, text: str) -> None:
        nonlocal empty
        digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
        empty = False

    def insert() -> None:
        nonlocal at, state
        while audit[at:at + 1] == INSERT:
            write("assistant" if state == USER else "user", "")
            at, state = at + 1, _next(state)

    here = None
    for batch in batches:
        done = []
        for conv, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                if here is not None:
                    insert()
                    done.append((here, digest.hexdigest()))
                here, audit, at, state, empty, digest = conv, edits, 0, START, True, hashlib.sha256()
                continue
            insert()
            if audit[at] == KEEP:
                write(role, text)
                state = _kept(state, role[:1])
            elif audit[at] == REROLE:
                write("assistant" if state == USER else "user", text)
                state = _next(state)
            at += 1
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()),
                                          pa.array([d[1] for d in done], pa.string())], ["conv", "digest"])
    if here is not None:
        insert()
        yield pa.RecordBatch.from_arrays([pa.array([here]), pa.array([digest.hexdigest()])], ["conv", "digest"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text for each conversation.

    A turn has one fault at most: it is ``blank``, a ``duplicate`` of an
    earlier one, or ``truncated``, which is to say without a mark at its end.
    ``gaps`` counts turn numbers left out and ``illegal`` neighbours whose roles
    may not follow each other.  ``audit`` has a letter for each edit: keep,
    rerole, delete, insert an empty turn.  Blank and duplicate turns go.
    ``repaired_sha256`` is taken over ``role:text`` lines.

    Null roles and texts are empty.  Turns follow ``turn``, nulls first; those
    of one number follow their role and then a digest of their text.  Rows
    without a conversation are left out.  ``conversations`` may name further
    ones, which have no turns: they have no faults and need no edit.
    """
    rows = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("*", F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role").alias("h2"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("h1"), F.col("h2")]
    seen = running(rows.select("conv", "turn", "role", "h1", "h2", F.struct("conv", "role", "h1", "h2").alias("said"),
                               F.lit(1).cast("long").alias("one"),
                               (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
                               F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended")),
                   "said", order[:1], {"times": ("sum", "one")})
    fault = F.when(F.col("blank"), "b").when(F.col("times") > 1, "d").when(~F.col("ended"), "t").otherwise("-")
    plans = materialize(
        seen.withColumn("fault", fault).repartition("conv").sortWithinPartitions("conv", *order)
        .select("conv", "turn", F.substring("role", 1, 1).alias("role"), "fault")
        .mapInArrow(_plan, "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                           "cost long, audit string"), "edits")
    nothing = {c: F.lit(None).cast(t) for c, t in rows.drop("conv").dtypes}
    digests = (rows.withColumn("audit", F.lit(None).cast("string"))
               .unionByName(plans.select("conv", "audit").withColumns(nothing))
               .repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *order)
               .select("conv", "audit", "role", "text").mapInArrow(_digests, "conv long, digest string"))
    known = plans.select("conv")
    if conversations is not None:
        known = known.union(conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long"))).distinct()
    return known.join(plans, "conv", "left").join(digests, "conv", "left").select(
        F.col("conv").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
