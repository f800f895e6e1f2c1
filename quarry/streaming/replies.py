"""For each request of one stream, the first reply with its key in another, found while both arrive.

Time is cut into slots as long as a reply may take, so a request finds its
reply in its own slot or the next.  Spark gathers the records of each key and
pair of slots: that deals the records of a busy key over many tasks, and a
pair is forgotten once no record of its time can arrive any more.  Answers
are looked up for many keys at once.  A late reply may be earlier than the one
found before; the changelog then gets the new answer.  Answers only ever get
earlier, so redelivered records, batches that run again and any order of
arrival lead to the same final state.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.sessions import JSON
from quarry.streaming.topics import DRAIN, RECORD_ID, start_changes

LIMIT_SECONDS = 10 * 60
# How far behind the newest record one may be and still count.
DELAY = "8 days"
FOUND = "msg_key string, topic string, partition_id int, stream_offset long, asked long, replied long"
VALUE = "topic string, partition_id int, stream_offset long, requested_at timestamp, replied_at timestamp"
NONE = np.iinfo(np.int64).max


def first_after(group: np.ndarray, asked: np.ndarray, reply_group: np.ndarray, replies: np.ndarray,
                limit: int) -> np.ndarray:
    """The first of its group's ``replies`` from each time in ``asked`` on, ``NONE`` if it takes over ``limit``."""
    # At equal times requests are sorted first: a reply answers those of its own time.
    groups, times = np.concatenate([group, reply_group]), np.concatenate([asked, replies])
    is_reply = np.arange(len(times)) >= len(asked)
    order = np.lexsort((is_reply, times, groups))
    places = np.where(is_reply[order], np.arange(len(order)), len(order))
    after = np.minimum.accumulate(places[::-1])[::-1]
    at = np.append(order, -1)[after]
    found = np.full(len(times), NONE)
    meets = (at >= 0) & (groups[at] == groups[order])
    meets[meets] = times[at[meets]] - times[order[meets]] <= limit
    found[order[meets]] = times[at[meets]]
    return found[:len(asked)]


def reply_changes(requests: DataFrame, replies: DataFrame, limit_seconds: int = LIMIT_SECONDS,
                  delay: str = DELAY) -> DataFrame:
    """New requests and new answers; ``replied`` is null as long as there is none.

    Both streams hold records with ``msg_key`` and ``ts``.  Requests without
    a key are left out.
    """
    limit = limit_seconds * 1_000_000
    size = max(limit, 1_000_000)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("records")
            group = pc.list_parent_indices(lists).to_numpy()
            every = pa.Table.from_struct_array(lists.flatten())
            at, reply, fresh = (every[c].to_numpy() for c in ("at", "reply", "arrived"))
            fresh = fresh == batch.column("now").to_numpy()[group]
            asking, old = ~reply, reply & ~fresh
            asked = group[asking], at[asking]
            replied = first_after(*asked, group[reply], at[reply], limit)
            changed = fresh[asking] | (replied != first_after(*asked, group[old], at[old], limit))
            rows = np.flatnonzero(asking)[changed]
            found = replied[changed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("msg_key").take(pa.array(group[rows])),
                 *(every[c].take(pa.array(rows)).combine_chunks() for c in (*RECORD_ID, "at")),
                 pa.array(found, mask=found == NONE)], ["msg_key", *RECORD_ID, "asked", "replied"])

    def records(stream: DataFrame, reply: bool) -> DataFrame:
        # Replies count by their time alone.
        named = [(F.lit(None).cast(stream.schema[c].dataType) if reply else F.col(c)).alias(c) for c in RECORD_ID]
        return stream.where("msg_key is not null").select(
            "msg_key", "ts", F.struct(F.unix_micros("ts").alias("at"), F.lit(reply).alias("reply"), *named,
                                      F.unix_micros(F.current_timestamp()).alias("arrived")).alias("record"))

    slots = F.window("ts", f"{2 * size} microseconds", f"{size} microseconds")
    return (records(requests, False).unionByName(records(replies, True)).withWatermark("ts", delay)
            .withColumn("slots", slots)
            .where(F.col("record.reply") | (F.col("record.at") < F.unix_micros("slots.start") + size))
            .groupBy("msg_key", "slots").agg(F.collect_set("record").alias("records"))
            # The time of the batch tells its own records from those that came before.
            .select("msg_key", "records", F.unix_micros(F.current_timestamp()).alias("now"))
            .mapInArrow(answer, FOUND))


def start_replies(requests: DataFrame, replies: DataFrame, changelog: str, checkpoint: str,
                  limit_seconds: int = LIMIT_SECONDS, delay: str = DELAY, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None, trigger: Mapping = DRAIN) -> StreamingQuery:
    """Publish requests and their answers as they change, keyed by message key, as JSON."""
    changes = reply_changes(requests, replies, limit_seconds, delay).select(
        F.col("msg_key").alias("key"), F.to_json(F.struct(
            *RECORD_ID, F.timestamp_micros("asked").alias("requested_at"),
            F.timestamp_micros("replied").alias("replied_at")), JSON).alias("value"))
    return start_changes(changes, changelog, checkpoint, fmt, options, trigger)


def latest_replies(spark: SparkSession, changelog: str) -> DataFrame:
    """Every request in a changelog folder with its first reply."""
    log = spark.read.parquet(changelog).select(F.col("key").alias("msg_key"), F.from_json("value", VALUE, JSON).alias("r"))
    return log.select("msg_key", "r.*").groupBy(*RECORD_ID, "msg_key", "requested_at").agg(
        F.min("replied_at").alias("replied_at")).select(*RECORD_ID, "msg_key", "requested_at", "replied_at")
