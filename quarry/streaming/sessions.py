"""Bursts of activity per message key, kept up to date while records arrive in any order.

A session is a run of a key's records in which none comes more than ``gap``
after the one before.  Only the ends and sizes of sessions are kept as
state: a late record lengthens one, joins two or starts its own.  Records of
one task are joined into partial sessions before they are shuffled by key,
so a key with a large share of the records is not one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.streaming.topics import DRAIN, RECORD_ID, start_changes

GAP_SECONDS = 30 * 60
SESSION = "msg_key string, first long, last long, records long"
STATE = "first array<long>, last array<long>, records array<long>"
VALUE = "session_start timestamp, session_end timestamp, records long"
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def join_sessions(parts: pd.DataFrame, gap: int) -> pd.DataFrame:
    """Join those ``parts`` (msg_key, first, last, records) of a key that are at most ``gap`` apart."""
    parts = parts.sort_values(["msg_key", "first"], kind="stable", ignore_index=True)
    reach = parts.groupby("msg_key")["last"].cummax()
    apart = (parts["msg_key"] != parts["msg_key"].shift()) | (parts["first"] > reach.shift() + gap)
    return parts.groupby(apart.cumsum()).agg({"msg_key": "first", "first": "min", "last": "max", "records": "sum"})


def session_changes(stream: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """New and changed sessions of each key; a session that has become part of another has no ``records``.

    Each distinct record counts once.  Records without a key belong to no session.
    """
    gap = gap_seconds * 1_000_000

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield join_sessions(frame.assign(last=frame["first"], records=1), gap)

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        columns = ["first", "last", "records"]
        old = pd.DataFrame(dict(zip(columns, map(np.array, state.get))) if state.exists
                           else {c: [] for c in columns}, dtype="int64").assign(msg_key=key[0])
        new = old
        for frame in frames:
            new = join_sessions(pd.concat([new, frame[["msg_key", *columns]]]), gap)
        state.update(tuple(new[c].tolist() for c in columns))
        changed = new.merge(old, how="left", on=["msg_key", *columns], indicator=True)
        changed = changed[changed["_merge"] == "left_only"].drop(columns="_merge")
        gone = old[~old["first"].isin(new["first"])].assign(records=0)
        yield pd.concat([changed, gone])[["msg_key", *columns]]

    records = stream.dropDuplicates(RECORD_ID).where("msg_key is not null").select(
        "msg_key", F.unix_micros("ts").alias("first"))
    return (records.mapInPandas(gather, SESSION).groupBy("msg_key")
            .applyInPandasWithState(update, SESSION, STATE, "update", GroupStateTimeout.NoTimeout)
            .select("msg_key", F.timestamp_micros("first").alias("session_start"),
                    F.timestamp_micros("last").alias("session_end"), "records"))


def start_sessions(stream: DataFrame, changelog: str, checkpoint: str, gap_seconds: int = GAP_SECONDS,
                   fmt: str = "parquet", options: Mapping[str, str] | None = None,
                   trigger: Mapping = DRAIN) -> StreamingQuery:
    """Publish the changes of all sessions, keyed by message key, with the session as JSON."""
    changes = session_changes(stream, gap_seconds).select(
        F.col("msg_key").alias("key"), F.to_json(F.struct("session_start", "session_end", "records"), JSON).alias("value"))
    return start_changes(changes, changelog, checkpoint, fmt, options, trigger)


def latest_sessions(spark: SparkSession, changelog: str) -> DataFrame:
    """The sessions that a changelog folder ends with."""
    log = spark.read.parquet(changelog).select(F.col("key").alias("msg_key"), "batch",
                                               F.from_json("value", VALUE, JSON).alias("s"))
    return (log.groupBy("msg_key", F.col("s.session_start").alias("session_start"))
            .agg(F.max_by("s", "batch").alias("s")).where("s.records > 0")
            .select("msg_key", "session_start", "s.session_end", "s.records"))
