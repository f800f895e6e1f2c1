"""Sessions of an invented stream that arrives late, repeated and in parts."""

import random
import time
from datetime import datetime, timedelta

import pytest

from quarry.streaming.jobs import sessions_folder
from quarry.streaming.sessions import latest_sessions, start_sessions
from quarry.streaming.topics import read_stream

DDL = "topic string, partition_id int, stream_offset long, msg_key string, msg_value string, ts timestamp"
START = datetime(2024, 3, 1)


def plain(rows):
    found = {}
    for key, at in sorted({(r[3], r[1], r[2]): (r[3], r[5]) for r in rows if r[3] is not None}.values()):
        runs = found.setdefault(key, [])
        if runs and at - runs[-1][1] <= timedelta(minutes=30):
            runs[-1][1:] = at, runs[-1][2] + 1
        else:
            runs.append([at, at, 1])
    return {(key, *run) for key, runs in found.items() for run in runs}


def _rows(seed, count=240):
    rnd = random.Random(seed)
    rows = [("t", i % 3, i, rnd.choice(["a", "a", "b", "é", "", None]), None,
             START + timedelta(minutes=30 * rnd.randint(0, 60), microseconds=rnd.randint(0, 1))) for i in range(count)]
    return rnd.sample(rows + rows[:40], count + 40)


@pytest.mark.parametrize("parts", [1, 3])
def test_order_parts_and_restarts_change_nothing(spark, scratch, parts):
    rows = _rows(parts)
    like = spark.createDataFrame([], DDL)
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], DDL).repartition(2).write.mode("append").parquet(f"{scratch}/source")
        got = sessions_folder(spark, f"{scratch}/source", like, f"{scratch}/log", f"{scratch}/ck", 1 if i else None)
        seen = [r for j in range(i + 1) for r in rows[j::parts]]
        assert {tuple(r) for r in got.collect()} == plain(seen)


def test_running_query_joins_sessions(spark, scratch):
    def add(offset, minute):
        spark.createDataFrame([("t", 0, offset, "k", "v", START + timedelta(minutes=minute))], DDL).coalesce(1) \
            .write.mode("append").parquet(f"{scratch}/source")

    def wait_for(sessions):
        end = time.monotonic() + 90
        while time.monotonic() < end and query.isActive:
            query.processAllAvailable()
            if [r.records for r in latest_sessions(spark, f"{scratch}/log").orderBy("session_start").collect()] == sessions:
                return True
        return False

    add(0, 0)
    add(1, 50)
    query = start_sessions(read_stream(spark, f"{scratch}/source", like=spark.createDataFrame([], DDL)),
                           f"{scratch}/log", f"{scratch}/ck", trigger={"processingTime": "0 seconds"})
    try:
        assert wait_for([1, 1])
        add(2, 25)
        assert wait_for([3]) and query.isActive
    finally:
        query.stop()
