"""First replies to the requests of two invented streams that arrive late, repeated and in parts."""

import random
from datetime import datetime, timedelta

import pytest

from quarry.streaming.jobs import replies_folder
from quarry.streaming.replies import latest_replies, reply_changes, start_replies
from quarry.streaming.topics import read_stream

DDL = "topic string, partition_id int, stream_offset long, msg_key string, msg_value string, ts timestamp"
START = datetime(2024, 3, 1)


def plain(requests, replies):
    out = set()
    for topic, part, offset, key, _, at in requests:
        if key is not None:
            later = [r[5] for r in replies if r[3] == key and at <= r[5] <= at + timedelta(minutes=10)]
            out.add((topic, part, offset, key, at, min(later, default=None)))
    return out


def _rows(rnd, part, count):
    rows = [("t", part, i, rnd.choice(["a", "a", "b", "é", "", None]), None,
             START + timedelta(minutes=5 * rnd.randint(0, 90), microseconds=rnd.choice([0, 0, 1]))) for i in range(count)]
    return rnd.sample(rows + rows[:20], count + 20)


@pytest.mark.parametrize("parts", [1, 3])
def test_order_parts_and_restarts_change_nothing(spark, scratch, parts):
    rnd = random.Random(parts)
    streams = {"requests": _rows(rnd, 0, 120), "replies": _rows(rnd, 1, 90)}
    like = spark.createDataFrame([], DDL)
    for i in range(parts):
        for name, rows in streams.items():
            spark.createDataFrame(rows[i::parts], DDL).repartition(2).write.mode("append").parquet(f"{scratch}/{name}")
        got = replies_folder(spark, f"{scratch}/requests", f"{scratch}/replies", like, f"{scratch}/log",
                             f"{scratch}/ck", 1 if i else None)
        seen = [[r for j in range(i + 1) for r in rows[j::parts]] for rows in streams.values()]
        assert {tuple(r) for r in got.collect()} == plain(*seen)


def test_old_slots_are_forgotten(spark, scratch):
    like = spark.createDataFrame([], DDL)

    def add(name, offset, hours):
        row = ("t", int(name == "replies"), offset, "k", "v", START + timedelta(hours=hours))
        spark.createDataFrame([row], DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        asked, answered = (read_stream(spark, f"{scratch}/{name}", like=like) for name in ("requests", "replies"))
        query = start_replies(asked, answered, f"{scratch}/log", f"{scratch}/ck", delay="1 hour")
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    add("requests", 0, 0)
    add("replies", 0, 0)
    assert run() == 2
    add("requests", 1, 30)
    run()
    add("requests", 2, 60)
    # Only the slots of the last request, and of the one that the newest record has just made old, may be left.
    assert run() <= 4
    assert {(r.stream_offset, r.replied_at) for r in latest_replies(spark, f"{scratch}/log").collect()} == {
        (0, START), (1, None), (2, None)}


def test_keys_are_gathered_without_a_python_call_for_each(spark, scratch):
    like = spark.createDataFrame([], DDL)
    asked, answered = (read_stream(spark, scratch, like=like) for _ in range(2))
    plan = reply_changes(asked, answered)._jdf.queryExecution().analyzed().toString()
    assert "collect_set" in plan and "FlatMapGroups" not in plan


def test_answers_that_stay_are_not_published_again(spark, scratch):
    like = spark.createDataFrame([], DDL)
    # Invented: three requests, and replies of which only the last changes an earlier answer.
    for i, replied in enumerate([100, 200, 50]):
        for part, name, seconds in ((0, "requests", 60 * i), (1, "replies", replied)):
            row = ("t", part, i, "k", None, START + timedelta(seconds=seconds))
            spark.createDataFrame([row], DDL).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        replies_folder(spark, f"{scratch}/requests", f"{scratch}/replies", like, f"{scratch}/log", f"{scratch}/ck")
    log = spark.read.parquet(f"{scratch}/log").selectExpr("batch", "get_json_object(value, '$.stream_offset') AS o")
    assert [r.o for r in log.orderBy("batch", "o").collect()] == ["0", "1", "0", "2"]
