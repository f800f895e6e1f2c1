import datetime as dt
import os
import time

import pytest

from quarry.plans.text import lowercase_word_counts
from quarry.streaming import jobs
from quarry.streaming.topics import read_stream
from quarry.streaming.word_count import latest_counts, start_changelog

SCHEMA = ("topic string, partition_id int, stream_offset long, msg_key string, msg_value string, "
          "ts timestamp")


def _records(spark, rows):
    t = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(*r, t) for r in rows], SCHEMA)


# Made-up topic records: record 2 is delivered twice, once in each part.
FIRST = [("t", 0, 1, "k1", "Oh, dear!"), ("t", 0, 2, None, "the the"), ("t", 1, 1, "k3", None)]
SECOND = [("t", 0, 2, None, "the the"), ("t", 0, 5, "k5", ""), ("t", 1, 2, "k6", "Café oh")]


def test_consume_resumes_without_loss_or_doubles(spark, scratch):
    like = _records(spark, FIRST)
    src, sink, ck = (os.path.join(scratch, n) for n in ("src", "sink", "ck"))
    _records(spark, FIRST).write.parquet(src, mode="append")
    jobs.consume_folder(spark, src, like, sink, ck, files_per_batch=1)
    _records(spark, SECOND).repartition(2).write.parquet(src, mode="append")
    got = jobs.consume_folder(spark, src, like, sink, ck, files_per_batch=1)
    ids = sorted((r.partition_id, r.stream_offset) for r in got.collect())
    assert ids == [(0, 1), (0, 2), (0, 5), (1, 1), (1, 2)]
    again = jobs.consume_folder(spark, src, like, sink, ck, files_per_batch=1)
    assert again.count() == 5


@pytest.mark.parametrize("files", [1, 3])
def test_word_count_changelog_equals_batch(spark, scratch, files):
    like = _records(spark, FIRST)
    src, log, ck = (os.path.join(scratch, n) for n in ("src", "log", "ck"))
    _records(spark, FIRST).repartition(files).write.parquet(src, mode="append")
    jobs.word_count_folder(spark, src, like, log, ck, files_per_batch=1)
    _records(spark, SECOND).repartition(files).write.parquet(src, mode="append")
    got = {r.word: r.cnt for r in jobs.word_count_folder(spark, src, like, log, ck, 1).collect()}
    distinct = {(p, o): v for (_, p, o, _, v) in FIRST + SECOND}
    lines = spark.createDataFrame([(v,) for v in distinct.values()], "line string")
    want = {r.word: r.cnt for r in lowercase_word_counts(lines).collect()}
    assert got == want == {"": 1, "oh": 2, "dear": 1, "the": 2, "caf": 1}
    log_rows = spark.read.parquet(log)
    assert set(log_rows.columns) == {"key", "value", "batch"}
    assert {r.value for r in log_rows.where("key = 'oh'").collect()} <= {"1", "2"}


def test_publish_retry_adds_nothing(spark, tables_dir, scratch):
    topic, ck = os.path.join(scratch, "topic"), os.path.join(scratch, "ck")
    first = jobs.stream_publish(spark, tables_dir, topic, ck)
    n = spark.read.parquet(f"{tables_dir}/text_lines.parquet").count()
    assert first.count() == n
    again = jobs.stream_publish(spark, tables_dir, topic, ck)
    assert again.count() == n
    assert again.select("msg_key").distinct().count() == n


def test_running_count_picks_up_new_records(spark, scratch):
    src, log, ck = (os.path.join(scratch, n) for n in ("src", "log", "ck"))
    _records(spark, FIRST).coalesce(1).write.parquet(src, mode="append")
    stream = read_stream(spark, src, like=_records(spark, FIRST))
    query = start_changelog(stream, log, ck, trigger={"processingTime": "0 seconds"})

    def wait_for(word, count):
        end = time.monotonic() + 90
        while time.monotonic() < end and query.isActive:
            query.processAllAvailable()
            if {r.word: r.cnt for r in latest_counts(spark, log).collect()}.get(word) == count:
                return True
        return False

    try:
        assert wait_for("oh", 1)
        _records(spark, SECOND).coalesce(1).write.parquet(src, mode="append")
        assert wait_for("oh", 2)
        assert query.isActive
    finally:
        query.stop()
