"""Stream jobs over the input tables and over stream folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_folder
from quarry.streaming.replies import latest_replies, start_replies
from quarry.streaming.sessions import latest_sessions, start_sessions
from quarry.streaming.topics import consume, line_records, publish, read_stream, table_stream
from quarry.streaming.word_count import latest_counts, start_changelog


def stream_publish(spark: SparkSession, tables_dir: str, topic: str | None = None,
                   checkpoint: str | None = None) -> DataFrame:
    """Publish every book line as a record keyed by its line id; return the topic's records.

    Re-running with the same ``topic`` and ``checkpoint`` publishes nothing twice.
    """
    topic = topic or new_folder(spark, "text_topic")
    checkpoint = checkpoint or new_folder(spark, "text_topic_checkpoint")
    records = line_records(table_stream(spark, tables_dir, "text_lines"))
    publish(records, topic, checkpoint).awaitTermination()
    return spark.read.parquet(topic).select("msg_key", "msg_value")


def consume_folder(spark: SparkSession, source: str, like: DataFrame, sink: str,
                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain a stream folder into ``sink`` exactly once and return the stored records."""
    stream = read_stream(spark, source, like=like, files_per_batch=files_per_batch)
    consume(stream, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).drop("batch")


def word_count_folder(spark: SparkSession, source: str, like: DataFrame, changelog: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain a stream folder through the running word count; return the changelog's final state."""
    stream = read_stream(spark, source, like=like, files_per_batch=files_per_batch)
    start_changelog(stream, changelog, checkpoint).awaitTermination()
    return latest_counts(spark, changelog)


def sessions_folder(spark: SparkSession, source: str, like: DataFrame, changelog: str,
                    checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain a stream folder into sessions per message key; return the changelog's final state."""
    stream = read_stream(spark, source, like=like, files_per_batch=files_per_batch)
    start_sessions(stream, changelog, checkpoint).awaitTermination()
    return latest_sessions(spark, changelog)


def replies_folder(spark: SparkSession, requests: str, replies: str, like: DataFrame, changelog: str,
                   checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain a folder of requests and one of replies; return every request with its first reply."""
    asked, answered = (read_stream(spark, path, like=like, files_per_batch=files_per_batch) for path in (requests, replies))
    start_replies(asked, answered, changelog, checkpoint).awaitTermination()
    return latest_replies(spark, changelog)
