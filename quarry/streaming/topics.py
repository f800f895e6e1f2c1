"""Publishing records to a topic and subscribing to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import session_conf
from quarry.streaming.ledger import remember, unseen

# Process everything that is there, then stop.  ``{"processingTime": "10 seconds"}`` keeps a query running.
DRAIN = {"availableNow": True}
RECORD_ID = ["topic", "partition_id", "stream_offset"]
RECORD_COLUMNS = RECORD_ID + ["msg_key", "msg_value"]


def read_stream(spark: SparkSession, path: str, like: DataFrame | None = None,
                fmt: str = "parquet", options: Mapping[str, str] | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Subscribe to a topic, starting at the earliest record.

    For a folder source ``path`` is the folder, ``like`` gives the schema and
    ``files_per_batch`` bounds a micro-batch.  For Kafka (``fmt='kafka'``)
    ``path`` is the topic name and ``options`` carry the connector settings
    (``kafka.bootstrap.servers`` and so on); records come out with the same
    columns as the folder source.
    """
    reader = spark.readStream.format(fmt)
    if like is not None and fmt != "kafka":
        reader = reader.schema(like.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "kafka":
        reader = reader.option("subscribe", path).option("startingOffsets", "earliest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if fmt != "kafka":
        return reader.load(path)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("partition_id"),
        F.col("offset").alias("stream_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("ts"))


def line_records(lines: DataFrame) -> DataFrame:
    """Book lines as string records keyed by line id (decimal, no padding)."""
    return lines.select(F.col("line_id").cast("string").alias("msg_key"),
                        F.col("line").alias("msg_value"))


def publish(records: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
            options: Mapping[str, str] | None = None, trigger: Mapping = DRAIN) -> StreamingQuery:
    """Send a stream of ``(msg_key, msg_value)`` records to a topic.

    The folder sink (``sink`` is the folder) commits each batch through its
    metadata log, so a record counts only once it is committed and re-running
    with the same checkpoint writes nothing twice.  For Kafka (``sink`` is the
    topic) each send waits for all in-sync replicas (``acks=all``) with an
    idempotent producer; Spark's Kafka sink is at-least-once, so a batch
    retried after a failure may be sent again.
    """
    if fmt == "kafka":
        writer = (records.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
                  .writeStream.format("kafka").option("topic", sink)
                  .option("kafka.acks", "all")
                  .option("kafka.enable.idempotence", "true"))
    else:
        writer = records.writeStream.format(fmt).option("path", sink)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.start()


# State store used by the stateful stream queries: RocksDB keeps state off the JVM
# heap and spills to local disk, and changelog checkpointing uploads only the
# changes of each batch to the checkpoint folder.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stateful(writer, spark: SparkSession) -> StreamingQuery:
    """Start a stateful query on the RocksDB state store.

    The settings are read when the query starts (and kept in its checkpoint
    for restarts); the session's own values are restored afterwards.
    """
    with session_conf(spark, STATE_STORE):
        return writer.start()


def start_changes(changes: DataFrame, changelog: str, checkpoint: str, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None, trigger: Mapping = DRAIN) -> StreamingQuery:
    """Write the ``(key, value)`` updates of a stateful query to a changelog, a folder or a topic.

    A folder gets one subfolder per batch.  A batch replayed after a failure
    rewrites its own, so the changelog holds each batch's updates once.  With
    ``fmt='kafka'``, ``changelog`` is the topic and ``options`` carry the
    connector settings; a replayed batch is sent again, which leaves the
    latest value of each key as it was.
    """
    def emit(updates: DataFrame, batch_id: int) -> None:
        if fmt == "kafka":
            updates.write.format("kafka").options(**(options or {})).option("topic", changelog).save()
        else:
            (updates.write.format(fmt).options(**(options or {})).mode("overwrite")
             .save(f"{changelog}/batch={batch_id}"))

    writer = (changes.writeStream.outputMode("update").foreachBatch(emit)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_stateful(writer, changes.sparkSession)


def consume(stream: DataFrame, sink: str, checkpoint: str, trigger: Mapping = DRAIN) -> StreamingQuery:
    """Store each record of the topic once in an append-only table.

    A record is identified by ``(topic, partition_id, stream_offset)``.  The
    folder ``stored`` beside the checkpoint's own files keeps a bit for each
    record, and redelivered copies are dropped by it.  The checkpoint commits
    progress, so a restart resumes after the last committed batch.  A batch
    that was cut off runs again and replaces its part of the table.
    """
    ledger = f"{checkpoint}/stored"

    def store(records: DataFrame, batch_id: int) -> None:
        part = f"{sink}/batch={batch_id}"
        unseen(records.select(*RECORD_COLUMNS), ledger, batch_id).write.mode("overwrite").parquet(part)
        remember(records.sparkSession.read.schema(records.select(*RECORD_COLUMNS).schema).parquet(part), ledger, batch_id)

    return (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table read as a stream from its earliest file.

    The brace pattern names the table exactly, so the stream source treats a
    single Parquet file like a folder of them.
    """
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    return spark.readStream.schema(schema).parquet(path)
