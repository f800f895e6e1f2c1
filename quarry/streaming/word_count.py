"""Running word count over a text topic, emitted as a changelog keyed by word.

Records are deduplicated by identity, null values skipped, and each value is
split with the rules of the batch lower-case word count
(:func:`quarry.functions.text.nonword_tokens`).  Counts live in the state
store; each micro-batch emits only the words whose count changed (update
mode), as ``(key, value)`` with the count as decimal text.  No window and no
watermark: every record counts whenever it arrives, and state never expires.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import nonword_tokens
from quarry.streaming.topics import DRAIN, RECORD_ID, start_changes


def running_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(word, cnt)`` over distinct records."""
    words = (stream.dropDuplicates(RECORD_ID)
             .where(F.col("msg_value").isNotNull())
             .select(F.explode(nonword_tokens("msg_value")).alias("word")))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def start_changelog(stream: DataFrame, changelog: str, checkpoint: str, fmt: str = "parquet",
                    options: Mapping[str, str] | None = None, trigger: Mapping = DRAIN) -> StreamingQuery:
    """Run the count and publish each new count of a word as decimal text (see ``start_changes``)."""
    changes = running_counts(stream).select(F.col("word").alias("key"), F.col("cnt").cast("string").alias("value"))
    return start_changes(changes, changelog, checkpoint, fmt, options, trigger)


def latest_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """The final state of a changelog: for each word the value of its latest update."""
    log = spark.read.parquet(changelog)
    return log.groupBy(F.col("key").alias("word")).agg(
        F.max_by("value", "batch").cast("bigint").alias("cnt"))
