"""Which records of a topic have been stored, at about a bit for each.

Offsets of a topic's partition are dealt into blocks of 32,768, and a block's
bitmap has a bit for each.  Every batch writes the bitmaps of its own records
to a folder of its own, so a batch that runs again after a failure finds what
it found before and replaces what it wrote.  Every ``MERGED`` batches all
bitmaps are merged, and later batches read those and what came after.
Records may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = ["topic", "partition_id", "block"]
MERGED = 50


def _blocks(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.bitmap_bucket_number("stream_offset"))


def _seen(spark: SparkSession, folder: str, batch: int) -> DataFrame | None:
    """One bitmap for each block with records of earlier batches; None before the first."""
    merged = batch // MERGED * MERGED
    paths = ([f"{folder}/merged={merged}"] if merged else []) + [f"{folder}/batch={b}" for b in range(merged, batch)]
    if not paths:
        return None
    return spark.read.schema("topic string, partition_id int, block long, bits binary").parquet(*paths).groupBy(
        *BLOCK).agg(F.bitmap_or_agg("bits").alias("bits"))


def unseen(records: DataFrame, folder: str, batch: int) -> DataFrame:
    """The records of a batch that no earlier one held, each once."""
    once = _blocks(records.dropDuplicates(["topic", "partition_id", "stream_offset"]))
    seen = _seen(records.sparkSession, folder, batch)
    if seen is None:
        return once.drop("block")
    at = F.bitmap_bit_position("stream_offset")
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.expr("shiftright(byte, cast(at % 8 as int)) & 1") == 1
    return (once.join(seen, BLOCK, "left").withColumns({"byte": byte, "at": at})
            .where(F.col("bits").isNull() | ~known).drop("block", "bits", "byte", "at"))


def remember(records: DataFrame, folder: str, batch: int) -> None:
    """Note the records that a batch has stored."""
    bits = _blocks(records).groupBy(*BLOCK).agg(F.bitmap_construct_agg(F.bitmap_bit_position("stream_offset")).alias("bits"))
    bits.write.mode("overwrite").parquet(f"{folder}/batch={batch}")
    if (batch + 1) % MERGED == 0:
        _merge(records.sparkSession, folder, batch)


def _merge(spark: SparkSession, folder: str, batch: int) -> None:
    """Write one bitmap for each block with records up to and with ``batch``."""
    earlier = _seen(spark, folder, batch)
    last = spark.read.parquet(f"{folder}/batch={batch}")
    every = last if earlier is None else last.unionByName(earlier)
    every.groupBy(*BLOCK).agg(F.bitmap_or_agg("bits").alias("bits")).write.mode("overwrite").parquet(
        f"{folder}/merged={batch + 1}")
