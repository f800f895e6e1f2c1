"""Warehouse tables in the session catalog, stored as Parquet.

Covers the life cycle of a database (create if absent, list, drop on
request), appends of delimited files into typed tables, a copy partitioned by
a column whose writes replace only the partitions present in the input, a
copy hash-clustered into buckets, and a keyed upsert.

Every table gets an explicit ``LOCATION`` under a folder the caller passes,
normally one made by :func:`quarry.session.new_folder`, so nothing lands in a
driver-local warehouse directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quarry.session import materialize, session_conf
from quarry.sources.delimited import read_delimited


def create_database(spark: SparkSession, db: str, location: str) -> None:
    """Create ``db`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def create_table(spark: SparkSession, table: str, schema: StructType, location: str | None = None,
                 partitioned_by: str | None = None) -> None:
    """Create a typed Parquet table unless it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet{part}{loc}")


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the tables of ``db``."""
    return sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect())


def drop_database(spark: SparkSession, db: str) -> None:
    """Drop ``db`` together with its tables."""
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")


def append_delimited(spark: SparkSession, path: str, table: str, sep: str = ",") -> DataFrame:
    """Append a delimited text file into a typed table, by the table's schema.

    Fields that do not read as their column's type become null; empty fields
    are null.  Appending the same file twice stores its rows twice.
    """
    schema = spark.table(table).schema
    df = read_delimited(spark, path, schema, sep=sep)
    df.write.insertInto(table)
    return spark.table(table)


# A partition's folder name cannot tell an empty text from null, so an empty text is stored as
# this mark, and a text that starts with the mark gets another one in front.
MARK = "\x01"


def read_partitioned(spark: SparkSession, table: str, partition_col: str) -> DataFrame:
    """The rows that ``overwrite_partitions`` wrote; filters on the column still prune partitions."""
    value = F.col(partition_col)
    plain = F.when(value.startswith(MARK), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    stored = spark.table(table)
    if stored.schema[partition_col].dataType != StringType():
        return stored
    return stored.withColumn(partition_col, plain)


def overwrite_partitions(df: DataFrame, table: str, partition_col: str,
                         location: str | None = None) -> DataFrame:
    """Write ``df`` into ``table`` partitioned by ``partition_col``.

    Only the partitions whose value occurs in ``df`` are replaced; every other
    partition stays as it was.  Returns the whole table as
    ``read_partitioned`` does, with null and the empty text told apart.  The ``rebalance`` hint lets adaptive execution
    split a city holding a large share of the rows over several writers
    instead of one.
    """
    spark = df.sparkSession
    ordered = df.select(*[c for c in df.columns if c != partition_col], partition_col)
    schema = ordered.schema
    if schema[partition_col].dataType == StringType():
        value = F.col(partition_col)
        ordered = ordered.withColumn(partition_col, F.when(
            (value == "") | value.startswith(MARK), F.concat(F.lit(MARK), value)).otherwise(value))
    if not spark.catalog.tableExists(table):
        create_table(spark, table, schema, location, partitioned_by=partition_col)
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ordered.hint("rebalance", partition_col).write.insertInto(table, overwrite=True)
    return read_partitioned(spark, table, partition_col)


def overwrite_bucketed(df: DataFrame, table: str, key: str, buckets: int = 4,
                       location: str | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` hash-clustered into ``buckets`` buckets on ``key``.

    A later grouping or join on ``key`` reads the table already partitioned
    and needs no exchange for it.  Rows with a null key are kept.
    """
    writer = df.write.mode("overwrite").format("parquet").bucketBy(buckets, key)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def upsert_by_key(
    spark: SparkSession, table: str, batch: DataFrame, key: str, location: str,
    buckets: int = 64,
) -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key``: matching rows are replaced, others inserted.

    The table is partitioned by a hash bucket of the key.  Rows that are
    stored already are skipped and rows with a new key are appended, so a
    batch of either kind rewrites nothing.  Only buckets in which a stored row
    really changes are written anew, through a copy in the shared folder.
    Re-applying a batch leaves the table unchanged, also after a merge that
    was broken off.  Rows of ``batch`` sharing a key must be equal; a null key
    counts as one key.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = batch.dropDuplicates([key]).withColumn("_bucket", bucket)
    if not spark.catalog.tableExists(table):
        create_table(spark, table, incoming.schema, location, partitioned_by="_bucket")
        incoming.hint("rebalance", "_bucket").write.insertInto(table)
        return spark.table(table).drop("_bucket")
    current = spark.table(table)
    row = F.struct(*current.columns)
    stored = current.select(F.col("_bucket").alias("_b"), F.col(key).alias("_k"), row.alias("_old"))
    compared = incoming.join(stored, (F.col("_bucket") == F.col("_b")) & F.col(key).eqNullSafe(F.col("_k")), "left")
    news = materialize(compared.where(~row.eqNullSafe(F.col("_old")))
                       .select(*current.columns, F.col("_old").isNotNull().alias("_known")), "merge_news")
    changed, added = (news.where(c).drop("_known") for c in ("_known", "not _known"))
    if not changed.isEmpty():
        ids = changed.select(F.col(key).alias("_k"))
        kept = (current.join(changed.select("_bucket").distinct(), "_bucket", "left_semi")
                .join(ids, F.col(key).eqNullSafe(F.col("_k")), "left_anti"))
        merged = materialize(kept.select(*current.columns).unionByName(changed), "merge")
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            merged.hint("rebalance", "_bucket").write.insertInto(table, overwrite=True)
    if not added.isEmpty():
        added.hint("rebalance", "_bucket").write.insertInto(table)
    return spark.table(table).drop("_bucket")


def labelled_counts(tables: Mapping[str, DataFrame], label: str = "table_name",
                    value: str = "count") -> DataFrame:
    """One row per entry: the label and the row count of that DataFrame."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(value)).select(F.lit(name).alias(label), value)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
