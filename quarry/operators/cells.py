"""Sparse wide-column tables kept as a log of cell writes.

A cell is addressed by ``(row_key, family, qualifier)``.  The table is a
DataFrame of writes ``(row_key, family, qualifier, cell_value, version)``;
the current value of a cell is the one written at the greatest version, and
among several values written at that version the one whose bytes compare
greatest.  This rule makes a merge independent of row order and idempotent:
applying a write twice changes nothing.

Most reads below are a single aggregation with map-side combining, so a row
key holding a large share of the cells is reduced inside each task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import lenient_decimal, strict_decimal
from quarry.operators.running import running

CELL_KEY = ["row_key", "family", "qualifier"]


def _latest(match: Column | None = None) -> Column:
    """Greatest (version, bytes) among the writes that satisfy ``match``."""
    newest = F.struct(F.col("version"), F.col("cell_value").cast("binary").alias("cell_value"))
    return F.max(newest if match is None else F.when(match, newest))


def current_cells(writes: DataFrame) -> DataFrame:
    """Apply a log of writes as upserts: one row per cell with its current value.

    ``cell_value`` is decoded from UTF-8 bytes to text.
    """
    return (
        writes.groupBy(*CELL_KEY)
        .agg(_latest().alias("w"))
        .select(
            *CELL_KEY,
            F.col("w.cell_value").cast("string").alias("cell_value"),
            F.col("w.version").alias("version"),
        )
    )


def merge_writes(existing: DataFrame, *new_writes: DataFrame) -> DataFrame:
    """Current cells after adding ``new_writes`` to ``existing`` (both logs of writes)."""
    cols = CELL_KEY + ["cell_value", "version"]
    union = existing.select(*cols).withColumn("cell_value", F.col("cell_value").cast("binary"))
    for w in new_writes:
        union = union.unionByName(
            w.select(*cols).withColumn("cell_value", F.col("cell_value").cast("binary"))
        )
    return current_cells(union)


def lookup(writes: DataFrame, family: str = "cf", qualifier: str = "price") -> DataFrame:
    """Current value of one cell for every row key; null where the row lacks that cell."""
    match = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return (
        writes.groupBy("row_key")
        .agg(_latest(match).alias("w"))
        .select("row_key", F.col("w.cell_value").cast("string").alias("cell_value"))
    )


def lookup_as_of(writes: DataFrame, requests: DataFrame, family: str = "cf", qualifier: str = "price") -> DataFrame:
    """What one cell held at given moments: ``requests`` with ``cell_value``, null where nothing was written yet.

    ``requests`` holds ``row_key`` and ``as_of``, in the unit of ``version``; a
    write at that very version counts.  Writes and requests are put in one
    order and the newest write is carried along it, so a row key with many of
    them is dealt over several tasks.
    """
    cell = writes.where((F.col("family") == family) & (F.col("qualifier") == qualifier)).select(
        "row_key", F.col("version").alias("as_of"), F.lit(False).alias("asked"),
        F.struct("version", F.col("cell_value").cast("binary").alias("cell_value")).alias("write"))
    asked = requests.select("row_key", "as_of", F.lit(True).alias("asked"), F.lit(None).cast(cell.schema["write"].dataType).alias("write"))
    known = running(cell.unionByName(asked), "row_key", [F.col("as_of"), F.col("asked")], {"newest": ("max", "write")})
    return known.where("asked").select("row_key", "as_of", F.col("newest.cell_value").cast("string").alias("cell_value"))


def scan_columns(writes: DataFrame, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per row key with the current text of the chosen cells.

    ``columns`` maps an output name to ``(family, qualifier)``.  Missing cells
    give null.  All columns come from one aggregation over the log.
    """
    aggs = [
        _latest((F.col("family") == fam) & (F.col("qualifier") == qual)).alias(name)
        for name, (fam, qual) in columns.items()
    ]
    return writes.groupBy("row_key").agg(*aggs).select(
        "row_key", *[F.col(f"{name}.cell_value").cast("string").alias(name) for name in columns]
    )


def typed_sales(writes: DataFrame, strict: bool = True) -> DataFrame:
    """Sales rows ``(row_key, product, town, price)`` from the ``cf`` family.

    ``price`` is the current ``cf:price`` read as a decimal number.  With
    ``strict`` an unparsable price fails the job; otherwise it reads as null.
    """
    rows = scan_columns(
        writes,
        {"product": ("cf", "product"), "town": ("cf", "town"), "price": ("cf", "price")},
    )
    if strict:
        # In a filter the check also runs for readers that leave the price out.
        rows = rows.where(F.col("price").isNull() | strict_decimal(F.col("price"), "price").isNotNull())
    return rows.withColumn("price", lenient_decimal(F.col("price")))


def rows_to_cells(
    df: DataFrame, key: str, families: Mapping[str, Sequence[str]], version: int
) -> DataFrame:
    """Unpivot rows into cells: one write per non-null column value.

    ``families`` maps a family name to the columns stored in it; a column's
    name becomes its qualifier.  Values are written as text; rows repeated
    whole give their cells once.
    """
    entries = [
        F.struct(
            F.lit(fam).alias("family"),
            F.lit(col).alias("qualifier"),
            F.col(col).cast("string").alias("cell_value"),
        )
        for fam, cols in families.items()
        for col in cols
    ]
    return (
        df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.array(*entries)).alias("c"))
        .select("row_key", "c.family", "c.qualifier", "c.cell_value")
        .where(F.col("cell_value").isNotNull() & F.col("row_key").isNotNull())
        .withColumn("version", F.lit(version).cast("bigint"))
        .distinct()
    )


def replace_cells_table(
    spark: SparkSession,
    cells: DataFrame,
    table: str,
    families: Sequence[str],
    location: str,
) -> DataFrame:
    """Drop and recreate a cell table with declared families, then write ``cells`` into it.

    The family is the storage partition, so reading one family touches only
    its files.  Cells of undeclared families are refused.
    """
    declared = ",".join(families)
    checked = cells.withColumn(
        "family",
        F.when(F.col("family").isin(list(families)), F.col("family")).otherwise(
            F.raise_error(F.concat(F.lit("undeclared family: "), F.col("family")))
        ),
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"""CREATE TABLE {table} (row_key STRING, qualifier STRING, cell_value STRING,
                version BIGINT, family STRING)
            USING parquet PARTITIONED BY (family) LOCATION '{location}'
            TBLPROPERTIES ('cell.families' = '{declared}')"""
    )
    checked.select("row_key", "qualifier", "cell_value", "version", "family").write.insertInto(
        table, overwrite=True
    )
    return spark.table(table).select(*CELL_KEY, "cell_value", "version")
