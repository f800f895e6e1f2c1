"""Delimited text with a declared schema.

Fields are read as text and converted with ``try_cast``: a value that does
not read as its column's type (``NA``, an empty field, ``1.5`` in an integer
column, a header line's column name) becomes null instead of failing the job
or blanking the whole row.  Quotes carry no meaning, as in the files these
readers serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read ``sep``-separated lines under ``path`` (file, folder or glob) into ``schema``.

    Short lines are padded with nulls and extra fields are ignored.  Empty
    fields read as null; a field that does not read as its column's type
    (``NA``, ``abc``) reads as null.
    """
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("sep", sep)
        .option("quote", "")
        .option("escape", "")
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        name = f"`{f.name}`"
        if isinstance(f.dataType, StringType):
            cols.append(F.when(F.col(name) != "", F.col(name)).alias(f.name))
        else:
            cols.append(F.expr(f"try_cast({name} AS {f.dataType.simpleString()})").alias(f.name))
    return raw.select(*cols)
