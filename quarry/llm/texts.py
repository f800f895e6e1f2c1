"""Run a Python function over the texts of a table, in Arrow batches inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handed to the function at once; it bounds a task's memory by this many texts.
SLICE_ROWS = 500


def map_texts(table: DataFrame, keep: list[str], text: str, outputs: str,
              func: Callable[[list[str]], list[list]]) -> DataFrame:
    """One row per input row: the ``keep`` columns, then what ``func`` derives from ``text``.

    ``func`` gets a list of texts, with null read as the empty text, and
    returns one list of values for each column that the DDL string
    ``outputs`` declares.  No other column of ``table`` is read.
    """
    source = table.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = StructType(table.select(*keep).schema.fields
                        + StructType.fromDDL(outputs).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                made = func(part.column(len(keep)).to_pylist())
                kept = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(values, arrow.field(len(keep) + i).type)
                            for i, values in enumerate(made)], schema=arrow)

    return source.mapInArrow(run, schema)
