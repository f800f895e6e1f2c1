"""Rules for documents, numbers, prices and words that are easy to get nearly right."""

import random
import struct
import time

import pytest
from pyspark.sql import functions as F
from quarry.functions.text import nonword_tokens
from quarry.operators.cells import typed_sales
from quarry.sources.json_docs import parse_artists


def test_a_body_is_exactly_one_object(spark):
    good = '{"_id": "artist:1", "last_name": "A", "first_name": "B", "birth_date": "1920"}'
    bad = [good + "}", good + ' {"b": 2}', good + " junk }", good.replace('"', "'"), good.replace("A", "A\t"), "{",
           good + ', "b": 2', f"[{good}]", ""]
    docs = spark.createDataFrame([(b,) for b in [good, good + "\r\n", *bad]], "body string")
    assert [r.reason for r in parse_artists(docs).collect()] == [None, None] + ["unparsable"] * len(bad)


def test_a_bad_price_fails_even_a_count(spark):
    cells = spark.createDataFrame([("a", "cf", "price", bytearray(b"12,50"), 1)],
                                  "row_key string, family string, qualifier string, cell_value binary, version long")
    with pytest.raises(Exception, match="unparsable price"):
        typed_sales(cells).count()
    assert typed_sales(cells, strict=False).collect()[0].price is None


def test_long_runs_between_words_are_fast(spark):
    line = spark.createDataFrame([("Ab " + "ж" * 100_000 + " c",), ("ж" * 100_000,)], "line string").coalesce(1)
    line.select(nonword_tokens("line")).collect()
    start = time.perf_counter()
    assert [r[0] for r in line.select(nonword_tokens("line")).collect()] == [["ab", "c"], []]
    assert time.perf_counter() - start < 5
