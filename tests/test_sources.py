import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType
from quarry.functions.text import java_split
from quarry.sources.delimited import read_delimited


def test_delimited_reader_nulls_and_short_lines(spark, scratch):
    path = os.path.join(scratch, "rows.csv")
    with open(path, "w") as f:
        # Made-up rows: a header in mid-file, NA, an empty field, a decimal in an int column.
        f.write("1,a,10\nid,name,n\n2,,NA\n3,c\n4,d,1.5,extra\n")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("n", IntegerType())])
    got = [tuple(r) for r in read_delimited(spark, path, schema).collect()]
    assert got == [(1, "a", 10), (None, "name", None), (2, None, None), (3, "c", None),
                   (4, "d", None)]


def _java_split(s, sep):
    import re
    stripped = re.sub("(?:" + sep + r")+\Z", "", s)
    if stripped == "" and s != "":
        return []
    return re.split(sep, stripped)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab\t", max_size=8), min_size=1, max_size=20))
def test_java_split_matches_java_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), "\t")).collect()]
    assert got == [_java_split(t, "\t") for t in texts]


def test_cogroup_counts_fill_missing_sides(spark):
    from quarry.operators.relational import cogroup_counts
    left = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("b",), ("c",)], "k string")
    got = sorted((r.k or "", r.l, r.r) for r in cogroup_counts(left, right, "k", "l", "r").collect())
    assert got == [("", 1, 0), ("a", 2, 0), ("b", 1, 1), ("c", 0, 1)]


def test_conditional_counts_treat_null_as_not_matching(spark):
    from quarry.operators.relational import conditional_counts
    df = spark.createDataFrame([("x", 20), ("x", None), ("x", 10), (None, 30)], "k string, d int")
    got = {r.k: (r.total, r.matching, r.ratio) for r in
           conditional_counts(df, ["k"], F.col("d") > 15, counted=F.col("k")).collect()}
    assert got == {"x": (3, 1, 1 / 3), None: (0, 1, None)}
