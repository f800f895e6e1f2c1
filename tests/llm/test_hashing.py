from pyspark.sql import functions as F

from quarry.llm.hashing import drawn


def test_sample_has_its_size_whatever_is_repeated(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, 7).otherwise(F.col("id")).alias("doc_id"))
    assert drawn(rows, 100, "doc_id").distinct().count() == 100
    assert drawn(rows, 5000, "doc_id").count() == 1001
    first = drawn(rows, 50, "doc_id").collect()
    assert drawn(rows.repartition(7), 50, "doc_id").collect() == first
    assert drawn(rows.limit(0), 5, "doc_id").collect() == []
