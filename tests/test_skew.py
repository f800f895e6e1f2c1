import pytest
from pyspark.sql import functions as F

from quarry.operators.skew import hot_keys, salted_join
from quarry.plans import hotels as H
from quarry.session import session_conf
from tests.support import assert_same_rows, rows_of_spark


def _fact(spark):
    # Invented bookings: hotel 1 holds most rows, some rows have no hotel.
    rows = [(i, 1 if i % 10 < 6 else i % 7 + 2) for i in range(400)] + [(1000 + i, None) for i in range(9)]
    return spark.createDataFrame(rows, "reservation_id long, hotel_id long")


def test_hot_keys_are_found_with_their_shares(spark):
    fact = _fact(spark).withColumn("client_id", F.when(F.col("reservation_id") % 3 == 0, F.lit(7))
                                   .otherwise(F.col("reservation_id") + 10))
    assert hot_keys(fact, "hotel_id", "client_id", parts=4) == {"hotel_id": {1: 3}, "client_id": {7: 2}}
    assert hot_keys(fact.limit(0), "hotel_id") == {"hotel_id": {}}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    fact = _fact(spark)
    # Hotel 1 is there twice and hotel 8 not at all.
    dim = spark.createDataFrame([(h, f"H{h}") for h in [1, *range(1, 8)]], "hotel_id long, nom string")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        got, want = salted_join(fact, dim, "hotel_id", how, parts=8), fact.join(dim, "hotel_id", how)
        assert_same_rows(rows_of_spark(got.select(*want.columns)), rows_of_spark(want))


def test_booking_names_read_the_bookings_once(spark, tables_dir):
    plain = [rows_of_spark(job(spark, tables_dir)) for job in (H.hotel_client_hotels, H.hotel_booking_details)]
    # With 300 partitions many clients and hotels are hot.
    with session_conf(spark, {"spark.sql.shuffle.partitions": "300", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert hot_keys(spark.read.parquet(f"{tables_dir}/reservations.parquet"), "hotel_id")["hotel_id"]
        for job, want in zip((H.hotel_client_hotels, H.hotel_booking_details), plain):
            found = job(spark, tables_dir)
            plan = found._jdf.queryExecution().optimizedPlan().toString()
            assert plan.count("Relation [reservation_id") == 1
            assert_same_rows(rows_of_spark(found), want)
