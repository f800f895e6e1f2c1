from quarry.__main__ import main, resolve
from quarry.plans import hotels
from quarry.streaming import jobs


def test_resolve_names():
    assert resolve("hotels.hotel_overview") is hotels.hotel_overview
    assert resolve("streaming.jobs.stream_publish") is jobs.stream_publish


def test_main_writes_result(spark, small_tables_dir, scratch):
    main(["hotels.hotel_overview", small_tables_dir, "--output", f"{scratch}/overview"])
    got = {r.metrique for r in spark.read.parquet(f"{scratch}/overview").collect()}
    assert got == {"Total Clients", "Total Hotels", "Total Reservations", "Revenu Total"}
