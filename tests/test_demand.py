"""Bookings made up for the tests, and the given tables against their SQL statements."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.plans import demand
from quarry.session import new_folder
from tests.support import check_against_sql, duck


@pytest.mark.parametrize("query, sql", [(demand.hotel_also_booked, demand.HOTEL_ALSO_BOOKED_SQL),
                                        (demand.hotel_peak_occupancy, demand.HOTEL_PEAK_OCCUPANCY_SQL)])
def test_given_tables(spark, tables_dir, odd_tables_dir, query, sql):
    for folder in (tables_dir, odd_tables_dir):
        assert check_against_sql(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("seed", range(4))
def test_partners_equal_counting_all_pairs(spark, seed):
    rnd = random.Random(seed)
    rows = [(client, min(rnd.randrange(1, 40), rnd.randrange(1, 40))) for client in range(80)
            for _ in range(rnd.choice([1, 2, 3, 12]))]
    # One client has been everywhere, also where nobody else has.
    rows += [(999, hotel) for hotel in range(1, 90)]
    booked = defaultdict(set)
    for client, hotel in rows:
        booked[client].add(hotel)
    common = defaultdict(Counter)
    for hotels in booked.values():
        for a in hotels:
            common[a].update(hotels - {a})
    want = {(a, i + 1, b, n) for a, counts in common.items()
            for i, (b, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3])}
    got = demand.also_booked(spark.createDataFrame(rows, "client_id long, hotel_id long"), 3)
    assert {tuple(r) for r in got.collect()} == want


def test_client_of_many_hotels_forms_few_pairs(spark):
    """Ten thousand hotels of one client make a hundred million pairs, of which 50,000 are wanted."""
    bookings = spark.range(10_000).select(F.lit(1).alias("client_id"), F.col("id").alias("hotel_id"))
    got = demand.also_booked(bookings)
    assert got.count() == 50_000
    assert got.where("hotel_id > 5").select("other_hotel_id").distinct().count() == 5


def test_periods_from_stored_summaries(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/reservations.parquet")
    month = F.trunc("date_debut", "month")
    months = sorted(r[0] for r in rows.select(month).distinct().collect())
    parts, whole = new_folder(spark, "parts"), new_folder(spark, "whole")
    for chosen in (months[5:], months[:3], months[2:5]):
        demand.add_client_summaries(rows.where(month.isin(chosen)), parts)
    demand.add_client_summaries(rows, whole)
    got, at_once = ({(r[0], r[1]): r[2] for r in demand.clients_by_period(spark, f).collect()} for f in (parts, whole))
    seen = defaultdict(set)
    for at, client in rows.where("client_id is not null").select(month, "client_id").collect():
        seen[at].add(client)
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), clients in got.items():
        exact = len(set().union(*(seen[m] for m in months if first <= m <= last)))
        assert abs(clients - exact) <= 0.05 * exact and abs(at_once[first, last] - clients) <= 0.001 * exact
