"""Monthly statements against counting every booked night by itself."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from quarry.plans.identities import guest_identities
from quarry.plans.statements import checked_bookings, hotel_monthly_statement, monthly_statement


def plain(bookings, hotels, person):
    """Statement rows by hotel and month, walking each good booking night by night."""
    good = [b for b in {b[0]: b for b in bookings}.values()
            if b[1] in person and b[2] in hotels and b[3] and b[4] and b[4] > b[3] and b[5] is not None and b[5] >= 0]
    out = defaultdict(lambda: [0, 0.0, set()])
    ends = defaultdict(list)
    for _, client, hotel, start, end, price in good:
        ends[hotel, person[client]].append(end)
        for n in range((end - start).days):
            row = out[hotel, (start + timedelta(n)).replace(day=1)]
            row[0] += 1
            row[1] += float(price) / (end - start).days
            row[2].add(person[client])
    return good, {key: (nights, pytest.approx(money), len(who), sum(min(ends[key[0], p]) <= key[1] for p in who))
                  for key, (nights, money, who) in out.items()}


def rows(df):
    return {(r.hotel_id, r.month): (r.nights, r.revenue, r.persons, r.returning) for r in df.collect()}


def test_whole_tables(spark, tables_dir, odd_tables_dir, scratch):
    for i, folder in enumerate((tables_dir, odd_tables_dir)):
        hotels = {r[0] for r in spark.read.parquet(f"{folder}/hotels.parquet").select("hotel_id").collect()}
        table = spark.read.parquet(f"{folder}/reservations.parquet").select(
            "reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total").collect()
        good, want = plain(table, hotels, dict(guest_identities(spark, folder).collect()))
        got = hotel_monthly_statement(spark, folder, f"{scratch}/{i}")
        assert want and rows(got) == want
        stored, faulty = (spark.read.parquet(f"{scratch}/{i}/{name}") for name in ("bookings", "faulty"))
        assert sorted(r.reservation_id for r in stored.collect()) == sorted(b[0] for b in good)
        assert stored.count() + faulty.count() == len({b[0] for b in table})
        assert faulty.where("fault is null").count() == 0


def test_months_persons_and_faults(spark):
    d, ddl = date, "reservation_id long, client_id long, hotel_id long, date_debut date, date_fin date, prix_total decimal(10,2)"
    bookings = [(1, 1, 7, d(2024, 1, 30), d(2024, 3, 2), 32), (2, 2, 7, d(2024, 3, 1), d(2024, 3, 2), 5),
                (3, 3, 7, d(2024, 2, 1), d(2024, 2, 2), 0), (4, 9, 7, d(2024, 2, 1), d(2024, 2, 2), 1),
                (5, 1, 8, d(2024, 2, 1), d(2024, 2, 2), 1), (6, 1, 7, d(2024, 2, 2), d(2024, 2, 2), 1),
                (7, 1, 7, d(2024, 2, 1), None, 1), (8, 1, 7, d(2024, 2, 1), d(2024, 2, 2), None),
                (9, 1, 7, d(2024, 2, 1), d(2024, 2, 2), -1), (10, None, None, d(2024, 2, 1), d(2024, 2, 2), 1)]
    bookings = [(*b[:5], None if b[5] is None else Decimal(b[5])) for b in bookings]
    # Clients 2 and 3 are one person.
    identities = spark.createDataFrame([(1, 1), (2, 2), (3, 2)], "client_id long, person_id long")
    table = spark.createDataFrame(bookings * 2, ddl).repartition(4)
    checked = checked_bookings(table, spark.createDataFrame([(7,)], "hotel_id long"), identities)
    assert {r.reservation_id: r.fault for r in checked.collect()} == {
        1: None, 2: None, 3: None, 4: "unknown client", 5: "unknown hotel", 6: "no night", 7: "no date", 8: "no price",
        9: "negative price", 10: "unknown client"}
    assert rows(monthly_statement(checked.where("fault is null"))) == {
        (7, d(2024, 1, 1)): (2, 2.0, 1, 0), (7, d(2024, 2, 1)): (30, 29.0, 2, 0), (7, d(2024, 3, 1)): (2, 6.0, 2, 1)}
    assert rows(monthly_statement(checked.limit(0))) == {}
