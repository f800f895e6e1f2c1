"""Hotel reports over a few invented bookings, with results worked out by hand."""

from datetime import date
from decimal import Decimal as Money

import pytest

from quarry.plans import hotels as H

# Two guests share a name, one never books; two hotels share a name, one lacks city and stars, one is never booked.
GUESTS = [(1, "Moreau Lea", "l1@x", "01"), (2, "Petit Hugo", None, "02"), (3, "Moreau Lea", "l3@x", None),
          (4, "Blanc Zoe", "z@x", "04")]
HOTELS = [(10, "Aster", "Paris", 5), (11, "Aster", "Lyon", 3), (12, "Cedre", None, None), (13, "Dune", "Paris", 4)]
# The first booking was loaded twice; one ends before it starts, one has no end and price, one no guest,
# one an unknown hotel.
BOOKINGS = [
    (1, 1, 10, date(2024, 1, 1), date(2024, 1, 4), Money("300.00")),
    (1, 1, 10, date(2024, 1, 1), date(2024, 1, 4), Money("300.00")),
    (2, 1, 11, date(2024, 2, 1), date(2024, 2, 2), Money("80.50")),
    (3, 2, 10, date(2024, 3, 5), date(2024, 3, 3), Money("200.00")),
    (4, 3, 11, date(2024, 1, 10), date(2024, 1, 20), Money("700.25")),
    (5, 3, 12, date(2024, 5, 1), None, None),
    (6, None, 10, date(2024, 6, 1), date(2024, 6, 2), Money("99.99")),
    (7, 2, 99, date(2024, 6, 1), date(2024, 6, 8), Money("10.00")),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "g": spark.createDataFrame(GUESTS, "client_id long, nom string, email string, telephone string"),
        "h": spark.createDataFrame(HOTELS, "hotel_id long, nom string, ville string, etoiles int"),
        "r": spark.createDataFrame(BOOKINGS, "reservation_id long, client_id long, hotel_id long, date_debut date, "
                                             "date_fin date, prix_total decimal(10,2)"),
    }


# Report, its tables in order, its rows, and whether their order counts.
REPORTS = [
    (H.bookings_per_client, "gr", [("Moreau Lea", 5), ("Petit Hugo", 2), ("Blanc Zoe", 0)], True),
    # 3 + 3 + 1 + 10 nights; 7 - 2 nights.
    (H.long_stay_clients, "gr", [("Moreau Lea", 5, 17), ("Petit Hugo", 2, 5)], True),
    (H.client_hotels, "grh", [("Moreau Lea", "Aster", "Paris", 5)] * 2 + [("Moreau Lea", "Aster", "Lyon", 3)] * 2
     + [("Moreau Lea", "Cedre", None, None), ("Petit Hugo", "Aster", "Paris", 5)], False),
    (H.repeat_booked, "hr", [("Aster", "Paris", 4), ("Aster", "Lyon", 2)], True),
    (H.unbooked, "hr", [("Dune", "Paris", 4)], False),
    (H.luxury_clients, "grh", [("Moreau Lea", "l1@x"), ("Petit Hugo", None)], False),
    (H.revenue, "hr", [("Aster", "Paris", 5, Money("899.99")), ("Aster", "Lyon", 3, Money("780.75")),
                       ("Cedre", None, None, Money(0)), ("Dune", "Paris", 4, Money(0))], False),
    (H.revenue_by_city, "hr", [("Paris", 1, 4, Money("899.99")), ("Lyon", 1, 2, Money("780.75")), (None, 1, 1, None)],
     True),
    (H.top_clients, "rg", [(1, "Moreau Lea", 3, Money("680.50"), Money("226.833333")),
                           (3, "Moreau Lea", 2, Money("700.25"), Money("700.25")),
                           (2, "Petit Hugo", 2, Money("210.00"), Money("105.00"))], False),
    (H.overview, "ghr", [("Total Clients", 4), ("Total Hotels", 4), ("Total Reservations", 8), ("Revenu Total", 1690)],
     False),
    (H.most_popular, "hr", [("Aster", "Paris", 5, 4, Money("899.99")), ("Aster", "Lyon", 3, 2, Money("780.75")),
                            ("Cedre", None, None, 1, None)], True),
    (H.by_stars, "hr", [(5, 4, Money("899.99"), Money("224.9975")), (3, 2, Money("780.75"), Money("390.375")),
                        (None, 1, None, None)], True),
]


@pytest.mark.parametrize("report,names,want,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report(tables, report, names, want, ordered):
    got = [tuple(row) for row in report(*(tables[n] for n in names)).collect()]
    assert got == want if ordered else sorted(got, key=str) == sorted(want, key=str) or set(got) == set(want)
    assert len(got) == len(want)


def test_booking_details(tables):
    got = H.booking_details(tables["r"], tables["g"], tables["h"], n=3).collect()
    assert [tuple(r)[:4] for r in got] == [(1, "Moreau Lea", "Aster", "Paris")] * 2 + [(2, "Moreau Lea", "Aster", "Lyon")]
