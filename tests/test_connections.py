"""One-stop connections of an invented dense schedule against all pairs of its flights."""

import random

from quarry.plans.connections import one_stop_connections

DDL = ("Year int, Month int, DayofMonth int, CRSDepTime int, CRSArrTime int, CRSElapsedTime int, "
       "Origin string, Dest string, Cancelled int")


def _minutes(clock):
    return clock // 100 * 60 + clock % 100


def test_dense_days_equal_all_pairs_without_joining_them(spark):
    rnd = random.Random(4)

    def clock():
        return rnd.randint(0, 23) * 100 + rnd.choice([0, 15, 30, 59])

    # Codes appear in no order; the same day of another month or year is another day.
    rows = [(rnd.choice([2003, 2004]), rnd.choice([1, 2, 5]), rnd.randint(1, 2), clock(), clock(), rnd.randint(30, 300),
             rnd.choice("DBCAE"), rnd.choice("DBCAEF"), rnd.choice([0, 0, 0, 1, None])) for _ in range(1200)]
    legs = [r for r in rows if r[8] != 1]
    best = {}
    for a in legs:
        for b in legs:
            gap = _minutes(b[3]) - _minutes(a[4])
            if a[:3] == b[:3] and a[7] == b[6] and a[6] != b[7] and a[4] > a[3] and gap >= 45:
                found = a[5] + gap + b[5], a[7]
                best[a[6], b[7]] = min(found, best.get((a[6], b[7]), found))
    got = one_stop_connections(spark.createDataFrame(rows + rows[:50], DDL))
    assert {(r.origin, r.dest): (r.minutes, r.via) for r in got.collect()} == best
    # A join would make a row for each pair of airports on each day.
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_each_leg_moves_once_and_equal_connections_name_the_first_stop(spark):
    legs = [("A", "C", 800, 900, 60), ("C", "D", 1000, 1100, 60), ("A", "B", 800, 900, 60), ("B", "D", 1000, 1100, 60),
            ("B", "B", 700, 750, 50), ("A", "B", 2300, 10, 70), (None, "B", 800, 900, 60), ("B", "E", None, 1100, 60)]
    # The same two connections on days far apart, and each leg twice.
    rows = [(2004, 1, day, leaves, arrives, takes, origin, dest, None)
            for origin, dest, leaves, arrives, takes in legs for day in (3, 3, 30, None)]
    got = one_stop_connections(spark.createDataFrame(rows, DDL))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, got.collect())) == [("A", "D", 180, "B"), ("B", "D", 240, "B")]
    assert one_stop_connections(spark.createDataFrame([], DDL)).collect() == []
