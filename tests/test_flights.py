import collections

import pytest
from pyspark.sql import functions as F

from quarry.plans import flights as FL
from tests.support import check_against_sql, duck

CASES = [
    (FL.flight_top_airports, FL.FLIGHT_TOP_AIRPORTS_SQL, True),
    (FL.flight_carrier_volume, FL.FLIGHT_CARRIER_VOLUME_SQL, False),
    (FL.flight_delay_by_year, FL.FLIGHT_DELAY_BY_YEAR_SQL, False),
    (FL.flight_delay_by_carrier, FL.FLIGHT_DELAY_BY_CARRIER_SQL, True),
    (FL.flight_top_routes, FL.FLIGHT_TOP_ROUTES_SQL, True),
    (FL.flight_route_delay_ratio, FL.FLIGHT_ROUTE_DELAY_RATIO_SQL, False),
    (FL.flight_carrier_delay_causes, FL.FLIGHT_CARRIER_DELAY_CAUSES_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, tables_dir, job, sql, ordered):
    check_against_sql(job(spark, tables_dir), duck(tables_dir), sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_tables_dir, job, sql, ordered):
    check_against_sql(job(spark, odd_tables_dir), duck(odd_tables_dir), sql, ordered=ordered)


def _delays_by_carrier(con):
    rows = con.execute(
        "SELECT UniqueCarrier, ArrDelay FROM flights WHERE Year > 1900 "
        "AND UniqueCarrier IS NOT NULL AND ArrDelay IS NOT NULL").fetchall()
    out = collections.defaultdict(list)
    for c, d in rows:
        out[c].append(d)
    return out


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_quantiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.carrier: r for r in FL.flight_arr_delay_quantiles_approx(spark, d).collect()}
    exact = _delays_by_carrier(duck(d))
    assert set(got) == set(exact)
    for carrier, values in exact.items():
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[carrier], name)
            smaller = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert v in values
            assert smaller <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_distinct_tails_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.carrier: r.est_tails for r in FL.flight_distinct_tails_approx(spark, d).collect()}
    exact = dict(duck(d).execute(
        "SELECT UniqueCarrier, count(DISTINCT TailNum) FROM flights WHERE Year > 1900 "
        "AND UniqueCarrier IS NOT NULL AND TailNum IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


def _bfs(edges, source):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist = {source: 0}
    frontier = [source]
    while frontier:
        nxt = []
        for a in frontier:
            for b in adj[a]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    nxt.append(b)
        frontier = nxt
    return dist


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_reachability_equals_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    edges = con.execute(
        "SELECT Origin, Dest FROM flights WHERE Year > 1900 AND Cancelled IS DISTINCT FROM 1 "
        "AND Origin IS NOT NULL AND Dest IS NOT NULL").fetchall()
    counts = collections.Counter(a for a, _ in edges)
    source = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = _bfs(edges, source)
    got = {r.airport: r.hops for r in FL.flight_airport_reachability(spark, d).collect()}
    assert got == want


def test_reachability_on_invented_legs(spark):
    cols = [name for name, _ in FL.FLIGHT_COLUMNS]
    def row(o, d, cancelled=0):
        values = {c: None for c in cols}
        values.update(Year=2005, Origin=o, Dest=d, Cancelled=cancelled)
        return tuple(values[c] for c in cols)
    f = spark.createDataFrame(
        [row("A", "B"), row("A", "B"), row("B", "C"), row("C", "A"), row("A", "D", 1),
         row("E", "A"), row("A", None)], FL.FLIGHT_SCHEMA)
    got = {r.airport: r.hops for r in FL.airport_reachability(f).collect()}
    assert got == {"A": 0, "B": 1, "C": 2}


def test_top_airports_keeps_null_sides_apart(spark):
    cols = [name for name, _ in FL.FLIGHT_COLUMNS]
    def row(o, d, year=2004):
        values = {c: None for c in cols}
        values.update(Year=year, Origin=o, Dest=d)
        return tuple(values[c] for c in cols)
    f = spark.createDataFrame([row("A", None), row(None, "A"), row(None, "B"), row("A", "B", None)],
                              FL.FLIGHT_SCHEMA)
    got = [tuple(r) for r in FL.top_airports(f).collect()]
    assert got == [("A", 1, 1, 2), (None, 2, 0, 2), ("B", 0, 1, 1), (None, 0, 1, 1)]


def test_flight_files_round_trip(spark, tables_dir, scratch):
    flights = spark.read.parquet(f"{tables_dir}/flights.parquet")
    rendered = flights.select(*[
        F.coalesce(F.col(n).cast("string"), F.lit("NA" if k == "I" else "")).alias(n)
        for n, k in FL.FLIGHT_COLUMNS])
    (rendered.repartition(3).write.option("header", True).option("quote", "")
     .option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{scratch}/flights"))
    got = FL.read_flight_files(spark, f"{scratch}/flights/*.csv")
    check_against_sql(got, duck(tables_dir), FL.FLIGHT_FILES_LOAD_SQL)


def test_classifier_beats_a_constant_on_held_out_year(spark, tables_dir):
    from quarry.plans import flight_model as FM
    scored = FM.flight_delay_classifier(spark, tables_dir)
    last = spark.read.parquet(f"{tables_dir}/flights.parquet").agg(F.max("Year")).first()[0]
    assert {r.Year for r in scored.select("Year").distinct().collect()} == {last}
    assert scored.where("p_late < 0 OR p_late > 1").count() == 0
    assert FM.area_under_roc(scored) > 0.52
