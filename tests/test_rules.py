"""Rules of the document flattening and booking analyses on small invented rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import films as M
from quarry.plans import hotels as H

# Made-up film documents covering each acceptance rule.
FILM_DOCS = [
    (1, '{"_id": "movie:1", "title": "A, B", "year": 2001, "genre": "drama", "country": "US",'
        ' "director": {"_id": "artist:9"}, "actors": [{"_id": "artist:1", "role": "X, Y"},'
        ' {"_id": "artist:2", "role": "Z"}, {"_id": "artist:3"}, {"_id": "artist:4", "role": "W"}]}'),
    (2, '{"_id": "movie:2", "title": "T", "year": 2002, "country": "US", "director": {"_id": "a"}}'),
    (3, '{"_id": "movie:3", "title": "T", "year": 2003, "genre": null, "country": "FR",'
        ' "director": {"_id": "artist:9"}, "actors": null}'),
    (4, '{"_id": "movie:4", "title": null, "year": 1, "genre": "g", "country": "US",'
        ' "director": {"_id": "x"}}'),
    (5, '{"_id": "movie:5", "title": "T", "year": 1, "genre": "g", "country": "US", "director": null}'),
    (6, '{"_id": "movie:6", "title": "T", "year": 1, "genre": "g", "country": "US", "director": {}}'),
    (7, '{"_id": "movie:7", "title": "T", "year": 1, "genre": "g", "country": "US", "director": "d"}'),
    (8, '{"_id": "movie:8", "title": "cut'),
    (9, '{\r\n  "_id": "movie:9",\r\n  "title": "CRLF",\r\n  "year": 1999,\r\n  "genre": "g",\r\n'
        '  "country": "US",\r\n  "director": {"_id": "artist:1"},\r\n'
        '  "actors": [{"_id": "artist:1", "role": null}, {"_id": "artist:2", "role": "R"}]\r\n}'),
    (10, '{"_id": "movie:10", "title": "T", "year": 1, "genre": "g", "country": "US",'
         ' "director": {"_id": "x"}} trailing'),
    (11, '[1, 2]'),
    (12, '{"_id": "movie:12", "title": "Q", "actors": [{"_id": "artist:5", "role": "P"}]}'),
]


def _docs(spark):
    return spark.createDataFrame([(i, "f.json", b) for i, b in FILM_DOCS],
                                 "doc_id long, file_name string, body string")


def test_film_acceptance_and_reasons(spark):
    docs = _docs(spark)
    films = {r.film_id: r for r in M.films_of(docs).collect()}
    assert set(films) == {"movie:1", "movie:3", "movie:9"}
    assert films["movie:1"].title == "A; B" and films["movie:1"].year == 2001
    assert films["movie:3"].genre is None and films["movie:9"].director_id == "artist:1"
    no_artists = spark.createDataFrame([], "doc_id long, file_name string, body string")
    reasons = {r.doc_id: r.reason for r in M.rejects(docs, no_artists).collect()}
    assert reasons == {2: "missing:genre", 4: "null:title", 5: "null:director",
                       6: "missing:director._id", 7: "missing:director._id", 8: "unparsable",
                       10: "unparsable", 11: "unparsable", 12: "missing:year"}


def test_cast_walk_stops_at_first_incomplete_entry(spark):
    roles = sorted(tuple(r) for r in M.roles_of(_docs(spark)).collect())
    # movie:12 is rejected as a film (no year) but still yields its cast entry.
    assert roles == [("movie:1", "A; B", "artist:1", "X; Y"), ("movie:1", "A; B", "artist:2", "Z"),
                     ("movie:12", "Q", "artist:5", "P")]


def test_artist_rules(spark):
    # Made-up artist documents: one complete, one with an explicit null, one missing a key.
    docs = spark.createDataFrame([
        (1, "a.json", '{"_id": "artist:1", "last_name": "L, M", "first_name": null, "birth_date": "1920"}'),
        (2, "a.json", '{"_id": "artist:2", "last_name": "L", "first_name": "F"}'),
    ], "doc_id long, file_name string, body string")
    artists = [tuple(r) for r in M.artists_of(docs).collect()]
    assert artists == [("artist:1", "L, M", None, "1920")]
    films = spark.createDataFrame([], "doc_id long, file_name string, body string")
    assert [tuple(r) for r in M.rejects(films, docs).collect()] == [("artist", 2, "missing:birth_date")]


SCHEMA = ("reservation_id long, client_id long, hotel_id long, date_debut date, date_fin date, "
          "prix_total decimal(10,2)")


def test_nights_fall_in_their_own_month(spark):
    d = dt.date
    r = spark.createDataFrame([
        (1, 1, 10, d(2023, 1, 30), d(2023, 2, 2), Decimal("10.00")),
        (2, 1, 10, d(2023, 1, 5), d(2023, 1, 5), None),
        (3, 1, 10, d(2023, 1, 5), None, None),
        (4, 1, 10, d(2023, 3, 5), d(2023, 3, 1), None),
        (5, 1, 11, d(2023, 12, 31), d(2024, 1, 1), None),
    ], SCHEMA)
    h = spark.createDataFrame([(10, "A", "Nice", 5), (11, "B", None, None)],
                              "hotel_id long, nom string, ville string, etoiles int")
    got = sorted((r.ville or "", r.month.isoformat(), r.nights, r.bookings)
                 for r in H.stays_by_city_month(h, r).collect())
    assert got == [("", "2023-12-01", 1, 1), ("Nice", "2023-01-01", 2, 1),
                   ("Nice", "2023-02-01", 1, 1)]


def test_long_stays_and_luxury_rules(spark):
    d = dt.date
    r = spark.createDataFrame([
        (1, 1, 10, d(2023, 1, 1), d(2023, 1, 4), None),
        (2, 1, 11, d(2023, 1, 9), d(2023, 1, 8), None),
        (3, 2, 11, d(2023, 1, 1), None, None),
        (4, 3, 12, d(2023, 1, 1), d(2023, 1, 9), None),
    ], SCHEMA)
    g = spark.createDataFrame([(1, "Adam Noé", "a@x"), (2, "Adam Noé", None), (3, "Roy Ana", "r@x")],
                              "client_id long, nom string, email string")
    h = spark.createDataFrame([(10, "A", "Nice", 5), (11, "B", "Lyon", None), (12, "C", "Nice", 4)],
                              "hotel_id long, nom string, ville string, etoiles int")
    stays = [tuple(x) for x in H.long_stay_clients(g, r).collect()]
    # Adam Noé's nights sum to 3 - 1 = 2, not above the threshold of 2.
    assert stays == [("Roy Ana", 1, 8)]
    lux = [tuple(x) for x in H.luxury_clients(g, r, h).collect()]
    assert lux == [("Adam Noé", "a@x")]
    assert [tuple(x) for x in H.luxury_clients(g, r, h, above=3).collect()] == [
        ("Adam Noé", "a@x"), ("Roy Ana", "r@x")]


def test_concatenated_reader_tolerates_leading_mark(spark, scratch):
    from quarry.sources.json_docs import read_concatenated
    with open(f"{scratch}/docs.json", "w", encoding="utf-8") as f:
        f.write('\ufeff\n{\n  "a": 1\n}\n{\r\n  "b": 2\r\n}\n')
    bodies = [r.body for r in read_concatenated(spark, f"{scratch}/docs.json").collect()]
    assert [b.replace("\r", "").replace("\n", "").replace(" ", "") for b in bodies] == ['{"a":1}', '{"b":2}']
