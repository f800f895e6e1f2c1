"""The film catalogue against a plain reading of the same documents."""

import json

from quarry.plans.catalogue import build_catalogue


def plain(films, artists):
    """The catalogue of documents in order; the last of those with one id counts."""
    def accepted(bodies, keys):
        for body in bodies:
            try:
                doc = json.loads(body)
            except ValueError:
                continue
            if all(k in doc for k in keys) and doc["_id"] is not None:
                yield doc["_id"], doc

    names = dict(accepted(artists, ["_id", "last_name", "first_name", "birth_date"]))
    out = {}
    for key, doc in accepted(films, ["_id", "title", "year", "genre", "country", "director"]):
        if doc["title"] is None or "_id" not in (doc["director"] or {}):
            continue
        cast = []
        for entry in doc.get("actors") or []:
            if "_id" not in entry or entry.get("role") is None:
                break
            cast.append((entry["_id"], entry["role"]))

        def person(artist):
            known = names.get(artist, {})
            return artist, known.get("first_name"), known.get("last_name")

        out[key] = (doc["title"], doc["year"], doc["genre"], doc["country"], person(doc["director"]["_id"]),
                    [(*person(a), role) for a, role in cast])
    return out


def rows(df):
    return {r.film_id: (r.title, r.year, r.genre, r.country, tuple(r.director), [tuple(a) for a in r.actors])
            for r in df.collect()}


def write(spark, bodies, folder):
    spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i long, value string").repartitionByRange(3, "i") \
        .sortWithinPartitions("i").select("value").write.text(folder)


def test_whole_tables(spark, tables_dir, odd_tables_dir, scratch):
    for i, folder in enumerate((tables_dir, odd_tables_dir)):
        bodies = [[r.body for r in spark.read.parquet(f"{folder}/{name}.parquet").orderBy("doc_id").select("body").collect()]
                  for name in ("film_docs", "artist_docs")]
        for name, docs in zip(("films", "artists"), bodies):
            write(spark, docs, f"{scratch}/{i}/{name}")
        got = build_catalogue(spark, f"{scratch}/{i}/films", f"{scratch}/{i}/artists", f"{scratch}/{i}/out")
        assert got.count() > 50 and rows(got) == plain(*bodies)


def test_later_documents_replace_earlier_ones(spark, scratch):
    def film(title, actors, **more):
        return json.dumps({"_id": "m1", "title": title, "year": None, "genre": "x", "country": None,
                           "director": {"_id": "a2"}, "actors": actors} | more, indent=1)

    def artist(key, name):
        return json.dumps({"_id": key, "last_name": name, "first_name": None, "birth_date": "1900"}, indent=1)

    twice = [{"_id": "a1", "role": "r, s"}, {"_id": "a9", "role": ""}, {"_id": "a1", "role": "b"}, {"_id": "a1"}]
    films = [film("old", []), film("new, longer", twice), film("no id", [], _id=None), '{\n "title": "cut']
    films += [film("bare", None, _id="m2", director={"_id": None})]
    artists = [artist("a1", "before"), artist("a1", "after"), artist("a2", "d"), '{"_id": "a2"}']
    write(spark, films, f"{scratch}/films")
    write(spark, artists, f"{scratch}/artists")
    got = rows(build_catalogue(spark, f"{scratch}/films", f"{scratch}/artists", f"{scratch}/out"))
    assert got == plain(films, artists) == {
        "m1": ("new, longer", None, "x", None, ("a2", None, "d"),
               [("a1", None, "after", "r, s"), ("a9", None, None, ""), ("a1", None, "after", "b")]),
        "m2": ("bare", None, "x", None, (None, None, None), [])}
    stored = spark.read.schema("film_id string, actors array<struct<role: string>>").json(f"{scratch}/out/films")
    assert {r.film_id: len(r.actors) for r in stored.collect()} == {"m1": 3, "m2": 0}
    unknown = spark.read.option("header", True).csv(f"{scratch}/out/unknown_artists")
    assert [tuple(r) for r in unknown.collect()] == [("a9", "1")]
    rejected = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/out/rejected")
    assert sorted((r.kind, r.reason) for r in rejected.collect()) == [("artist", "missing:last_name"), ("film", "unparsable")]
