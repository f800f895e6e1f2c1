import collections

import pytest

from quarry.plans import films as M
from tests.support import check_against_sql, duck

CASES = [
    (M.film_flatten, M.FILM_FLATTEN_SQL),
    (M.film_flatten_artists, M.FILM_FLATTEN_ARTISTS_SQL),
    (M.film_flatten_roles, M.FILM_FLATTEN_ROLES_SQL),
    (M.film_doc_rejects, M.FILM_DOC_REJECTS_SQL),
    (M.film_count_by_year, M.FILM_COUNT_BY_YEAR_SQL),
    (M.film_count_by_director, M.FILM_COUNT_BY_DIRECTOR_SQL),
    (M.film_role_triples, M.FILM_ROLE_TRIPLES_SQL),
    (M.film_cast_details, M.FILM_CAST_DETAILS_SQL),
    (M.film_cast_size, M.FILM_CAST_SIZE_SQL),
    (M.film_artist_activity, M.FILM_ARTIST_ACTIVITY_SQL),
    (M.film_genre_by_decade, M.FILM_GENRE_BY_DECADE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    check_against_sql(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["tables_dir", "odd_tables_dir"])
def test_collaboration_distance_equals_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d).execute(f"SELECT DISTINCT actor_id, film_id FROM {M._TRIPLES}").fetchall()
    by_film = collections.defaultdict(set)
    by_actor = collections.defaultdict(set)
    for actor, film in rows:
        if actor is not None and film is not None:
            by_film[film].add(actor)
            by_actor[actor].add(film)
    dist = {"artist:1": 0}
    frontier = ["artist:1"]
    while frontier:
        nxt = []
        for a in frontier:
            for f in by_actor[a]:
                for b in by_film[f]:
                    if b not in dist:
                        dist[b] = dist[a] + 1
                        nxt.append(b)
        frontier = nxt
    got = {r.artist_id: r.distance for r in M.artist_collaboration_distance(spark, d).collect()}
    assert got == dist


def test_distance_on_invented_casts(spark):
    roles = spark.createDataFrame(
        [("movie:1", "t", "a1", "r"), ("movie:1", "t", "a2", "r"), ("movie:2", "t", "a2", "r"),
         ("movie:2", "t", "a3", "r"), ("movie:3", "t", "a9", "r"), ("movie:1", "t", "a1", "r2")],
        "film_id string, film_title string, actor_id string, role string")
    got = {r.artist_id: r.distance for r in M.collaboration_distance(roles, "a1").collect()}
    assert got == {"a1": 0, "a2": 1, "a3": 2}


def _write_concatenated(spark, docs, path, crlf=False):
    """Bodies of each file in doc_id order, each followed by one line feed."""
    from pyspark.sql import functions as F
    body = F.regexp_replace("body", "\r?\n", "\r\n") if crlf else F.col("body")
    (docs.select("file_name", "doc_id", body.alias("body"))
     .repartition("file_name").sortWithinPartitions("file_name", "doc_id")
     .select(F.col("body").alias("value"))
     .write.text(path))


@pytest.mark.parametrize("split_bytes", ["2048", "128MB"])
def test_json_files_independent_of_split_size(spark, tables_dir, scratch, split_bytes):
    fd = spark.read.parquet(f"{tables_dir}/film_docs.parquet")
    ad = spark.read.parquet(f"{tables_dir}/artist_docs.parquet")
    _write_concatenated(spark, fd, f"{scratch}/films")
    _write_concatenated(spark, ad, f"{scratch}/artists", crlf=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = {r.output: r.n_rows for r in M.json_files_to_csv(
            spark, f"{scratch}/films", f"{scratch}/artists", f"{scratch}/out").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    con = duck(tables_dir)
    want = {
        "films": con.execute(f"SELECT count(*) FROM {M._FILMS}").fetchone()[0],
        "artists": con.execute(f"SELECT count(*) FROM {M._ARTISTS}").fetchone()[0],
        "film_actors": con.execute(f"SELECT count(*) FROM {M._ROLES}").fetchone()[0],
        "rejected": con.execute(f"SELECT count(*) FROM ({M.FILM_DOC_REJECTS_SQL})").fetchone()[0],
    }
    assert got == want


def test_csv_outputs_round_trip(spark, tables_dir, scratch):
    fd = spark.read.parquet(f"{tables_dir}/film_docs.parquet")
    ad = spark.read.parquet(f"{tables_dir}/artist_docs.parquet")
    _write_concatenated(spark, fd, f"{scratch}/films")
    _write_concatenated(spark, ad, f"{scratch}/artists")
    M.json_files_to_csv(spark, f"{scratch}/films", f"{scratch}/artists", f"{scratch}/out")

    def read_back(name, schema):
        return (spark.read.schema(schema).option("header", True).option("quote", '"')
                .option("escape", '"').option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(f"{scratch}/out/{name}"))

    def norm(rows):
        return sorted(tuple(None if v == "" else v for v in r) for r in rows)

    artists = read_back("artists.csv", "artist_id string, last_name string, first_name string, "
                                       "birth_date string")
    assert norm(artists.collect()) == norm(M.artists_of(ad).collect())
    films = read_back("films.csv", "film_id string, title string, year int, genre string, "
                                   "country string, director_id string")
    assert norm(films.collect()) == norm(M.films_of(fd).collect())


def test_cast_join_hot_split_on_real_tables(spark, tables_dir):
    from quarry.session import session_conf

    # With 2000 partitions every artist above 1/2000 of the cast entries is joined by broadcast.
    with session_conf(spark, {"spark.sql.shuffle.partitions": "2000"}):
        got = M.film_cast_details(spark, tables_dir).collect()
    check_against_sql(spark.createDataFrame(got, M.film_cast_details(spark, tables_dir).schema),
                      duck(tables_dir), M.FILM_CAST_DETAILS_SQL)
