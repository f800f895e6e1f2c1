"""Film analyses over JSON documents: ``film_docs`` and ``artist_docs`` (doc_id, file_name, body).

Documents are parsed once (see :mod:`quarry.sources.json_docs`) into three
flat relations: films, artists and roles (one row per cast entry).  Queries
collapse rows repeated whole where they say so.  A few artists are very
prolific; counts per artist or film are aggregated on the roles before they
meet the artists, and the cast join itself is left to adaptive execution,
which splits a hot key's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import full_match
from quarry.operators.graph import shared_group_distances
from quarry.operators.groups import lasting_groups
from quarry.operators.skew import salted_join
from quarry.plans.common import write_result
from quarry.session import materialize
from quarry.sources.json_docs import (
    flatten_artists,
    flatten_films,
    flatten_roles,
    parse_artists,
    parse_films,
    read_concatenated,
)
from quarry.sources.text import write_csv, write_delimited
from quarry.tables import read_table

MOVIE_ID = r"movie:.*"


def films_of(film_docs: DataFrame) -> DataFrame:
    return flatten_films(parse_films(film_docs))


def artists_of(artist_docs: DataFrame) -> DataFrame:
    return flatten_artists(parse_artists(artist_docs))


def roles_of(film_docs: DataFrame) -> DataFrame:
    return flatten_roles(parse_films(film_docs))


def rejects(film_docs: DataFrame, artist_docs: DataFrame) -> DataFrame:
    """Every rejected document with its kind and reason."""
    f = parse_films(film_docs).where(F.col("reason").isNotNull()).select(
        F.lit("film").alias("kind"), "doc_id", "reason")
    a = parse_artists(artist_docs).where(F.col("reason").isNotNull()).select(
        F.lit("artist").alias("kind"), "doc_id", "reason")
    return f.unionByName(a)


def count_by_year(films: DataFrame, country: str = "US") -> DataFrame:
    return (films.distinct().where(F.col("country") == F.lit(country))
            .groupBy("year").agg(F.count(F.lit(1)).alias("nb_films")))


def count_by_director(films: DataFrame, country: str = "US") -> DataFrame:
    return (films.distinct().where(F.col("country") == F.lit(country))
            .groupBy("director_id").agg(F.count(F.lit(1)).alias("nb_films")))


def genre_by_decade(films: DataFrame) -> DataFrame:
    """Films (repeated rows collapsed) per genre and decade of release; null year or genre are groups."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return (films.distinct().groupBy("genre", decade.alias("decade"))
            .agg(F.count(F.lit(1)).alias("nb_films")))


def role_triples(roles: DataFrame) -> DataFrame:
    """Distinct roles whose film id is a movie id (whole-string match), any country."""
    return roles.distinct().where(full_match("film_id", MOVIE_ID))


def cast_details(triples: DataFrame, artists: DataFrame) -> DataFrame:
    """Roles with the actor's names; unknown actors drop, namesakes stay distinct.

    Every cast entry survives, so the entries of very prolific artists are
    dealt over several tasks (see :mod:`quarry.operators.skew`).
    """
    a = artists.distinct().select(F.col("artist_id").alias("actor_id"),
                                  F.col("first_name").alias("actor_first_name"),
                                  F.col("last_name").alias("actor_last_name"))
    return salted_join(triples, a, "actor_id").select(
        "film_id", "film_title", "actor_id", "actor_first_name", "actor_last_name", "role")


def _artist_rows_per_id(artists: DataFrame) -> DataFrame:
    """How many distinct artist rows carry each id (a cast entry matches each of them)."""
    return artists.distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("copies"))


def cast_size(films: DataFrame, triples: DataFrame, artists: DataFrame,
              country: str = "US") -> DataFrame:
    """Cast size of each film of ``country``, counting only entries of known artists.

    Roles are totalled per (film, actor) and weighted by the number of
    matching artist rows before being summed per film, so no join ever
    carries one row per cast entry and artist.
    """
    per_pair = triples.groupBy("film_id", "actor_id").agg(F.count(F.lit(1)).alias("n"))
    weighted = per_pair.join(_artist_rows_per_id(artists).withColumnRenamed("artist_id", "actor_id"),
                             "actor_id")
    per_film = weighted.groupBy("film_id").agg(F.sum(F.col("n") * F.col("copies")).alias("cast"))
    chosen = films.distinct().where(F.col("country") == F.lit(country))
    return chosen.join(per_film, "film_id", "left").select(
        "film_id", "title", "year",
        F.coalesce(F.col("cast"), F.lit(0)).cast("bigint").alias("nb_actors"))


def artist_activity(films: DataFrame, triples: DataFrame, artists: DataFrame,
                    country: str = "US") -> DataFrame:
    """For every artist: cast entries played (any country) and films directed in ``country``."""
    a = artists.distinct()
    played = (triples.groupBy(F.col("actor_id").alias("artist_id"))
              .agg(F.count(F.lit(1)).alias("roles"))
              .join(_artist_rows_per_id(a), "artist_id")
              .select("artist_id", (F.col("roles") * F.col("copies")).alias("played")))
    directed = (films.distinct().where(F.col("country") == F.lit(country))
                .groupBy(F.col("director_id").alias("artist_id"))
                .agg(F.count(F.lit(1)).alias("directed")))
    return (a.join(played, "artist_id", "left").join(directed, "artist_id", "left")
            .select("artist_id", "first_name", "last_name",
                    F.coalesce("played", F.lit(0)).cast("bigint").alias("nb_films_played"),
                    F.coalesce("directed", F.lit(0)).cast("bigint").alias("nb_films_directed")))


def collaboration_distance(triples: DataFrame, source: str = "artist:1") -> DataFrame:
    """Degrees of separation from ``source`` through shared film casts."""
    return shared_group_distances(triples, source, member="actor_id", group="film_id",
                                  node="artist_id", depth="distance")


def rejected_texts(parsed_films: DataFrame, parsed_artists: DataFrame) -> DataFrame:
    """File, reason and text of each rejected document of either kind."""
    kinds = {"film": parsed_films, "artist": parsed_artists}
    films, artists = (parsed.where("reason is not null").select(F.lit(kind).alias("kind"), "file_name", "reason", "body")
                      for kind, parsed in kinds.items())
    return films.unionByName(artists)


def json_files_to_csv(spark: SparkSession, films_path: str, artists_path: str,
                      output_path: str) -> DataFrame:
    """Convert concatenated pretty-printed film and artist JSON files into three CSV outputs.

    Writes ``films.csv``, ``artists.csv`` and ``film_actors.csv`` (header line,
    quoting only where needed, replacing earlier output) and ``rejected``
    (file, reason and text of each rejected document) under ``output_path``.
    Returns the row count written to each output.
    """
    film_docs = read_concatenated(spark, films_path)
    artist_docs = read_concatenated(spark, artists_path)
    # Parse each document once; the four outputs and their counts read the parsed rows.
    pf = materialize(parse_films(film_docs))
    pa = materialize(parse_artists(artist_docs))
    outputs = {
        "films": flatten_films(pf),
        "artists": flatten_artists(pa),
        "film_actors": flatten_roles(pf),
        "rejected": rejected_texts(pf, pa),
    }
    counts = []
    for name, df in outputs.items():
        target = f"{output_path.rstrip('/')}/{name}" + (".csv" if name != "rejected" else "")
        write_csv(df, target)
        counts.append((name, df.count()))
    return spark.createDataFrame(counts, "output string, n_rows bigint")


# Jobs over the input tables -------------------------------------------------

def _docs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "film_docs"), read_table(spark, tables_dir, "artist_docs")


def _parsed_once(film_docs: DataFrame) -> DataFrame:
    """Parsed film documents without their text, stored for jobs that need both the films and their casts."""
    return materialize(parse_films(film_docs).select("_keys", "f", "reason"), "parsed_films")


def film_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_of(_docs(spark, tables_dir)[0])


def film_flatten_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return artists_of(_docs(spark, tables_dir)[1])


def film_flatten_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles_of(_docs(spark, tables_dir)[0])


def film_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(*_docs(spark, tables_dir))


def film_count_by_year(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    return count_by_year(films_of(_docs(spark, tables_dir)[0]), country)


def film_count_by_director(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    return count_by_director(films_of(_docs(spark, tables_dir)[0]), country)


def film_genre_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_by_decade(films_of(_docs(spark, tables_dir)[0]))


def film_role_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return role_triples(roles_of(_docs(spark, tables_dir)[0]))


def film_cast_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast entries with names; the entries are written once so finding hot artists reparses nothing."""
    fd, ad = _docs(spark, tables_dir)
    return cast_details(materialize(role_triples(roles_of(fd)), "role_triples"), artists_of(ad))


def film_cast_size(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    fd, ad = _docs(spark, tables_dir)
    parsed = _parsed_once(fd)
    return cast_size(flatten_films(parsed), role_triples(flatten_roles(parsed)), artists_of(ad), country)


def film_artist_activity(spark: SparkSession, tables_dir: str, country: str = "US",
                         output: str | None = None) -> DataFrame:
    """Activity of every artist, also written as comma-separated lines to ``output``."""
    fd, ad = _docs(spark, tables_dir)
    parsed = _parsed_once(fd)
    result = artist_activity(flatten_films(parsed), role_triples(flatten_roles(parsed)), artists_of(ad), country)
    return write_result(result, "film_artist_activity", write_delimited, output)


def film_frequent_casts(spark: SparkSession, tables_dir: str, least_actors: int = 3, least_films: int = 2) -> DataFrame:
    """Groups of actors who keep working together, with the number of films they share."""
    fd, _ = _docs(spark, tables_dir)
    return lasting_groups(role_triples(roles_of(fd)), "film_id", "actor_id", least_actors, least_films).select(
        F.col("items").alias("actors"), F.col("baskets").alias("films"))


def artist_collaboration_distance(spark: SparkSession, tables_dir: str,
                                  source: str = "artist:1") -> DataFrame:
    return collaboration_distance(role_triples(roles_of(_docs(spark, tables_dir)[0])), source)


# SQL statements of the same results, for checking --------------------------
# DuckDB's JSON functions state the document rules independently of Spark's.

_FILM_PARSED = """(SELECT doc_id, body, ok, k,
  CASE WHEN ok THEN json_extract_string(body, '$._id') END AS id,
  CASE WHEN ok THEN json_extract_string(body, '$.title') END AS title,
  CASE WHEN ok THEN json_extract(body, '$.year') END AS year_json,
  CASE WHEN ok THEN json_extract_string(body, '$.genre') END AS genre,
  CASE WHEN ok THEN json_extract_string(body, '$.country') END AS country,
  CASE WHEN ok THEN json_extract(body, '$.director') END AS director
  FROM (SELECT doc_id, body, v AND json_type(CASE WHEN v THEN body END) = 'OBJECT' AS ok,
               CASE WHEN v AND json_type(CASE WHEN v THEN body END) = 'OBJECT'
                    THEN json_keys(CASE WHEN v THEN body END) END AS k
        FROM (SELECT *, json_valid(body) AS v FROM film_docs)))"""
_FILM_REASON = """CASE WHEN NOT ok THEN 'unparsable'
  WHEN NOT list_contains(k, '_id') THEN 'missing:_id'
  WHEN NOT list_contains(k, 'title') THEN 'missing:title'
  WHEN NOT list_contains(k, 'year') THEN 'missing:year'
  WHEN NOT list_contains(k, 'genre') THEN 'missing:genre'
  WHEN NOT list_contains(k, 'country') THEN 'missing:country'
  WHEN NOT list_contains(k, 'director') THEN 'missing:director'
  WHEN title IS NULL THEN 'null:title'
  WHEN director IS NULL OR json_type(director) = 'NULL' THEN 'null:director'
  WHEN json_type(director) <> 'OBJECT' OR NOT list_contains(json_keys(director), '_id')
    THEN 'missing:director._id' END"""
_FILMS = f"""(SELECT id AS film_id, replace(title, ',', ';') AS title,
  TRY_CAST(json_extract_string(year_json, '$') AS INTEGER) AS year, genre, country,
  json_extract_string(director, '$._id') AS director_id
  FROM {_FILM_PARSED} WHERE ({_FILM_REASON}) IS NULL)"""
_ARTIST_PARSED = """(SELECT doc_id, CASE WHEN ok THEN body END AS body, ok, k
  FROM (SELECT doc_id, body, v AND json_type(CASE WHEN v THEN body END) = 'OBJECT' AS ok,
               CASE WHEN v AND json_type(CASE WHEN v THEN body END) = 'OBJECT'
                    THEN json_keys(CASE WHEN v THEN body END) END AS k
        FROM (SELECT *, json_valid(body) AS v FROM artist_docs)))"""
_ARTIST_REASON = """CASE WHEN NOT ok THEN 'unparsable'
  WHEN NOT list_contains(k, '_id') THEN 'missing:_id'
  WHEN NOT list_contains(k, 'last_name') THEN 'missing:last_name'
  WHEN NOT list_contains(k, 'first_name') THEN 'missing:first_name'
  WHEN NOT list_contains(k, 'birth_date') THEN 'missing:birth_date' END"""
_ARTISTS = f"""(SELECT json_extract_string(body, '$._id') AS artist_id,
  json_extract_string(body, '$.last_name') AS last_name,
  json_extract_string(body, '$.first_name') AS first_name,
  json_extract_string(body, '$.birth_date') AS birth_date
  FROM {_ARTIST_PARSED} WHERE ({_ARTIST_REASON}) IS NULL)"""
_ROLES = f"""(WITH q AS (
    SELECT doc_id, id, title, json_extract(CASE WHEN ok THEN body END, '$.actors') AS actors
    FROM {_FILM_PARSED}
    WHERE ok AND list_contains(k, '_id') AND list_contains(k, 'title') AND title IS NOT NULL),
  e AS (
    SELECT q.doc_id, q.id, q.title, t.i, t.entry FROM q,
      LATERAL (SELECT generate_subscripts(json_extract(q.actors, '$[*]'), 1) AS i,
                      unnest(json_extract(q.actors, '$[*]')) AS entry) t
    WHERE json_type(q.actors) = 'ARRAY'),
  flagged AS (
    SELECT *, NOT coalesce(json_type(entry) = 'OBJECT' AND list_contains(json_keys(entry), '_id')
              AND list_contains(json_keys(entry), 'role')
              AND json_type(entry, '$.role') <> 'NULL', false) AS bad FROM e),
  stops AS (SELECT doc_id, min(i) AS stop FROM flagged WHERE bad GROUP BY doc_id)
  SELECT f.id AS film_id, replace(f.title, ',', ';') AS film_title,
         json_extract_string(f.entry, '$._id') AS actor_id,
         replace(json_extract_string(f.entry, '$.role'), ',', ';') AS role
  FROM flagged f LEFT JOIN stops s ON f.doc_id = s.doc_id
  WHERE s.stop IS NULL OR f.i < s.stop)"""
_TRIPLES = f"(SELECT DISTINCT * FROM {_ROLES} WHERE regexp_full_match(film_id, 'movie:.*'))"
_DETAILS = f"""(SELECT t.film_id, t.film_title, t.actor_id, a.first_name AS actor_first_name,
  a.last_name AS actor_last_name, t.role
  FROM {_TRIPLES} t JOIN (SELECT DISTINCT * FROM {_ARTISTS}) a ON t.actor_id = a.artist_id)"""

FILM_FLATTEN_SQL = f"SELECT * FROM {_FILMS}"
FILM_FLATTEN_ARTISTS_SQL = f"SELECT * FROM {_ARTISTS}"
FILM_FLATTEN_ROLES_SQL = f"SELECT * FROM {_ROLES}"
FILM_DOC_REJECTS_SQL = f"""
SELECT 'film' AS kind, doc_id, {_FILM_REASON} AS reason FROM {_FILM_PARSED}
WHERE ({_FILM_REASON}) IS NOT NULL
UNION ALL
SELECT 'artist', doc_id, {_ARTIST_REASON} FROM {_ARTIST_PARSED} WHERE ({_ARTIST_REASON}) IS NOT NULL"""
FILM_COUNT_BY_YEAR_SQL = f"""
SELECT year, count(*) AS nb_films FROM (SELECT DISTINCT * FROM {_FILMS}) WHERE country = 'US'
GROUP BY year"""
FILM_COUNT_BY_DIRECTOR_SQL = f"""
SELECT director_id, count(*) AS nb_films FROM (SELECT DISTINCT * FROM {_FILMS})
WHERE country = 'US' GROUP BY director_id"""
FILM_ROLE_TRIPLES_SQL = f"SELECT * FROM {_TRIPLES}"
FILM_CAST_DETAILS_SQL = f"SELECT * FROM {_DETAILS}"
FILM_CAST_SIZE_SQL = f"""
SELECT f.film_id, f.title, f.year, count(d.film_id) AS nb_actors
FROM (SELECT DISTINCT * FROM {_FILMS}) f LEFT JOIN {_DETAILS} d ON f.film_id = d.film_id
WHERE f.country = 'US' GROUP BY ALL"""
FILM_ARTIST_ACTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM {_ARTISTS}),
p AS (SELECT actor_id, count(*) AS n FROM {_DETAILS} GROUP BY actor_id),
d AS (SELECT director_id, count(*) AS n FROM (SELECT DISTINCT * FROM {_FILMS})
      WHERE country = 'US' GROUP BY director_id)
SELECT a.artist_id, a.first_name, a.last_name, coalesce(p.n, 0) AS nb_films_played,
       coalesce(d.n, 0) AS nb_films_directed
FROM a LEFT JOIN p ON a.artist_id = p.actor_id LEFT JOIN d ON a.artist_id = d.director_id"""
FILM_GENRE_BY_DECADE_SQL = f"""
SELECT genre, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, count(*) AS nb_films
FROM (SELECT DISTINCT * FROM {_FILMS}) GROUP BY ALL"""
