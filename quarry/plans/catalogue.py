"""The film catalogue: one document per film with the names of its director and cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.skew import salted_join
from quarry.plans.films import rejected_texts
from quarry.session import materialize
from quarry.sources.json_docs import parse_artists, parse_films, read_concatenated, with_cast
from quarry.sources.text import write_csv


def people(films: DataFrame, artists: DataFrame) -> DataFrame:
    """The director (``at`` 0) and the cast of each film, with their names and whether they are ``known``.

    ``films`` and ``artists`` are parsed documents with a ``place``.  Of
    accepted documents with one id the last counts; those without an id are
    left out.  The row of the director carries what the catalogue says
    ``about`` the film.
    """
    accepted = with_cast(films.where("reason is null and f._id is not null"))
    director = F.struct(F.get_json_object("f.director", "$._id").alias("_id"), F.lit(None).cast("string").alias("role"))
    about = F.struct("f.title", F.expr("try_cast(f.year as int)").alias("year"), "f.genre", "f.country")
    latest = accepted.groupBy(F.col("f._id").alias("film_id")).agg(F.max_by(F.struct(
        about.alias("about"), F.concat(F.array(director), F.coalesce("cast", F.array())).alias("people")), "place").alias("film"))
    entries = latest.select("film_id", "film.about", F.posexplode("film.people").alias("at", "entry")).select(
        "film_id", F.when(F.col("at") == 0, F.col("about")).alias("about"), "at",
        F.col("entry._id").alias("artist_id"), "entry.role")
    names = (artists.where("reason is null and a._id is not null").groupBy(F.col("a._id").alias("artist_id"))
             .agg(F.max_by(F.struct("a.first_name", "a.last_name"), "place").alias("name"))
             .select("artist_id", "name.*", F.lit(True).alias("known")))
    return salted_join(materialize(entries, "film_people"), names, "artist_id", "left")


def catalogue(named: DataFrame) -> DataFrame:
    """One row per film from its ``people``, the cast in the order of its document."""
    person = ["artist_id", "first_name", "last_name"]
    films = named.groupBy("film_id").agg(
        F.max("about").alias("about"), F.max(F.when(F.col("at") == 0, F.struct(*person))).alias("director"),
        F.sort_array(F.collect_list(F.when(F.col("at") > 0, F.struct("at", F.struct(*person, "role").alias("actor")))))
        .alias("cast"))
    return films.select("film_id", "about.*", "director", F.col("cast.actor").alias("actors"))


def build_catalogue(spark: SparkSession, films_path: str, artists_path: str, output: str) -> DataFrame:
    """Build the catalogue from files of JSON objects written back to back, and return it.

    Writes ``films`` (JSON, one object per line), ``rejected`` (CSV: file,
    reason and text of each rejected document) and ``unknown_artists`` (CSV:
    artists that films name but no document describes, with the number of
    those films) under ``output``.
    """
    films = materialize(parse_films(read_concatenated(spark, films_path, placed=True)), "films")
    artists = materialize(parse_artists(read_concatenated(spark, artists_path, placed=True)), "artists")
    named = materialize(people(films, artists), "named_people")
    result = materialize(catalogue(named), "catalogue")
    result.write.option("ignoreNullFields", False).json(f"{output}/films")
    write_csv(rejected_texts(films, artists), f"{output}/rejected")
    unknown = named.where("known is null and artist_id is not null").select("artist_id", "film_id").distinct()
    write_csv(unknown.groupBy("artist_id").agg(F.count("*").alias("films")), f"{output}/unknown_artists")
    return result
