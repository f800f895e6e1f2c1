"""JSON documents: concatenated pretty-printed files, validation and flattening.

Film and artist documents arrive either one per row (a ``body`` column) or as
files of pretty-printed objects written back to back.  Each document is
parsed once into text fields; presence of a key is checked separately from
its value, so a missing key rejects a document while an explicit null is
kept as null.

Film documents look like::

    {"_id": "movie:1", "title": ..., "year": 1944, "genre": ..., "summary": ...,
     "country": "US", "director": {"_id": "artist:62"},
     "actors": [{"_id": "artist:365", "role": ...}, ...]}

and artist documents like ``{"_id": "artist:1", "last_name": ...,
"first_name": ..., "birth_date": "1920"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import replace_commas

# Keys a film document must have, in the order a rejection names the first missing one.
FILM_KEYS = ["_id", "title", "year", "genre", "country", "director"]
# Keys an artist document must have, in the same sense.
ARTIST_KEYS = ["_id", "last_name", "first_name", "birth_date"]

_FILM_FIELDS = "_id STRING, title STRING, year STRING, genre STRING, country STRING, " \
               "director STRING, actors STRING"
_ARTIST_FIELDS = "_id STRING, last_name STRING, first_name STRING, birth_date STRING"


def read_concatenated(spark: SparkSession, path: str, placed: bool = False) -> DataFrame:
    """Documents of files holding pretty-printed JSON objects back to back.

    A document starts at each line whose first character is ``{``.  The files
    are cut at every line feed followed by ``{``, which keeps the read
    splittable: a large file is read by many tasks and no file is ever held
    whole in memory.  LF and CRLF line ends both work.  Returns
    ``(file_name, body)``; if ``placed``, also ``place``, which orders the
    documents by file name and by where they stand in the file.
    """
    raw = spark.read.option("lineSep", "\n{").text(path)
    # A byte-order mark may precede a file's first object; blank lines there are a piece of their own.
    text = F.regexp_replace(F.col("value"), r"\A\x{FEFF}", "")
    body = F.when(text.startswith("{"), text).otherwise(F.concat(F.lit("{"), text))
    # The part of a file that one task reads has a start of its own; within it, ids rise.
    place = F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("id"))
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace(body, r"\n\z", "").alias("body"),
        *([place.alias("place")] if placed else []),
    ).where(F.trim(F.col("body")) != "{")


def _computed_once(*cols: Column) -> Column:
    """Evaluate ``cols`` exactly once per row, as new columns.

    The optimizer would otherwise copy a parse into every filter and field
    that uses it (and split ``from_json`` into one parse per field read);
    producing the values from a generator keeps them as single columns.
    """
    return F.inline(F.array(F.struct(*cols)))


def _is_object(body: Column, keys: Column) -> Column:
    """Whether the body is exactly one JSON object, with nothing after it.

    The body is read as the first of two values of an object; anything but one
    whole value changes what is found beside it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    around = F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')), "map<string, string>", strict)
    return (keys.isNotNull() & body.rlike(r"\A\s*\{")
            & F.coalesce((F.size(around) == 2) & (around["end"] == "1") & around["body"].isNotNull(), F.lit(False)))


def _first_missing(keys: Column, required: list[str]) -> Column:
    out = F.lit(None).cast("string")
    for k in reversed(required):
        out = F.when(~F.array_contains(keys, k), F.lit(f"missing:{k}")).otherwise(out)
    return out


def parse_films(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed film fields ``f`` and the rejection ``reason`` (null when accepted)."""
    parsed = docs.select("*", _computed_once(
        F.json_object_keys(F.col(body)).alias("_keys"),
        F.from_json(F.col(body), _FILM_FIELDS).alias("f"),
    ))
    director_keys = F.json_object_keys(F.col("f.director"))
    reason = (
        F.when(~_is_object(F.col(body), F.col("_keys")), F.lit("unparsable"))
        .otherwise(
            F.coalesce(
                _first_missing(F.col("_keys"), FILM_KEYS),
                F.when(F.col("f.title").isNull(), F.lit("null:title"))
                .when(F.col("f.director").isNull(), F.lit("null:director"))
                .when(~F.coalesce(F.array_contains(director_keys, "_id"), F.lit(False)),
                      F.lit("missing:director._id")),
            )
        )
    )
    return parsed.withColumn("reason", reason)


def flatten_films(parsed: DataFrame) -> DataFrame:
    """One row per accepted film: commas in titles become semicolons; explicit nulls stay."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("f._id").alias("film_id"),
        replace_commas(F.col("f.title")).alias("title"),
        F.expr("try_cast(f.year AS INT)").alias("year"),
        F.col("f.genre").alias("genre"),
        F.col("f.country").alias("country"),
        F.get_json_object(F.col("f.director"), "$._id").alias("director_id"),
    )


def with_cast(parsed: DataFrame) -> DataFrame:
    """Add ``cast``: the ``_id`` and ``role`` of each cast entry before the first incomplete one.

    An entry lacking ``_id`` or ``role``, or with a null role, ends the walk.
    A film without ``actors`` has a null ``cast``.
    """
    entries = F.transform(
        F.from_json(F.col("f.actors"), "ARRAY<STRING>"),
        lambda e: F.struct(F.json_object_keys(e).alias("k"),
                           F.from_json(e, "_id STRING, role STRING").alias("v")),
    )

    def incomplete(e: Column) -> Column:
        complete = (
            F.array_contains(e["k"], "_id")
            & F.array_contains(e["k"], "role")
            & e["v"]["role"].isNotNull()
        )
        return ~F.coalesce(complete, F.lit(False))

    cast = parsed.select("*", _computed_once(entries.alias("_entries")))
    stop = F.array_position(F.transform(F.col("_entries"), incomplete), True)
    kept = F.when(stop == 0, F.col("_entries")).otherwise(F.slice(F.col("_entries"), 1, stop - 1))
    return cast.withColumn("cast", kept["v"]).drop("_entries")


def flatten_roles(parsed: DataFrame) -> DataFrame:
    """One row per cast entry, stopping at the first incomplete entry of each film.

    A document qualifies when it is one object with keys ``_id`` and
    ``title`` and a non-null title; other keys are not required.
    """
    qualifies = (
        ~F.col("reason").eqNullSafe("unparsable")
        & F.array_contains(F.col("_keys"), "_id")
        & F.array_contains(F.col("_keys"), "title")
        & F.col("f.title").isNotNull()
    )
    cast = with_cast(parsed.where(qualifies))
    return cast.select("f._id", "f.title", F.explode("cast").alias("e")).select(
        F.col("_id").alias("film_id"),
        replace_commas(F.col("title")).alias("film_title"),
        F.col("e._id").alias("actor_id"),
        replace_commas(F.col("e.role")).alias("role"),
    )


def parse_artists(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed artist fields ``a`` and the rejection ``reason``."""
    parsed = docs.select("*", _computed_once(
        F.json_object_keys(F.col(body)).alias("_keys"),
        F.from_json(F.col(body), _ARTIST_FIELDS).alias("a"),
    ))
    reason = F.when(~_is_object(F.col(body), F.col("_keys")), F.lit("unparsable")).otherwise(
        _first_missing(F.col("_keys"), ARTIST_KEYS)
    )
    return parsed.withColumn("reason", reason)


def flatten_artists(parsed: DataFrame) -> DataFrame:
    """One row per accepted artist, text kept as written."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("a._id").alias("artist_id"),
        F.col("a.last_name").alias("last_name"),
        F.col("a.first_name").alias("first_name"),
        F.col("a.birth_date").alias("birth_date"),
    )
