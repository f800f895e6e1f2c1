"""Airline on-time analyses over ``flights`` (one row per scheduled flight).

Every analysis starts from rows whose ``Year`` is present and above 1900,
which also drops header lines read as data; cancelled flights stay unless a
query says otherwise.  Only the columns a query needs are read, and the year
filter is pushed into the Parquet scan.

One hub airport and one carrier each hold about a tenth of the rows.  All
aggregations here are combined map-side before the shuffle, so a hot key
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.functions.numbers import unordered_pair
from quarry.operators.graph import hop_distances
from quarry.operators.ranks import link_ranks
from quarry.operators.relational import share, top_k
from quarry.plans.common import write_result
from quarry.sources.delimited import read_delimited
from quarry.sources.text import write_delimited
from quarry.tables import read_table

# The 29 columns of the classic on-time file, in file order ("S" = text, "I" = integer).
FLIGHT_COLUMNS = [
    ("Year", "I"), ("Month", "I"), ("DayofMonth", "I"), ("DayOfWeek", "I"), ("DepTime", "I"),
    ("CRSDepTime", "I"), ("ArrTime", "I"), ("CRSArrTime", "I"), ("UniqueCarrier", "S"),
    ("FlightNum", "S"), ("TailNum", "S"), ("ActualElapsedTime", "I"), ("CRSElapsedTime", "I"),
    ("AirTime", "I"), ("ArrDelay", "I"), ("DepDelay", "I"), ("Origin", "S"), ("Dest", "S"),
    ("Distance", "I"), ("TaxiIn", "I"), ("TaxiOut", "I"), ("Cancelled", "I"),
    ("CancellationCode", "S"), ("Diverted", "I"), ("CarrierDelay", "I"), ("WeatherDelay", "I"),
    ("NASDelay", "I"), ("SecurityDelay", "I"), ("LateAircraftDelay", "I"),
]
FLIGHT_SCHEMA = StructType([
    StructField(name, IntegerType() if kind == "I" else StringType()) for name, kind in FLIGHT_COLUMNS
])


def scheduled(f: DataFrame) -> DataFrame:
    """Rows with a real year; header lines and garbage drop out."""
    return f.where(F.col("Year").isNotNull() & (F.col("Year") > 1900))


def read_flight_files(spark: SparkSession, path: str) -> DataFrame:
    """Many comma-separated flight files (a folder or glob) as one typed relation.

    Header lines anywhere in the input are dropped by the year rule; ``NA``,
    empty or non-integer fields read as null in integer columns and empty
    text fields read as null.
    """
    return scheduled(read_delimited(spark, path, FLIGHT_SCHEMA, sep=","))


def top_airports(f: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` airports with most departures plus arrivals, in one scan.

    Each flight contributes its origin as a departure and its destination as
    an arrival; one aggregation counts both.  A null origin and a null
    destination stay two separate rows.
    """
    ends = scheduled(f).select(F.explode(F.array(
        F.struct(F.col("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("Dest").alias("airport"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    side = F.when(F.col("airport").isNull(), F.col("dep"))
    counts = ends.groupBy("airport", side.alias("null_side")).agg(
        F.sum("dep").cast("bigint").alias("nb_dep"), F.sum("arr").cast("bigint").alias("nb_arr")
    ).select("airport", "nb_dep", "nb_arr", (F.col("nb_dep") + F.col("nb_arr")).alias("nb_total"))
    return top_k(counts, [F.col("nb_total").desc(), F.col("airport").asc_nulls_last(),
                          F.col("nb_dep").desc()], k)


def carrier_volume(f: DataFrame) -> DataFrame:
    """Flights per carrier and year with the base-10 logarithm of the volume."""
    return (
        scheduled(f).groupBy(F.col("UniqueCarrier").alias("carrier"), F.col("Year").alias("year"))
        .agg(F.count(F.lit(1)).alias("volume"))
        .withColumn("log_volume", F.log10(F.col("volume").cast("double")))
    )


def _late(minutes: int):
    return F.col("ArrDelay") > F.lit(minutes)


def delay_by_year(f: DataFrame, minutes: int = 15) -> DataFrame:
    """Share of flights more than ``minutes`` late, per year; a null delay is on time."""
    return (
        scheduled(f).groupBy(F.col("Year").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_flights"),
             F.count_if(_late(minutes)).alias("delayed_flights"))
        .withColumn("delay_ratio", share(F.col("delayed_flights"), F.col("total_flights")))
    )


def delay_by_carrier(f: DataFrame, minutes: int = 15) -> DataFrame:
    """Late share per carrier and year, sorted by carrier then year.

    ``total_flights`` counts rows with a carrier, so the null-carrier group
    has total 0 and a null ratio.
    """
    return (
        scheduled(f).groupBy(F.col("UniqueCarrier").alias("carrier"), F.col("Year").alias("year"))
        .agg(F.count("UniqueCarrier").alias("total_flights"),
             F.count_if(_late(minutes)).alias("delayed_flights"))
        .withColumn("delay_ratio", share(F.col("delayed_flights"), F.col("total_flights")))
        .orderBy("carrier", "year")
    )


def route(f: DataFrame) -> DataFrame:
    return f.withColumn("route", unordered_pair("Origin", "Dest"))


def top_routes(f: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes ignoring direction; the null route has frequency 0."""
    counts = route(scheduled(f)).groupBy("route").agg(F.count("route").alias("frequency"))
    return top_k(counts, [F.col("frequency").desc(), F.col("route").asc_nulls_last()], k)


def route_delay_ratio(f: DataFrame, minutes: int = 15) -> DataFrame:
    """Late share for every route ignoring direction."""
    return (
        route(scheduled(f)).where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(_late(minutes)).alias("delayed"))
        .withColumn("delay_ratio", share(F.col("delayed"), F.col("flights")))
    )


def arr_delay_quantiles(f: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per carrier.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the count.
    """
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return (
        scheduled(f).where(F.col("UniqueCarrier").isNotNull() & F.col("ArrDelay").isNotNull())
        .groupBy(F.col("UniqueCarrier").alias("carrier"))
        .agg(q.alias("q"))
        .select("carrier", *[F.col("q")[i].cast("int").alias(n)
                             for i, n in enumerate(["p50", "p90", "p99"])])
    )


def distinct_tails(f: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tail numbers per carrier (HyperLogLog++)."""
    return (
        scheduled(f).where(F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull())
        .groupBy(F.col("UniqueCarrier").alias("carrier"))
        .agg(F.approx_count_distinct("TailNum", rsd).cast("double").alias("est_tails"))
    )


# Delay-cause columns of the on-time file, in file order.
DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def delay_causes(f: DataFrame) -> DataFrame:
    """Minutes of delay by cause per carrier and year, with each cause's share of the total.

    Null minutes count as 0; a share is null when the group has no delay
    minutes at all.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in DELAY_CAUSES]
    grouped = scheduled(f).groupBy(F.col("UniqueCarrier").alias("carrier"),
                                   F.col("Year").alias("year")).agg(*sums)
    total = sum((F.col(c) for c in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0]))
    return grouped.withColumn("total_minutes", total).select(
        "carrier", "year", *DELAY_CAUSES, "total_minutes",
        *[share(F.col(c), F.col("total_minutes")).alias(f"{c}_share") for c in DELAY_CAUSES])


def flown_legs(f: DataFrame) -> DataFrame:
    """Directed legs of flights that were not cancelled."""
    return scheduled(f).where(
        ~F.col("Cancelled").eqNullSafe(1) & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    ).select("Origin", "Dest")


def busiest_origin(legs: DataFrame) -> str | None:
    """The origin of most legs, ties to the smallest code."""
    best = legs.groupBy("Origin").count().orderBy(F.col("count").desc(), F.col("Origin")).first()
    return None if best is None else best["Origin"]


def airport_reachability(f: DataFrame, source: str | None = None) -> DataFrame:
    """Airports reachable from ``source`` by flown legs, with the fewest legs needed."""
    legs = flown_legs(f)
    if source is None:
        source = busiest_origin(legs)
    spark = f.sparkSession
    if source is None:
        return spark.createDataFrame([], "airport string, hops int")
    return hop_distances(legs, source, src="Origin", dst="Dest", node="airport", depth="hops")


# Jobs over the input tables -------------------------------------------------

def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def flight_top_airports(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return top_airports(_flights(spark, tables_dir), k)


def flight_carrier_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_volume(_flights(spark, tables_dir))


def flight_delay_by_year(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    return delay_by_year(_flights(spark, tables_dir), minutes)


def flight_delay_by_carrier(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    return delay_by_carrier(_flights(spark, tables_dir), minutes)


def flight_top_routes(spark: SparkSession, tables_dir: str, k: int = 20,
                      output: str | None = None) -> DataFrame:
    """Busiest routes, also written as ``route,frequency`` lines to ``output``."""
    return write_result(top_routes(_flights(spark, tables_dir), k), "flight_top_routes",
                        write_delimited, output)


def flight_route_delay_ratio(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    return route_delay_ratio(_flights(spark, tables_dir), minutes)


def flight_arr_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arr_delay_quantiles(_flights(spark, tables_dir))


def flight_distinct_tails_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_tails(_flights(spark, tables_dir))


def flight_carrier_delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_causes(_flights(spark, tables_dir))


def flight_airport_reachability(spark: SparkSession, tables_dir: str,
                                source: str | None = None) -> DataFrame:
    return airport_reachability(_flights(spark, tables_dir), source)


# SQL statements of the same results, for checking --------------------------

_KEPT = "(SELECT * FROM flights WHERE Year > 1900)"
FLIGHT_TOP_AIRPORTS_SQL = f"""
WITH d AS (SELECT Origin AS airport, count(*) AS nb_dep FROM {_KEPT} GROUP BY Origin),
     a AS (SELECT Dest AS airport, count(*) AS nb_arr FROM {_KEPT} GROUP BY Dest)
SELECT coalesce(d.airport, a.airport) AS airport, coalesce(nb_dep, 0) AS nb_dep,
       coalesce(nb_arr, 0) AS nb_arr, coalesce(nb_dep, 0) + coalesce(nb_arr, 0) AS nb_total
FROM d FULL JOIN a ON d.airport = a.airport
ORDER BY nb_total DESC, airport ASC NULLS LAST, nb_dep DESC LIMIT 20"""
FLIGHT_CARRIER_VOLUME_SQL = f"""
SELECT UniqueCarrier AS carrier, Year AS year, count(*) AS volume, log10(count(*)) AS log_volume
FROM {_KEPT} GROUP BY UniqueCarrier, Year"""
FLIGHT_DELAY_BY_YEAR_SQL = f"""
SELECT Year AS year, count(*) AS total_flights, count(*) FILTER (WHERE ArrDelay > 15) AS delayed_flights,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS delay_ratio
FROM {_KEPT} GROUP BY Year"""
FLIGHT_DELAY_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier AS carrier, Year AS year, count(UniqueCarrier) AS total_flights,
       count(*) FILTER (WHERE ArrDelay > 15) AS delayed_flights,
       CASE WHEN count(UniqueCarrier) > 0
            THEN count(*) FILTER (WHERE ArrDelay > 15) / count(UniqueCarrier) END AS delay_ratio
FROM {_KEPT} GROUP BY UniqueCarrier, Year ORDER BY carrier NULLS FIRST, year NULLS FIRST"""
_ROUTE = "CASE WHEN Origin <= Dest THEN Origin || '-' || Dest ELSE Dest || '-' || Origin END"
FLIGHT_TOP_ROUTES_SQL = f"""
SELECT {_ROUTE} AS route, count({_ROUTE}) AS frequency FROM {_KEPT}
GROUP BY route ORDER BY frequency DESC, route ASC NULLS LAST LIMIT 20"""
FLIGHT_ROUTE_DELAY_RATIO_SQL = f"""
SELECT {_ROUTE} AS route, count(*) AS flights, count(*) FILTER (WHERE ArrDelay > 15) AS delayed,
       count(*) FILTER (WHERE ArrDelay > 15) / count(*) AS delay_ratio
FROM {_KEPT} WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY route"""
_STRING_COLS = ["UniqueCarrier", "FlightNum", "TailNum", "Origin", "Dest", "CancellationCode"]
FLIGHT_FILES_LOAD_SQL = "SELECT " + ", ".join(
    f"nullif({name}, '') AS {name}" if kind == "S" else name for name, kind in FLIGHT_COLUMNS
) + f" FROM {_KEPT}"
FLIGHT_CARRIER_DELAY_CAUSES_SQL = f"""
WITH g AS (
  SELECT UniqueCarrier AS carrier, Year AS year,
         coalesce(sum(CarrierDelay), 0) AS CarrierDelay, coalesce(sum(WeatherDelay), 0) AS WeatherDelay,
         coalesce(sum(NASDelay), 0) AS NASDelay, coalesce(sum(SecurityDelay), 0) AS SecurityDelay,
         coalesce(sum(LateAircraftDelay), 0) AS LateAircraftDelay
  FROM {_KEPT} GROUP BY UniqueCarrier, Year),
t AS (SELECT *, CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS total
      FROM g)
SELECT carrier, year, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay,
       total AS total_minutes,
       CASE WHEN total <> 0 THEN CarrierDelay / total END,
       CASE WHEN total <> 0 THEN WeatherDelay / total END,
       CASE WHEN total <> 0 THEN NASDelay / total END,
       CASE WHEN total <> 0 THEN SecurityDelay / total END,
       CASE WHEN total <> 0 THEN LateAircraftDelay / total END
FROM t"""


def network_changes(f: DataFrame) -> DataFrame:
    """Routes opened, dropped and kept from each year to the next, with their flights in both.

    Only years whose calendar year before has flights, too, are compared.
    """
    flown = f.where((F.col("Year") > 1900) & ~F.col("Cancelled").eqNullSafe(1)
                    & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    counts = flown.groupBy(F.col("Year").alias("year"), F.col("Origin").alias("origin"),
                           F.col("Dest").alias("dest")).agg(F.count("*").alias("flights"))
    before = counts.withColumnRenamed("flights", "flights_before").withColumn("year", F.col("year") + 1)
    compared = counts.select("year").distinct().join(before.select("year").distinct(), "year")
    status = (F.when(F.col("flights_before") == 0, "opened").when(F.col("flights") == 0, "dropped")
              .otherwise("kept"))
    return (counts.join(before, ["year", "origin", "dest"], "full").join(compared, "year", "left_semi")
            .fillna(0, ["flights_before", "flights"])
            .select("year", "origin", "dest", "flights_before", "flights", status.alias("status")))


def flight_network_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network_changes(read_table(spark, tables_dir, "flights"))


FLIGHT_NETWORK_CHANGES_SQL = """
WITH kept AS (SELECT * FROM flights WHERE Year > 1900 AND Cancelled IS DISTINCT FROM 1
              AND Origin IS NOT NULL AND Dest IS NOT NULL),
years AS (SELECT DISTINCT Year FROM kept WHERE Year - 1 IN (SELECT Year FROM kept)),
both_years AS (
  SELECT y.Year AS year, k.Origin AS origin, k.Dest AS dest, count(*) FILTER (k.Year < y.Year) AS flights_before,
         count(*) FILTER (k.Year = y.Year) AS flights
  FROM years y JOIN kept k ON k.Year IN (y.Year, y.Year - 1) GROUP BY ALL)
SELECT *, CASE WHEN flights_before = 0 THEN 'opened' WHEN flights = 0 THEN 'dropped' ELSE 'kept' END FROM both_years"""


def flight_airport_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Airports ranked by the traffic that leads to them, directly and through other well-connected airports."""
    legs = read_table(spark, tables_dir, "flights").where(
        "Year > 1900 and not (Cancelled <=> 1) and Origin is not null and Dest is not null")
    links = legs.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(F.count("*").alias("weight"))
    return link_ranks(links, damping).select(F.col("node").alias("airport"), "rank")
