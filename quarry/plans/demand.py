"""What hotel clients book together, how full hotels get, and how many clients a period has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.running import running
from quarry.operators.skew import hot_keys, salted_join
from quarry.session import materialize, new_folder
from quarry.tables import read_table

# Sketches of 2**14 cells, with a standard error of 0.8 %.
SKETCH_CELLS = 14


def _best(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` hotels that share most clients with each hotel, smaller ids first among equals."""
    counts = pairs.groupBy("hotel_id", "other_hotel_id").agg(F.count("*").alias("common_clients"))
    order = Window.partitionBy("hotel_id").orderBy(F.desc("common_clients"), "other_hotel_id")
    return counts.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def also_booked(bookings: DataFrame, k: int = 5) -> DataFrame:
    """For each hotel the ``k`` others that most of its clients also booked.

    ``bookings`` holds ``client_id`` and ``hotel_id``; repeated rows add
    nothing.  Counting every pair of hotels of every client would grow with
    the square of a client's bookings.  So each hotel is first counted against
    the best-booked hotels of its clients only, which gives it ``k`` partners
    to beat.  Another hotel can share no more clients than either of the two
    has; pairs that could not beat the ``k``-th partner even so are not formed.
    """
    rows = materialize(bookings.select("client_id", "hotel_id").distinct(), "bookings")
    sizes = rows.groupBy("hotel_id").agg(F.count("*").alias("clients"))
    sized = materialize(salted_join(rows, sizes, "hotel_id"), "sized_bookings")
    hot = hot_keys(sized, "client_id", "hotel_id")

    def pairs(one: DataFrame, others: DataFrame) -> DataFrame:
        partners = others.select("client_id", F.col("hotel_id").alias("other_hotel_id"),
                                 F.col("clients").alias("other_clients"))
        return salted_join(one, partners, "client_id", hot=hot["client_id"]).where("hotel_id <> other_hotel_id")

    order = Window.partitionBy("client_id").orderBy(F.desc("clients"), "hotel_id")
    known = sized.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * k)
    beaten = _best(pairs(sized, known), k).where(F.col("position") == k).select(
        "hotel_id", F.col("common_clients").alias("least"), F.col("other_hotel_id").alias("last"))
    judged = salted_join(sized, materialize(beaten, "partners"), "hotel_id", "left", hot=hot["hotel_id"])
    most = F.least("clients", "other_clients")
    able = F.col("least").isNull() | (most > F.col("least")) | (
        (most == F.col("least")) & (F.col("other_hotel_id") <= F.col("last")))
    return _best(pairs(judged, sized).where(able), k).select("hotel_id", "position", "other_hotel_id", "common_clients")


def hotel_also_booked(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Recommendations per hotel from the bookings of known hotels."""
    hotels = read_table(spark, tables_dir, "hotels").select("hotel_id")
    bookings = read_table(spark, tables_dir, "reservations").where("client_id is not null")
    return also_booked(salted_join(bookings.select("client_id", "hotel_id"), hotels, "hotel_id", "left_semi"), k)


def peak_occupancy(reservations: DataFrame) -> DataFrame:
    """Most rooms of a hotel in use in one night, and the first such night.

    Arrivals and departures are added up per hotel and day, and the days are
    walked in order.  Only hotels with a booked night have a row.
    """
    stays = reservations.where("date_fin > date_debut").select(
        "reservation_id", "hotel_id", "date_debut", "date_fin").distinct()
    moves = stays.select("hotel_id", F.explode(F.array(
        F.struct(F.col("date_debut").alias("night"), F.lit(1).cast("long").alias("rooms")),
        F.struct(F.col("date_fin").alias("night"), F.lit(-1).cast("long").alias("rooms")))).alias("m"))
    days = moves.groupBy("hotel_id", "m.night").agg(F.sum("m.rooms").alias("change"))
    taken = running(days, "hotel_id", [F.col("night")], {"taken": ("sum", "change")})
    return taken.groupBy("hotel_id").agg(F.max("taken").alias("peak"), F.min_by(
        "night", F.struct(-F.col("taken"), "night")).alias("peak_night"))


def hotel_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak of every hotel against the rooms it lets; hotels that took more than they have are overbooked."""
    rooms = read_table(spark, tables_dir, "hotel_rooms").select("hotel_id", "chambres")
    return (read_table(spark, tables_dir, "hotels").select("hotel_id")
            .join(peak_occupancy(read_table(spark, tables_dir, "reservations")), "hotel_id", "left")
            .join(rooms, "hotel_id", "left")
            .select("hotel_id", F.coalesce("peak", F.lit(0)).cast("long").alias("peak"), "peak_night", "chambres",
                    (F.coalesce("peak", F.lit(0)) > F.col("chambres")).alias("overbooked")))


def add_client_summaries(bookings: DataFrame, folder: str) -> None:
    """Add a sketch of the clients of each month in ``bookings`` to the summaries in ``folder``.

    Nothing stored is read.  A month may be added in several parts, and
    bookings that were added before change nothing.
    """
    (bookings.where("client_id is not null").groupBy(F.trunc("date_debut", "month").alias("month"))
     .agg(F.hll_sketch_agg("client_id", SKETCH_CELLS).alias("clients")).write.mode("append").parquet(folder))


def clients_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different clients from any month to any later one, from stored summaries alone."""
    months = spark.read.parquet(folder).where("month is not null").groupBy("month").agg(
        F.hll_union_agg("clients").alias("clients"))
    months = materialize(months, "months")
    earliest = months.agg(F.min("month")).first()[0]
    starts = F.explode(F.sequence(F.lit(earliest).cast("date"), "month", F.expr("interval 1 month")))
    periods = months.withColumn("first_month", starts).join(
        F.broadcast(months.select(F.col("month").alias("first_month"))), "first_month")
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(
        F.hll_union_agg("clients").over(upto)).cast("double").alias("clients"))


def hotel_clients_by_period(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Summarise the bookings by month in ``folder``, then count the clients of every period from there."""
    folder = folder or new_folder(spark, "client_summaries")
    add_client_summaries(read_table(spark, tables_dir, "reservations"), folder)
    return clients_by_period(spark, folder)


# SQL statements of the same results, for checking --------------------------

HOTEL_ALSO_BOOKED_SQL = """
WITH b AS (SELECT DISTINCT client_id, hotel_id FROM reservations
           WHERE client_id IS NOT NULL AND hotel_id IN (SELECT hotel_id FROM hotels)),
pairs AS (SELECT a.hotel_id, o.hotel_id AS other_hotel_id, count(*) AS common_clients
          FROM b a JOIN b o ON a.client_id = o.client_id AND a.hotel_id <> o.hotel_id GROUP BY ALL)
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY common_clients DESC, other_hotel_id) AS position,
       other_hotel_id, common_clients
FROM pairs QUALIFY position <= 5"""
HOTEL_PEAK_OCCUPANCY_SQL = """
WITH stays AS (SELECT DISTINCT reservation_id, hotel_id, date_debut, date_fin FROM reservations
               WHERE date_fin > date_debut),
nights AS (SELECT hotel_id, CAST(unnest(generate_series(date_debut, date_fin - 1, INTERVAL 1 DAY)) AS DATE) AS night
           FROM stays),
taken AS (SELECT hotel_id, night, count(*) AS rooms FROM nights GROUP BY ALL),
peaks AS (SELECT * FROM taken QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY rooms DESC, night) = 1)
SELECT hotel_id, coalesce(rooms, 0), night, chambres, coalesce(rooms, 0) > chambres
FROM hotels LEFT JOIN peaks USING (hotel_id) LEFT JOIN hotel_rooms USING (hotel_id)"""
