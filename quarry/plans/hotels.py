"""Hotel booking analyses over ``guests`` (client_id, nom, email, telephone),
``hotels`` (hotel_id, nom, ville, etoiles) and ``reservations``
(reservation_id, client_id, hotel_id, date_debut, date_fin, prix_total).

A few hotels take far more bookings than the rest.  Every analysis that only
needs totals per hotel or per client first aggregates the bookings by
``hotel_id`` or ``client_id`` (combined map-side), and joins the dimension to
those totals: the join then sees one row per hotel or client, whatever the
skew.  Analyses that group by hotel *name* merge namesakes on purpose.

Money stays decimal throughout: sums are ``DECIMAL(20,2)`` and means are
rounded half up to six decimals, so results do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import top_k
from quarry.operators.skew import hot_keys, salted_join
from quarry.operators.warehouse import (
    append_delimited,
    create_database,
    create_table,
    labelled_counts,
    list_tables,
    overwrite_bucketed,
    overwrite_partitions,
    upsert_by_key,
)
from quarry.plans.common import decimal_mean
from quarry.session import new_folder, run_token
from quarry.tables import read_table

MONEY = "decimal(20,2)"


def per_hotel(r: DataFrame) -> DataFrame:
    """Bookings, revenue and priced bookings per hotel_id (repeated rows count)."""
    return r.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("prix_total").alias("revenue"),
        F.count("prix_total").alias("priced"),
    )


def per_client(r: DataFrame) -> DataFrame:
    """Bookings and nights (check-out minus check-in, summed) per client_id."""
    return r.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.datediff("date_fin", "date_debut")).alias("nights"),
    )


def list_clients(g: DataFrame) -> DataFrame:
    return g.select("client_id", "nom", "email", "telephone")


def in_city(h: DataFrame, city: str = "Paris") -> DataFrame:
    return h.where(F.col("ville") == F.lit(city)).select("hotel_id", "nom", "ville", "etoiles")


def with_names(r: DataFrame, g: DataFrame, h: DataFrame, hotel_cols: list) -> DataFrame:
    """Bookings matched to their client's name and to ``hotel_cols`` of their hotel.

    Every booking row survives, so the totals-first approach does not apply;
    instead the clients and hotels holding a large share of the bookings are
    dealt over several tasks (see :mod:`quarry.operators.skew`).
    """
    hot = hot_keys(r, "client_id", "hotel_id")
    named = salted_join(r, g.select("client_id", F.col("nom").alias("client_nom")),
                        "client_id", hot=hot["client_id"])
    return salted_join(named, h.select("hotel_id", *hotel_cols), "hotel_id", hot=hot["hotel_id"])


def booking_details(r: DataFrame, g: DataFrame, h: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` matched bookings with the smallest ids, with client and hotel names.

    Bookings are first only tested for a match; names are looked up for the
    ``n`` that remain, which are few enough to broadcast.
    """
    hot = hot_keys(r, "client_id", "hotel_id")
    matched = salted_join(r, g.select("client_id"), "client_id", "left_semi", hot=hot["client_id"])
    matched = salted_join(matched, h.select("hotel_id"), "hotel_id", "left_semi", hot=hot["hotel_id"])
    first = top_k(matched, [F.col("reservation_id")], n)
    clients = g.select("client_id", F.col("nom").alias("client_nom"))
    hotels = h.select("hotel_id", F.col("nom").alias("hotel_nom"), "ville")
    named = hotels.join(F.broadcast(clients.join(F.broadcast(first), "client_id")), "hotel_id")
    return top_k(named.select("reservation_id", "client_nom", "hotel_nom", "ville", "date_debut",
                              "date_fin", "prix_total"), [F.col("reservation_id")], n)


def bookings_per_client(g: DataFrame, r: DataFrame) -> DataFrame:
    """Bookings per client name, 0 for clients without any; most first."""
    counts = r.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        g.select("client_id", "nom").join(counts, "client_id", "left")
        .groupBy("nom")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nombre_reservations"))
        .orderBy(F.col("nombre_reservations").desc(), F.col("nom").asc())
    )


def long_stay_clients(g: DataFrame, r: DataFrame, nights: int = 2) -> DataFrame:
    """Client names whose nights summed over all their bookings exceed ``nights``."""
    return (
        per_client(r).join(g.select("client_id", "nom"), "client_id")
        .groupBy("nom")
        .agg(F.sum("n").cast("bigint").alias("nombre_reservations"),
             F.sum("nights").cast("bigint").alias("total_nuitees"))
        .where(F.col("total_nuitees") > F.lit(nights))
        .orderBy(F.col("total_nuitees").desc(), F.col("nom").asc())
    )


def client_hotels(g: DataFrame, r: DataFrame, h: DataFrame) -> DataFrame:
    """Every matched booking as client name, hotel name, city and stars, sorted by both names.

    The booking id is a last, invisible sort key: it lets the range
    partitioning of the sort split a very common (client, hotel) name pair
    over several tasks instead of sorting all of its bookings in one.
    """
    bookings = r.select("reservation_id", "client_id", "hotel_id")
    return (
        with_names(bookings, g, h, [F.col("nom").alias("hotel_nom"), "ville", "etoiles"])
        .orderBy("client_nom", "hotel_nom", "reservation_id")
        .select("client_nom", "hotel_nom", "ville", "etoiles")
    )


def repeat_booked(h: DataFrame, r: DataFrame, above: int = 1) -> DataFrame:
    """Hotel names (per city) booked more than ``above`` times; most booked first."""
    return (
        per_hotel(r).join(h.select("hotel_id", "nom", "ville"), "hotel_id")
        .groupBy(F.col("nom").alias("hotel_nom"), "ville")
        .agg(F.sum("n").cast("bigint").alias("nombre_reservations"))
        .where(F.col("nombre_reservations") > F.lit(above))
        .orderBy(F.col("nombre_reservations").desc(), "hotel_nom", "ville")
    )


def unbooked(h: DataFrame, r: DataFrame) -> DataFrame:
    """Hotels no booking refers to."""
    booked = r.select("hotel_id").distinct()
    return h.join(booked, "hotel_id", "left_anti").select(
        F.col("nom").alias("hotel_nom"), "ville", "etoiles"
    )


def luxury_clients(g: DataFrame, r: DataFrame, h: DataFrame, above: int = 4) -> DataFrame:
    """Distinct (name, email) of clients who booked a hotel with more than ``above`` stars."""
    luxury = h.where(F.col("etoiles") > F.lit(above)).select("hotel_id").distinct()
    stays = r.select("client_id", "hotel_id")
    clients = salted_join(stays, luxury, "hotel_id", "left_semi").select("client_id").distinct()
    return (
        g.join(clients, "client_id", "left_semi")
        .select(F.col("nom").alias("client_nom"), "email")
        .distinct()
        .orderBy("client_nom")
    )


def revenue(h: DataFrame, r: DataFrame) -> DataFrame:
    """Revenue per (name, city, stars), 0 for unbooked hotels; highest first."""
    return (
        h.select("hotel_id", "nom", "ville", "etoiles")
        .join(per_hotel(r), "hotel_id", "left")
        .groupBy(F.col("nom").alias("hotel_nom"), "ville", "etoiles")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenus_total"))
        .orderBy(F.col("revenus_total").desc(), "hotel_nom", "ville", "etoiles")
    )


def revenue_by_city(h: DataFrame, r: DataFrame) -> DataFrame:
    """Booked hotels, bookings and revenue per city; highest revenue first.

    ``hotel_id`` is the hotels' key, so after joining one total per booked
    hotel, counting rows counts distinct booked hotels without a second
    shuffle.
    """
    return (
        per_hotel(r).join(h.select("hotel_id", "ville"), "hotel_id")
        .groupBy("ville")
        .agg(
            F.count(F.lit(1)).alias("nombre_hotels"),
            F.sum("n").cast("bigint").alias("nombre_reservations"),
            F.sum("revenue").cast(MONEY).alias("revenus_total"),
        )
        .orderBy(F.col("revenus_total").desc())
    )


def top_clients(rb: DataFrame, g: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` clients with most bookings, then highest spend, then smallest id.

    Grouping on ``client_id`` over a table bucketed by ``client_id`` needs no
    exchange of the bookings.
    """
    totals = rb.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("prix_total").alias("spend"),
        F.count("prix_total").alias("priced"),
    )
    ranked = totals.join(g.select("client_id", F.col("nom").alias("client_nom")), "client_id").select(
        "client_id",
        "client_nom",
        F.col("n").alias("nombre_reservations"),
        F.col("spend").cast(MONEY).alias("total_depense"),
        decimal_mean(F.col("spend"), F.col("priced")).alias("depense_moyenne"),
    )
    return top_k(
        ranked,
        [F.col("nombre_reservations").desc(), F.col("total_depense").desc_nulls_last(),
         F.col("client_id").asc()],
        k,
    )


def overview(g: DataFrame, h: DataFrame, r: DataFrame) -> DataFrame:
    """Four headline figures; revenue is truncated toward zero to a whole number.

    Each table is read once: the bookings give both their count and their
    revenue from one aggregation.
    """
    def figure(label, value):
        return F.struct(F.lit(label).alias("metrique"), value.cast("bigint").alias("valeur"))

    clients = g.agg(F.array(figure("Total Clients", F.count(F.lit(1)))).alias("rows"))
    hotels_ = h.agg(F.array(figure("Total Hotels", F.count(F.lit(1)))).alias("rows"))
    bookings = r.agg(F.array(
        figure("Total Reservations", F.count(F.lit(1))),
        figure("Revenu Total", F.coalesce(F.sum("prix_total"), F.lit(0))),
    ).alias("rows"))
    return clients.unionByName(hotels_).unionByName(bookings).select(F.inline("rows"))


def most_popular(h: DataFrame, r: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-booked (name, city, stars) groups with their revenue."""
    grouped = (
        per_hotel(r).join(h.select("hotel_id", "nom", "ville", "etoiles"), "hotel_id")
        .groupBy("nom", "ville", "etoiles")
        .agg(F.sum("n").cast("bigint").alias("nombre_reservations"),
             F.sum("revenue").cast(MONEY).alias("revenus"))
    )
    return top_k(
        grouped,
        [F.col("nombre_reservations").desc(), F.col("nom").asc_nulls_last(),
         F.col("ville").asc_nulls_last(), F.col("etoiles").asc_nulls_last()],
        k,
    )


def by_stars(h: DataFrame, r: DataFrame) -> DataFrame:
    """Bookings, revenue and mean price per star rating, highest rating first."""
    return (
        per_hotel(r).join(h.select("hotel_id", "etoiles"), "hotel_id")
        .groupBy("etoiles")
        .agg(F.sum("n").cast("bigint").alias("nombre_reservations"),
             F.sum("revenue").alias("rev"), F.sum("priced").alias("priced"))
        .select("etoiles", "nombre_reservations", F.col("rev").cast(MONEY).alias("revenus_total"),
                decimal_mean(F.col("rev"), F.col("priced")).alias("prix_moyen"))
        .orderBy(F.col("etoiles").desc())
    )


def stays_by_city_month(h: DataFrame, r: DataFrame) -> DataFrame:
    """Booked nights per city and calendar month, each night counted in its own month.

    A booking occupies the nights from check-in up to the night before
    check-out.  Each booking expands to one row per month it touches (not per
    night), is totalled per (hotel, month) and only then joined to the hotels.
    """
    stay = r.where(F.col("date_fin") > F.col("date_debut")).select(
        "hotel_id", "date_debut", "date_fin"
    )
    months = stay.select(
        "hotel_id", "date_debut", "date_fin",
        F.explode(F.sequence(F.trunc("date_debut", "month"),
                             F.trunc(F.date_sub("date_fin", 1), "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    nights = F.datediff(F.least(F.col("date_fin"), F.add_months(F.col("month"), 1)),
                        F.greatest(F.col("date_debut"), F.col("month")))
    per_month = months.groupBy("hotel_id", "month").agg(
        F.sum(nights).alias("nights"), F.count(F.lit(1)).alias("bookings")
    )
    return (
        per_month.join(h.select("hotel_id", "ville"), "hotel_id")
        .groupBy("ville", "month")
        .agg(F.sum("nights").cast("bigint").alias("nights"),
             F.sum("bookings").cast("bigint").alias("bookings"))
    )


def occupancy_by_city_month(h: DataFrame, rooms: DataFrame, r: DataFrame) -> DataFrame:
    """Share of the room-nights on offer that were booked, per city and calendar month.

    Hotels without a positive number of rooms are left out, with their
    bookings.  Overbooked months give values above 1.
    """
    open_hotels = h.join(rooms.where("chambres > 0"), "hotel_id")
    offered = open_hotels.groupBy(F.col("ville").alias("city")).agg(F.sum("chambres").alias("rooms"))
    nights = stays_by_city_month(open_hotels, r)
    room_nights = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("bigint")
    return (nights.join(offered, F.col("ville").eqNullSafe(F.col("city")))
            .select("ville", "month", "nights", room_nights.alias("room_nights"),
                    (F.col("nights") / room_nights).alias("occupancy")))


# Warehouse copies ------------------------------------------------------------

def booking_database(spark: SparkSession, name: str = "hotel_booking") -> str:
    """Create a database for this run's warehouse tables under the shared folder."""
    db = f"{name}_{run_token()}"
    create_database(spark, db, new_folder(spark, db))
    return db


def load_partitioned_hotels(h: DataFrame, db: str) -> DataFrame:
    """Fill ``<db>.hotels_partitioned``: one storage partition per city, city last."""
    rows = h.select("hotel_id", "nom", "etoiles", "ville")
    return overwrite_partitions(rows, f"{db}.hotels_partitioned", "ville")


def load_bucketed_reservations(r: DataFrame, db: str, buckets: int = 4) -> DataFrame:
    """Replace ``<db>.reservations_bucketed``: bookings hash-clustered on client_id."""
    return overwrite_bucketed(r, f"{db}.reservations_bucketed", "client_id", buckets)


def bucket_count(r: DataFrame, rows: int = 5_000_000) -> int:
    """Number of buckets that hold about ``rows`` bookings each."""
    return max(4, -(-r.count() // rows))


def load_audit(g: DataFrame, h: DataFrame, r: DataFrame, db: str) -> DataFrame:
    """Load the five hotel tables once and count the rows of each."""
    spark = g.sparkSession
    tables = {"clients": g.select("client_id", "nom", "email", "telephone"),
              "hotels": h.select("hotel_id", "nom", "ville", "etoiles"),
              "reservations": r.select("reservation_id", "client_id", "hotel_id", "date_debut",
                                       "date_fin", "prix_total")}
    for name, df in tables.items():
        create_table(spark, f"{db}.{name}", df.schema)
        df.write.insertInto(f"{db}.{name}")
    load_partitioned_hotels(h, db)
    load_bucketed_reservations(r, db)
    return labelled_counts({
        "Clients:": spark.table(f"{db}.clients"),
        "Hotels:": spark.table(f"{db}.hotels"),
        "Reservations:": spark.table(f"{db}.reservations"),
        "Hotels Partitioned:": spark.table(f"{db}.hotels_partitioned"),
        "Reservations Bucketed:": spark.table(f"{db}.reservations_bucketed"),
    })


# Types of the warehouse tables loaded from delimited files.
CLIENTS_SCHEMA = "client_id BIGINT, nom STRING, email STRING, telephone STRING"
HOTELS_SCHEMA = "hotel_id BIGINT, nom STRING, ville STRING, etoiles INT"
RESERVATIONS_SCHEMA = ("reservation_id BIGINT, client_id BIGINT, hotel_id BIGINT, date_debut DATE, "
                       "date_fin DATE, prix_total DECIMAL(10,2)")


def create_warehouse(spark: SparkSession, db: str, location: str) -> list[str]:
    """Create the booking database and its three typed tables unless they exist."""
    create_database(spark, db, location)
    for name, schema in [("clients", CLIENTS_SCHEMA), ("hotels", HOTELS_SCHEMA),
                         ("reservations", RESERVATIONS_SCHEMA)]:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({schema}) USING parquet")
    return list_tables(spark, db)


def load_warehouse_files(spark: SparkSession, db: str, location: str, clients: str,
                         hotels: str, reservations: str, sep: str = ",") -> DataFrame:
    """Create the warehouse if absent and append one delimited file into each table.

    Appends are not deduplicated: loading the same files again doubles every
    row.  Returns ``(table_name, n_rows)`` for every table of the database.
    """
    names = create_warehouse(spark, db, location)
    for table, path in [("clients", clients), ("hotels", hotels), ("reservations", reservations)]:
        append_delimited(spark, path, f"{db}.{table}", sep=sep)
    return labelled_counts({name: spark.table(f"{db}.{name}") for name in names},
                           label="table_name", value="n_rows")


def upsert_reservations(spark: SparkSession, batches: list[DataFrame], table: str,
                        location: str) -> DataFrame:
    """Merge booking batches into ``table`` keyed by reservation_id, one batch after another."""
    result = None
    for batch in batches:
        result = upsert_by_key(spark, table, batch, "reservation_id", location)
    return result


# Jobs over the input tables -------------------------------------------------

def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def hotel_list_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_clients(*_tables(spark, tables_dir, "guests"))


def hotel_in_city(spark: SparkSession, tables_dir: str, city: str = "Paris") -> DataFrame:
    return in_city(*_tables(spark, tables_dir, "hotels"), city=city)


def hotel_booking_details(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return booking_details(*_tables(spark, tables_dir, "reservations", "guests", "hotels"), n=n)


def hotel_bookings_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_per_client(*_tables(spark, tables_dir, "guests", "reservations"))


def hotel_long_stay_clients(spark: SparkSession, tables_dir: str, nights: int = 2) -> DataFrame:
    return long_stay_clients(*_tables(spark, tables_dir, "guests", "reservations"), nights=nights)


def hotel_client_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_hotels(*_tables(spark, tables_dir, "guests", "reservations", "hotels"))


def hotel_repeat_booked(spark: SparkSession, tables_dir: str, above: int = 1) -> DataFrame:
    return repeat_booked(*_tables(spark, tables_dir, "hotels", "reservations"), above=above)


def hotel_unbooked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unbooked(*_tables(spark, tables_dir, "hotels", "reservations"))


def hotel_luxury_clients(spark: SparkSession, tables_dir: str, above: int = 4) -> DataFrame:
    return luxury_clients(*_tables(spark, tables_dir, "guests", "reservations", "hotels"),
                          above=above)


def hotel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue(*_tables(spark, tables_dir, "hotels", "reservations"))


def hotel_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per city, reading the hotels from a copy partitioned by city."""
    h, r = _tables(spark, tables_dir, "hotels", "reservations")
    partitioned = load_partitioned_hotels(h, booking_database(spark))
    return revenue_by_city(partitioned, r)


def hotel_top_clients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top clients, reading the bookings from a copy bucketed by client_id."""
    g, r = _tables(spark, tables_dir, "guests", "reservations")
    bucketed = load_bucketed_reservations(r, booking_database(spark), bucket_count(r))
    return top_clients(bucketed, g, k)


def hotel_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview(*_tables(spark, tables_dir, "guests", "hotels", "reservations"))


def hotel_most_popular(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return most_popular(*_tables(spark, tables_dir, "hotels", "reservations"), k=k)


def hotel_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_stars(*_tables(spark, tables_dir, "hotels", "reservations"))


def hotel_stays_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stays_by_city_month(*_tables(spark, tables_dir, "hotels", "reservations"))


def hotel_occupancy_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupancy_by_city_month(*_tables(spark, tables_dir, "hotels", "hotel_rooms", "reservations"))


def hotel_partitioned_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    (h,) = _tables(spark, tables_dir, "hotels")
    return load_partitioned_hotels(h, booking_database(spark))


def hotel_bucketed_load(spark: SparkSession, tables_dir: str, buckets: int = 4) -> DataFrame:
    (r,) = _tables(spark, tables_dir, "reservations")
    return load_bucketed_reservations(r, booking_database(spark), buckets)


def hotel_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, h, r = _tables(spark, tables_dir, "guests", "hotels", "reservations")
    return load_audit(g, h, r, booking_database(spark))


def reservations_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all bookings into a keyed table in yearly batches, then re-apply the first batch.

    The second application of a batch must leave the table unchanged.
    """
    (r,) = _tables(spark, tables_dir, "reservations")
    db = booking_database(spark)
    years = [row[0] for row in r.select(F.year("date_debut")).distinct().orderBy(1).collect()]
    # Bookings without a start date are a batch of their own.
    batches = [r.where(F.year("date_debut").eqNullSafe(y)) for y in years]
    root = new_folder(spark, "reservations_keyed")
    table = f"{db}.reservations_keyed"
    return upsert_reservations(spark, batches + batches[:1], table, root)


# SQL statements of the same results, for checking --------------------------

HOTEL_LIST_CLIENTS_SQL = "SELECT client_id, nom, email, telephone FROM guests"
HOTEL_IN_CITY_SQL = "SELECT hotel_id, nom, ville, etoiles FROM hotels WHERE ville = 'Paris'"
HOTEL_STAYS_BY_CITY_MONTH_SQL = """
WITH b AS (
  SELECT row_number() OVER () AS booking, hotel_id, date_debut, date_fin
  FROM reservations WHERE date_fin > date_debut),
nights AS (
  SELECT b.booking, b.hotel_id, CAST(t.d AS DATE) AS night
  FROM b, LATERAL generate_series(CAST(b.date_debut AS TIMESTAMP),
                                  CAST(b.date_fin - 1 AS TIMESTAMP), INTERVAL 1 DAY) AS t(d))
SELECT h.ville, CAST(date_trunc('month', n.night) AS DATE) AS month, count(*) AS nights,
       count(DISTINCT n.booking) AS bookings
FROM nights n JOIN hotels h ON n.hotel_id = h.hotel_id
GROUP BY h.ville, month"""
HOTEL_OCCUPANCY_BY_CITY_MONTH_SQL = """
WITH usable AS (SELECT h.hotel_id, ville, chambres FROM hotels h JOIN hotel_rooms USING (hotel_id) WHERE chambres > 0),
nights AS (
  SELECT hotel_id, date_trunc('month', t.d) AS month
  FROM reservations, LATERAL generate_series(CAST(date_debut AS TIMESTAMP), CAST(date_fin - 1 AS TIMESTAMP),
                                             INTERVAL 1 DAY) AS t(d) WHERE date_fin > date_debut),
booked AS (SELECT ville, month, count(*) AS nights FROM nights JOIN usable USING (hotel_id) GROUP BY ALL),
offered AS (SELECT ville, sum(chambres) AS rooms FROM usable GROUP BY ville)
SELECT b.ville, CAST(month AS DATE), nights, rooms * day(last_day(month)), nights / (rooms * day(last_day(month)))
FROM booked b JOIN offered o ON b.ville IS NOT DISTINCT FROM o.ville"""
HOTEL_PARTITIONED_LOAD_SQL = "SELECT hotel_id, nom, etoiles, ville FROM hotels"
HOTEL_BUCKETED_LOAD_SQL = "SELECT * FROM reservations"
HOTEL_LOAD_AUDIT_SQL = """
SELECT 'Clients:' AS table_name, count(*) AS count FROM guests
UNION ALL SELECT 'Hotels:', count(*) FROM hotels
UNION ALL SELECT 'Reservations:', count(*) FROM reservations
UNION ALL SELECT 'Hotels Partitioned:', count(*) FROM hotels
UNION ALL SELECT 'Reservations Bucketed:', count(*) FROM reservations"""
RESERVATIONS_UPSERT_SQL = "SELECT DISTINCT * FROM reservations"
