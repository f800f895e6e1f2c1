"""Each hotel's monthly statement, from bookings that passed their checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.skew import hot_keys, salted_join
from quarry.plans.identities import persons
from quarry.session import materialize, new_folder
from quarry.tables import read_table


def checked_bookings(bookings: DataFrame, hotels: DataFrame, identities: DataFrame) -> DataFrame:
    """Each booking once, with its ``person_id`` and the ``fault`` that keeps it from counting, if any.

    ``identities`` holds the ``person_id`` of each ``client_id``.
    """
    once = bookings.select("reservation_id", "client_id", "hotel_id", "date_debut", "date_fin", "prix_total"
                           ).dropDuplicates(["reservation_id"])
    hot = hot_keys(once, "client_id", "hotel_id")
    known = hotels.select("hotel_id", F.lit(True).alias("listed"))
    joined = salted_join(salted_join(once, identities, "client_id", "left", hot=hot["client_id"]),
                         known, "hotel_id", "left", hot=hot["hotel_id"])
    fault = (F.when(F.col("person_id").isNull(), "unknown client").when(F.col("listed").isNull(), "unknown hotel")
             .when(F.col("date_debut").isNull() | F.col("date_fin").isNull(), "no date")
             .when(F.expr("date_fin <= date_debut"), "no night")
             .when(F.col("prix_total").isNull(), "no price").when(F.col("prix_total") < 0, "negative price"))
    return joined.select(*once.columns, "person_id", fault.alias("fault"))


def monthly_statement(bookings: DataFrame) -> DataFrame:
    """Nights, revenue, persons and returning persons of each hotel and month with a booked night.

    Each night of a booking earns an equal share of its price.  A person
    returns if an earlier stay in the hotel ended by the first of the month.
    Bookings are added up per person and month first, so what is compared
    for one person never exceeds the months of their stays.
    """
    first, last = F.trunc("date_debut", "month"), F.trunc(F.date_sub("date_fin", 1), "month")
    months = bookings.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    nights = F.datediff(F.least("date_fin", F.add_months("month", 1)), F.greatest("date_debut", "month"))
    stays = months.withColumn("nights", nights.cast("long")).groupBy("hotel_id", "person_id", "month").agg(
        F.sum("nights").alias("nights"), F.min("date_fin").alias("ended"),
        F.sum(F.col("prix_total").cast("double") * F.col("nights") / F.datediff("date_fin", "date_debut")).alias("revenue"))
    earliest = F.min("ended").over(Window.partitionBy("hotel_id", "person_id"))
    return stays.withColumn("earliest", earliest).groupBy("hotel_id", "month").agg(
        F.sum("nights").alias("nights"), F.sum("revenue").alias("revenue"), F.count("*").alias("persons"),
        F.count_if(F.col("earliest") <= F.col("month")).alias("returning"))


def hotel_monthly_statement(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the good ``bookings`` with their persons and the ``faulty`` ones with a reason, and sum up the good."""
    output = output or new_folder(spark, "statement")
    checked = materialize(checked_bookings(
        read_table(spark, tables_dir, "reservations"), read_table(spark, tables_dir, "hotels"),
        persons(read_table(spark, tables_dir, "guests"))), "checked_bookings")
    checked.where("fault is null").drop("fault").write.parquet(f"{output}/bookings")
    checked.where("fault is not null").drop("person_id").write.parquet(f"{output}/faulty")
    return monthly_statement(spark.read.parquet(f"{output}/bookings"))
