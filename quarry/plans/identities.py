"""Clients registered more than once, recognised by the contacts their registrations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import component_roots
from quarry.operators.skew import salted_join
from quarry.tables import read_table


def _contact(kind: str, value: Column) -> Column:
    """The value marked by its kind; null if there is nothing but blanks."""
    return F.when(value.rlike(r"\S"), F.concat(F.lit(kind), value))


def persons(guests: DataFrame) -> DataFrame:
    """``client_id`` and ``person_id``, the smallest id among all registrations of that person.

    Registrations with the same email (in any case) or telephone belong
    together, and so do those that others connect.  Each is linked with the
    first one that has the contact, never with all of them.
    """
    contacts = guests.select("client_id", F.explode(F.array(
        _contact("email:", F.lower("email")), _contact("telephone:", F.col("telephone")))).alias("contact")
    ).where("contact is not null")
    first = contacts.groupBy("contact").agg(F.min("client_id").alias("first_id"), F.count("*").alias("n"))
    links = salted_join(contacts, first.where("n > 1").drop("n"), "contact")
    roots = component_roots(links, "client_id", "first_id").withColumnRenamed("node", "client_id")
    return guests.select("client_id").join(roots, "client_id", "left").select(
        "client_id", F.coalesce("root", "client_id").alias("person_id"))


def guest_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return persons(read_table(spark, tables_dir, "guests"))
