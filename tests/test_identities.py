"""Persons behind client registrations, against joining sets of registrations one contact at a time."""

import random

import pytest

from quarry.operators.components import component_roots
from quarry.plans.identities import guest_identities, persons


def plain(rows):
    person, owner = {r[0]: {r[0]} for r in rows}, {}
    for client, email, telephone in rows:
        for contact in ((0, (email or "").lower()), (1, telephone or "")):
            if contact[1].strip():
                one, other = person[client], person[owner.setdefault(contact, client)]
                one |= other
                for c in other:
                    person[c] = one
    return {(client, min(person[client])) for client in person}


@pytest.mark.parametrize("seed", range(3))
def test_shared_contacts_join_registrations(spark, seed):
    rnd = random.Random(seed)
    # Invented contacts; a number that a third of the rows share, blanks, and an email that looks like a number.
    rows = [(i, rnd.choice([None, "", "  ", f"A{rnd.randint(0, 300)}@x", f"a{rnd.randint(0, 300)}@x", "01"]),
             "000" if seed == 2 and i % 3 == 0 else rnd.choice([None, " ", "01", f"0{rnd.randint(0, 900)}"]))
            for i in rnd.sample(range(1000), 250)]
    got = persons(spark.createDataFrame(rows, "client_id long, email string, telephone string").repartition(5))
    assert {tuple(r) for r in got.collect()} == plain(rows)


def test_whole_tables(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        guests = spark.read.parquet(f"{folder}/guests.parquet").select("client_id", "email", "telephone").collect()
        got = guest_identities(spark, folder).collect()
        assert len(got) == len(guests) and {tuple(r) for r in got} == plain(guests)


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 400), (400, 400)]
    random.Random(1).shuffle(links)
    got = dict(component_roots(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(1, 301)}, 500: 400}
