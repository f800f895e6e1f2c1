import random
from collections import defaultdict

import pytest

from quarry.operators.groups import lasting_groups
from quarry.plans.films import film_frequent_casts, film_role_triples


def plain_groups(rows, items=3, baskets=2):
    """What any baskets have in common, by intersecting all of them again and again."""
    held = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            held[basket].add(item)
    sets = {frozenset(s) for s in held.values()}
    found = {s for s in sets if len(s) >= items}
    new = found
    while new:
        new = {s & t for s in new for t in sets if len(s & t) >= items} - found
        found = found | new
    counts = {tuple(sorted(s)): sum(s <= t for t in held.values()) for s in found}
    return {s: n for s, n in counts.items() if n >= baskets}


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_intersecting_all_baskets(spark, seed):
    rnd = random.Random(seed)
    rows = [(b, min(rnd.randrange(14), rnd.randrange(14))) for b in range(40) for _ in range(rnd.randint(1, 9))]
    rows += [(100 + i, x) for i in range(5) for x in (1, 2, 3, 50)] + [(None, 1), (1, None)]
    df = spark.createDataFrame(rows, "b long, i long").repartition(4)
    got = {tuple(r[0]): r[1] for r in lasting_groups(df, "b", "i", 3, 2 + seed).collect()}
    assert got == plain_groups(rows, 3, 2 + seed)


def test_casts(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        rows = [(r.film_id, r.actor_id) for r in film_role_triples(spark, folder).collect()]
        got = {tuple(r.actors): r.films for r in film_frequent_casts(spark, folder).collect()}
        assert got == plain_groups(rows)
