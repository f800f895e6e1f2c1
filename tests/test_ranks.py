import random

import numpy as np

from quarry.operators.ranks import link_ranks
from quarry.plans.flights import flight_airport_rank
from tests.support import duck


def solved(links, damping=0.85):
    """Ranks from the linear equations, with dead ends giving to all alike."""
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    at, flow = {n: i for i, n in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for a, b, weight in links:
        flow[at[b], at[a]] += weight
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - damping * flow, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, ranks))


def close(got, want):
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - want[n]) < 1e-4 * want[n] for n in want)


def test_ranks_solve_the_equations(spark):
    rnd = random.Random(2)
    links = [(rnd.randrange(12), rnd.randrange(15), rnd.randint(1, 9)) for _ in range(40)] + [(20, 21, 1), (22, 22, 3)]
    close(dict(link_ranks(spark.createDataFrame(links, "src long, dst long, weight long")).collect()), solved(links))
    assert link_ranks(spark.createDataFrame([], "src long, dst long, weight long")).collect() == []


def test_airports(spark, tables_dir):
    links = duck(tables_dir).execute("""
        SELECT Origin, Dest, count(*) FROM flights WHERE Year > 1900 AND Cancelled IS DISTINCT FROM 1
        AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL""").fetchall()
    close(dict(flight_airport_rank(spark, tables_dir).collect()), solved(links))
