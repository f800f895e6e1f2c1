"""The conversations in these tests are made up, and damaged on purpose."""

import hashlib
import random
import re
from itertools import product

from quarry.llm.repair import lightest_edits, repair_conversations

FORM = re.compile(r"(s?(ua)+)?")


def all_edits(roles, faults):
    """Least (cost, letters) over every sequence of edits with up to three inserted turns."""
    best = None
    choices = ["D" if f in "bd" else "KRrD" for f in faults]
    for edits in product(*choices):
        for inserts in product(range(3), repeat=len(roles) + 1):
            if sum(inserts) > 3:
                continue
            options = [("", "", 0)]
            for at in range(len(roles) + 1):
                options = [(t + "".join(new), a + "I" * inserts[at], c + 5 * inserts[at])
                           for t, a, c in options for new in product("ua", repeat=inserts[at])]
                if at < len(roles):
                    e = edits[at]
                    role = {"K": roles[at], "R": "u", "r": "a", "D": ""}[e]
                    cost = {"K": 0, "R": 1, "r": 1, "D": 2}[e] + 5 * (e != "D" and faults[at] == "t")
                    options = [(t + role, a + e.upper(), c + cost) for t, a, c in options]
            for t, a, c in options:
                if FORM.fullmatch(t) and (best is None or (c, a) < best):
                    best = c, a
    return best


def test_edits_are_the_cheapest_of_all():
    rnd = random.Random(8)
    for _ in range(120):
        size = rnd.randint(0, 4)
        roles = "".join(rnd.choice("suuaa-") for _ in range(size))
        faults = "".join(rnd.choice("----bdt") for _ in range(size))
        assert lightest_edits(roles, faults) == all_edits(roles, faults), (roles, faults)


def test_long_conversation():
    assert lightest_edits("ua" * 5000, "-" * 10_000) == (0, "K" * 10_000)


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello! "),
        (2, 0, "system", "Be kind."), (2, 2, "user", "What?"), (2, 2, "user", "What?"), (2, 5, "user", "Well."),
        (3, None, None, None), (3, None, "user", " \n"), (4, 4, "assistant", "So."), (4, 3, "tool", "cut sho"),
        (None, 1, "user", "Nowhere."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    more = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(turns.selectExpr("*", "1 as cost"), more).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello! ")),
        2: (3, 0, 1, 0, 2, 3, "KKDR", sha("system:Be kind.", "user:What?", "assistant:Well.")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 1, 1, 4, "DD", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).collect() == []
