"""Invented documents for the tests: copies, near copies, shared passages and odd rows."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "ve", "ñar", "pi", "ost", "é", "dun"]


def words(rnd, n, vocabulary=400):
    """``n`` invented words; the vocabulary is the same for every random source."""
    made = random.Random(5)
    known = ["".join(made.choices(SYLLABLES, k=made.randint(1, 4))) for _ in range(vocabulary)]
    return rnd.choices(known, k=n)


def documents(seed=1, count=60):
    """``(doc_id, text)`` rows with ties, repeated rows, nulls and one long text."""
    rnd = random.Random(seed)
    rows = [(i, " ".join(words(rnd, rnd.randint(1, 120)))) for i in range(count)]
    passage = " ".join(words(rnd, 60))
    for i in range(count, count + 12):
        source = rows[rnd.randrange(count)][1].split()
        source[rnd.randrange(len(source))] = "changed"
        rows.append((i, " ".join(source)))
    rows += [(i, " ".join(words(rnd, 9)) + " " + passage + "\n" + " ".join(words(rnd, 9)))
             for i in range(count + 12, count + 17)]
    rows += [(900, rows[3][1]), (901, rows[3][1].upper()), (901, rows[3][1]), (901, rows[3][1]),
             (902, None), (903, ""), (904, " \n\t "), (905, "a"), (906, "a b c d"), (None, "no id"),
             (907, " ".join(words(rnd, 20_000))), (908, "ab" * 700), (909, "  é " * 5)]
    rnd.shuffle(rows)
    return rows


def table(spark, rows, ddl="doc_id long, text string", **extra):
    """The rows as a table over several partitions, with extra columns that operators must leave alone."""
    df = spark.createDataFrame(rows, ddl).repartition(5)
    from pyspark.sql import functions as F
    for name in ("words", "row", "key", "score", "fingerprint", "n"):
        df = df.withColumn(name, F.lit("extra"))
    return df
