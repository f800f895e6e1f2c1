"""The abusive words here are invented."""

import random

from quarry.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import documents, table, words


def rows_and_labels(seed, count):
    rnd, rows, labels = random.Random(seed), [], []
    for i in range(count):
        text, toxic = words(rnd, rnd.randint(20, 80)), int(rnd.random() < 0.25)
        for _ in range(3 * toxic):
            text[rnd.randrange(len(text))] = rnd.choice(["grumbfool", "grumbfools", "zorkhead", "zorkheaded"])
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return rows, labels


def test_accuracy_on_texts_not_learned_from(spark):
    rows, labels = rows_and_labels(1, 900)
    known = [x for x in labels if x[0] < 700]
    docs = table(spark, rows)
    model = fit_toxicity(docs, spark.createDataFrame(known + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r.score for r in score_toxicity(docs, model, ["doc_id"]).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.5) == bool(toxic) for i, toxic in labels if i >= 700)
    assert right >= 190


def test_without_labels_and_odd_rows(spark):
    docs = table(spark, documents())
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score < 0.5 for r in score_toxicity(docs, model, ["doc_id"]).collect()} == {True}
