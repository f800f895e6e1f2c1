"""Score texts for toxicity with boosted trees over a few dense features.

The features are the densities of abusive words, how near they stand to a
second person, capitals, punctuation, and words spelled to dodge a filter.
Abusive words are learned as beginnings of words, so that inflected forms
count too.  Isotonic regression turns the trees' output into probabilities.

A bounded sample of labelled documents is dealt into three parts: one to
learn the words, one to fit the trees and one to calibrate, so that no step
judges itself by what an earlier one has memorised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.boosting import Trees, fit_trees
from quarry.llm.hashing import drawn
from quarry.llm.texts import map_texts
from quarry.session import materialize

# Most labelled documents and word beginnings to learn from.
SAMPLE_ROWS = 20_000
LEXICON_ROWS = 2_000
# Least advantage of a word among toxic documents, as log odds, for each of three grades.
GRADES = (1.5, 2.5, 4.0)
NEAR = 5

WORD = re.compile(r"[^\W_]+")
# A word with digits or signs between or after letters, as in "1d1ot" or "st*pid".
DODGED = re.compile(r"[A-Za-z0-9@$!*|]*(?:[A-Za-z][0-9@$*!|]+|[0-9@$]+[A-Za-z])[A-Za-z0-9@$*!|]*[A-Za-z]")
# What such words have in common; most texts have none and are spared the search for whole words.
DODGE = re.compile(r"[A-Za-z][0-9@$*!|]+[A-Za-z]")
UNDODGE = str.maketrans("013457@$!|", "oieastasil")
# "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself u ur
    du dich dir dein deine deinen deiner ihr euch euer eure
    tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split())


def stems(word: str) -> list[str]:
    """The whole word, marked by a full stop, and its beginnings of four to eight letters."""
    return [word + ".", *(word[:n] for n in range(4, min(8, len(word)) + 1))]


class Lexicon(dict):
    """Grade of each word seen so far: 0 for ordinary words, else up to 3."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        weight = max(self.weights.get(s, 0.0) for s in stems(word))
        self[word] = grade = sum(weight >= g for g in GRADES)
        return grade


_KIND = np.zeros(256, np.int64)
_KIND[ord("a"):ord("z") + 1] = _KIND[128:] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[[*b"!?"]] = 3
_KIND[[*b".,;:-_*#@$%&/\\|()[]{}<>=+~^\"'"]] = 4


def features(text: str, lexicon: Lexicon) -> list[float]:
    """Features of a text; all but the constant ones are 0 for a text without words."""
    raw = text.encode("utf-8", "surrogatepass")
    _, lower, upper, cries, signs = np.bincount(_KIND[np.frombuffer(raw, np.uint8)], minlength=5).tolist()
    words = WORD.findall(text.lower())
    grades = [*map(lexicon.__getitem__, words)]
    hits = [i for i, g in enumerate(grades) if g] if any(grades) else []
    counts = [sum(grades[i] == g for i in hits) for g in (1, 2, 3)]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    dodged = [w.lower().translate(UNDODGE) for w in (DODGED.findall(text) if DODGE.search(text) else [])]
    caught = sum(lexicon[w] > 1 for w in dodged)
    total = max(1, len(words))
    return [float(np.log1p(len(words))), *(100 * n / total for n in counts), *map(float, counts),
            float(near), 100 * near / total, upper / max(1, lower + upper), 100 * cries / max(1, len(raw)),
            100 * signs / max(1, len(raw)), 100 * len(dodged) / total, float(caught)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    trees: Trees
    # Calibrated probabilities at rising outputs of the trees.
    outputs: np.ndarray
    chances: np.ndarray

    def scores(self, rows: list[list[float]]) -> np.ndarray:
        return np.interp(self.trees.score(np.array(rows)), self.outputs, self.chances)


def _learn_words(sample: DataFrame, lexicon_rows: int) -> dict[str, float]:
    """Weights of the word beginnings that toxic documents have more often than others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update({s for w in set(WORD.findall(text.lower())) for s in stems(w)})
            keys = [*(seen[0] | seen[1])]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()),
                                              *(pa.array([s[k] for k in keys], pa.int64()) for s in seen)],
                                             ["stem", "clean", "toxic"])

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    weight = (F.log((F.col("toxic") + 0.5) / (size.get(1, 0) + 1.0))
              - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1.0)))
    rows = (sample.select("text", "label").mapInArrow(count, "stem string, clean long, toxic long")
            .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("toxic >= 5").select("stem", weight.alias("weight")).where(F.col("weight") >= GRADES[0])
            .orderBy(F.desc("weight"), "stem").limit(lexicon_rows).collect())
    return {r["stem"]: r["weight"] for r in rows}


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", sample_rows: int = SAMPLE_ROWS,
                 lexicon_rows: int = LEXICON_ROWS) -> ToxicityModel:
    """Learn from ``sample_rows`` labelled documents, or all if fewer, chosen by a hash of their ids.

    Of the word beginnings that toxic documents prefer, the ``lexicon_rows``
    with the highest odds count.

    Rows with a null id, text or label are left out.  Without labels of both
    kinds every text gets the same score.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        "doc_id is not null and label in (0, 1)").distinct()
    chosen = drawn(known, sample_rows, "doc_id")
    sample = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label", F.pmod(F.xxhash64(F.col("doc_id"), F.lit("part")), F.lit(4)).alias("part")),
        "labelled_sample")
    weights = _learn_words(sample.where("part < 2"), lexicon_rows)

    def describe(texts: list[str]) -> list[list]:
        lexicon = Lexicon(weights)
        return [[features(t, lexicon) for t in texts]]

    rows = materialize(map_texts(sample.where("part >= 2"), ["label", "part"], "text", "features array<double>",
                                 describe), "labelled_features")
    trees = fit_trees(rows.where("part = 2"))
    held = rows.where("part = 3").select("label", "features").toPandas()
    if not len(held):
        return ToxicityModel(weights, trees, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    scored = docs.sparkSession.createDataFrame(
        [*zip(held["label"].astype(float).tolist(), trees.score(np.array(held["features"].tolist())).tolist())],
        "label double, features double").coalesce(1)
    model = IsotonicRegression().fit(scored)
    return ToxicityModel(weights, trees, model.boundaries.toArray(), model.predictions.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the chance that the text is toxic.

    Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> list[list]:
        lexicon = Lexicon(shared.value.weights)
        return [shared.value.scores([features(t, lexicon) for t in texts]).tolist()]

    return map_texts(docs, keep, text, "score double", score)
