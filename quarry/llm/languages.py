"""Tell a text's language by cross-parsing it against samples of each language.

The text is cut into phrases, each the longest string from where it starts
that also occurs in a language's sample.  Text in the same language needs
few, long phrases.  A suffix automaton of the sample recognises its strings
one letter at a time; the phrases needed, each worth the bits to name a place
in the sample, estimate the cross entropy.

Samples are bounded, texts are parsed whole: in pieces of equal length, side
by side, with one table look-up for each letter and language.  The tables hold
only the transitions there are, so scripts of many thousand letters fit.
"""

from __future__ import annotations

import random
import sys
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts

# Characters of each language's sample, from at most so many documents.
SAMPLE_CHARS = 40_000
SAMPLE_DOCS = 60
PIECE = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of each state of the suffix automaton; state 0 is the start."""
    step: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for s in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at != -1 and s not in step[at]:
            step[at][s] = new
            at = link[at]
        if at != -1:
            there = step[at][s]
            if longest[there] == longest[at] + 1:
                link[new] = there
            else:
                copy = len(step)
                step.append(dict(step[there]))
                link.append(link[there])
                longest.append(longest[at] + 1)
                while at != -1 and step[at].get(s) == there:
                    step[at][s] = copy
                    at = link[at]
                link[there] = link[new] = copy
        last = new
    return step


def _packed(step: list[dict[int, int]], alphabet: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transitions in one row: a state is a place, and its transition by ``s`` stands ``s`` places on.

    Returns for each place the state it belongs to, or -1, and the next
    state, and for each symbol the state it leads to from the start.  By
    symbol 0 every state leads to itself.
    """
    room = 2 * (len(step) + sum(map(len, step)))
    owner, places, rnd = [-1] * (room + alphabet), [0] * len(step), random.Random(0)
    # States with many transitions first, while there is most room.
    for state in sorted(range(len(step)), key=lambda state: -len(step[state])):
        while True:
            place = int(rnd.random() * room)
            if owner[place] < 0 and all(owner[place + s] < 0 for s in step[state]):
                break
        places[state] = owner[place] = place
        for s in step[state]:
            owner[place + s] = place
    following = np.zeros(len(owner), np.int32)
    for place, steps in zip(places, step):
        following[place] = place
        for s, state in steps.items():
            following[place + s] = places[state]
    first = np.full(alphabet, places[0], np.int32)
    for s, state in step[0].items():
        first[s] = places[state]
    return np.array(owner, np.int32), following, first


class Parser:
    """Counts the phrases of texts against the sample of each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        points = [_points(samples[name]) for name in self.languages]
        known = np.unique(np.concatenate(points))
        known = known[_letters()[known]]
        # 0 fills up pieces, 1 is anything between words, 2 a letter of no sample.
        self.symbol = np.where(_letters(), 2, 1).astype(np.int32)
        self.symbol[known] = np.arange(3, 3 + len(known))
        tables = [_packed(_automaton(self._read(p).tolist()), 3 + len(known)) for p in points]
        offsets = np.cumsum([0, *(len(owner) for owner, _, _ in tables[:-1])]).tolist()
        self.owner = np.concatenate([np.where(t[0] < 0, -1, t[0] + at) for t, at in zip(tables, offsets)])
        self.following = np.concatenate([t[1] + at for t, at in zip(tables, offsets)])
        # By symbol and language, the state that a phrase starting with the symbol is in.
        self.first = np.stack([t[2] + at for t, at in zip(tables, offsets)], axis=1)
        self.bits = np.log2([max(2, len(p)) for p in points])

    def _read(self, points: np.ndarray) -> np.ndarray:
        symbols = self.symbol[points]
        # One separator between words, whatever stands there.
        return symbols[~((symbols == 1) & (np.r_[np.int32(1), symbols[:-1]] == 1))]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its phrases by language, and whether it has a letter."""
        read = [self._read(_points(t)) for t in texts]
        pieces = [-(-len(r) // PIECE) for r in read]
        grid = np.zeros((sum(pieces), PIECE), np.int32)
        at = 0
        for symbols, n in zip(read, pieces):
            grid[at:at + n].reshape(-1)[:len(symbols)] = symbols
            at += n
        # No phrase starts with the filling symbol, so that is the start itself.
        state = np.repeat(self.first[0][:, None], len(grid), axis=1)
        count = np.zeros(state.shape, np.int64)
        for column in np.ascontiguousarray(grid.T):
            place = state + column
            missed = self.owner[place] != state
            count += missed
            state = np.where(missed, self.first[column].T, self.following[place])
        owner = np.repeat(np.arange(len(texts)), pieces)
        total = np.stack([np.bincount(owner, c, len(texts)) for c in count], axis=1)
        return total, np.array([bool((r > 1).any()) for r in read], bool)

    def guess(self, texts: list[str]) -> list[list]:
        """The language of each text, and its share of the likelihood of all."""
        total, worded = self.phrases(texts)
        cost = (total + 1) * self.bits
        best = cost.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000)).sum(axis=1)
        return [[self.languages[b] if w else UNKNOWN for b, w in zip(best, worded)],
                np.where(worded, share, 0.0).tolist()]


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(dict(samples))


def language_samples(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """Up to ``SAMPLE_CHARS`` characters of each language, from the different texts with the smallest hashes."""
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null")
    known = known.select("lang", "text", F.xxhash64("text").alias("print"))
    draw = F.pmod("print", F.lit(1 << 40)) / float(1 << 40)
    # Copies count once, and only hashes are dealt out.  Three times the number wanted is sure to be enough.
    distinct = known.select("lang", "print").distinct()
    near = (distinct.join(F.broadcast(distinct.groupBy("lang").count()), "lang")
            .withColumn("draw", draw).where(F.col("draw") * F.col("count") < 3 * SAMPLE_DOCS))
    drawn = (near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "print")))
             .where(F.col("place") <= SAMPLE_DOCS).select("lang", "print", "place"))
    share = SAMPLE_CHARS // 10
    rows = (known.select("lang", "print", F.left("text", F.lit(share)).alias("text"))
            .join(F.broadcast(drawn), ["lang", "print"]).dropDuplicates(["lang", "place"])
            .orderBy("lang", "place").select("lang", "text").collect())
    samples: dict[str, str] = {}
    for row in rows:
        have = samples.get(row["lang"], "")
        samples[row["lang"]] = (have + "\n" + row["text"])[:SAMPLE_CHARS]
    return samples


def guess_languages(docs: DataFrame, samples: dict[str, str], keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``language`` and ``score``, from 0 to 1.

    A null text or one without letters has the language ``und`` and score 0,
    and so has every text if there are no samples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(samples.items())))

    def guess(texts: list[str]) -> list[list]:
        if not shared.value:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
        return _parser(shared.value).guess(texts)

    return map_texts(docs, keep, text, "language string, score double", guess)
