"""Find and redact credentials in texts.

Patterns find values assigned to a secret's name, access-key ids and long
hexadecimal strings.  A token-efficiency test finds random strings that no
pattern names: a vocabulary learned from ordinary text has long tokens for
ordinary text, so a string that needs a token for every one or two
characters was not written by a person.  The parts between separators are
weighed one by one, so that a readable path before a key does not hide it.
Digests of the usual lengths, UUIDs, numbers and readable words are not
reported by this test.
"""

from __future__ import annotations

import re

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.llm.vocabulary import read_vocabulary, vocabulary_path

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ASSIGN_NAMES = [b"passw", b"secret", b"token", b"api"]
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Access keys, long hexadecimal and random strings all lie in runs of these characters.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Lengths in hexadecimal digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"(?<![A-Za-z0-9])(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![A-Za-z0-9])")
PART = re.compile(r"[A-Za-z0-9]+")
# A word in one case but for its first letter.
WORD = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
# Shortest random string, and how many of its characters must lie in parts that are costly themselves.
RANDOM_LENGTH = 20
COSTLY_LENGTH = 12
# Characters that a part has more than its tokens pay for if it is surely readable.
READABLE = 3
# Letters from which on a word is readable if it costs less than a random one; a key may hold shorter ones by chance.
WORD_LENGTH = 5


def _excess(part: str, vocabulary: tiktoken.Encoding, chars_per_token: float) -> float:
    """Characters that the tokens of a part could hold, less those it has: above 0 if it looks random."""
    if DIGEST.fullmatch(part) and len(part) in DIGEST_LENGTHS:
        return -float("inf")
    excess = chars_per_token * len(vocabulary.encode_ordinary(part)) - len(part)
    # Short words of any language and numbers are no sign of a key, whatever they cost.
    plain = part.isdigit() or len(part) < RANDOM_LENGTH and WORD.fullmatch(part)
    if plain and excess < 0 and len(part) >= WORD_LENGTH:
        return -READABLE
    return min(excess, 0) if plain else excess


def find_random(text: str, start: int, end: int, known: list[tuple[int, int]], vocabulary: tiktoken.Encoding,
                chars_per_token: float) -> list[tuple[int, int]]:
    """Stretches of a string without blanks that are too costly in tokens to be words.

    A key may hold separators itself, so neighbouring parts count together
    until a readable one, or one of the ``known`` places, comes between.
    """
    groups: list[list[tuple[int, int, float]]] = [[]]
    at = 0
    for part in PART.finditer(text, start, end):
        while at < len(known) and known[at][1] <= part.start():
            at += 1
        taken = at < len(known) and known[at][0] < part.end()
        excess = -READABLE if taken else _excess(part[0], vocabulary, chars_per_token)
        if excess > -READABLE:
            groups[-1].append((*part.span(), excess))
        elif groups[-1]:
            groups.append([])
    found = []
    for group in groups:
        # Many short words can outweigh a key beside them; a long part still counts by itself.
        for parts in [group] if sum(p[2] for p in group) > 0 else [[p] for p in group if p[2] > 0]:
            costly = sum(b - a for a, b, excess in parts if excess > 0)
            # A separator beside the outer parts may be the key's first or last character.
            edges = (parts[0][0] > start) + (parts[-1][1] < end)
            if parts[-1][1] - parts[0][0] + edges >= RANDOM_LENGTH and costly >= COSTLY_LENGTH:
                found.append((parts[0][0], parts[-1][1]))
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that any of the spans covers, in order and apart from each other."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str, vocabulary: tiktoken.Encoding,
                 chars_per_token: float = 2.0) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret, by start and then by the order of ``KINDS``.

    Positions count code points; ``end`` is exclusive.  Random strings are
    reported only where no pattern has found anything.
    """
    found = []
    lower = text.encode("utf-8", "surrogatepass").lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for run in RUN.finditer(text):
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, *m.span()) for m in pattern.finditer(text, *run.span())]
    known = _merged([(start, end) for _, start, end in found] + [m.span() for m in UUID.finditer(text)])
    at = 0
    for run in RUN.finditer(text):
        while at < len(known) and known[at][1] <= run.start():
            at += 1
        upto = at
        while upto < len(known) and known[upto][0] < run.end():
            upto += 1
        found += [("random", *span) for span in find_random(text, *run.span(), known[at:upto], vocabulary,
                                                            chars_per_token)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with each maximal run of reported characters replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text", vocabulary: str | None = None,
                 chars_per_token: float = 2.0) -> DataFrame:
    """The ``keep`` columns of every row with ``secrets``, an array of (kind, start, end).

    The array is empty for null, empty and clean texts.  ``vocabulary`` is a
    tiktoken rank file that every executor can read; by default the file
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path(vocabulary)

    def scan(texts: list[str]) -> list[list]:
        ranks = read_vocabulary(path)
        return [[[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, ranks, chars_per_token)]
                 for t in texts]]

    return map_texts(docs, keep, text, "secrets array<struct<kind: string, start: long, end: long>>", scan)


def redact_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                   chars_per_token: float = 2.0) -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``text`` replaced; null stays null."""
    path = vocabulary_path(vocabulary)

    def clean(texts: list[str]) -> list[list]:
        ranks = read_vocabulary(path)
        return [[redact(t, find_secrets(t, ranks, chars_per_token)) for t in texts]]

    # Plain names for the time being: no column of the table can clash with a new one.
    names = {name: f"c{i}" for i, name in enumerate(docs.columns)}
    rest = [short for name, short in names.items() if name != text]
    flagged = docs.toDF(*names.values()).withColumn("absent", F.col(names[text]).isNull())
    return (map_texts(flagged, [*rest, "absent"], names[text], "clean string", clean)
            .withColumn(names[text], F.when(~F.col("absent"), F.col("clean")))
            .select(*names.values()).toDF(*names))
