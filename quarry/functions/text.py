"""Tokenizers and string predicates.

Three tokenizers are kept apart on purpose, because the word counts built on
them disagree on what a word is:

* ``whitespace_tokens``: runs of characters other than space, tab, line feed,
  carriage return and form feed.  Case and punctuation are kept.
* ``delimiter_tokens``: runs of characters other than space, double quote,
  comma, parentheses and asterisk.
* ``nonword_tokens``: lower-cased text cut at runs of characters that are not
  ASCII letters, digits or underscore, with the splitting rules of Java's
  ``String.split`` (trailing empty pieces dropped, a leading one kept).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
# Characters that separate delimiter tokens: space, double quote, comma, (, ), *.
DELIMITER_TOKEN = r"""[^ ",()*]+"""
# A run of characters that are not ASCII word characters.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
# A whole token made only of ASCII word characters.
WORD_ONLY = r"[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (not just a substring).

    ``\\A`` and ``\\z`` anchor at the true ends; ``$`` would also accept a
    trailing line feed.  Null input gives null, which filters treat as false.
    """
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def whitespace_tokens(c: Column | str) -> Column:
    """Array of whitespace-separated tokens; null input gives null."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def delimiter_tokens(c: Column | str) -> Column:
    """Array of tokens between spaces, double quotes, commas, parentheses and stars."""
    return F.regexp_extract_all(_col(c), F.lit(DELIMITER_TOKEN), 0)


def java_split(c: Column | str, separator: str, piece: str | None = None) -> Column:
    """Split like Java's ``String.split(regex)``.

    Trailing empty pieces are dropped, a leading empty piece is kept, an
    empty string gives one empty piece and a string made only of separators
    gives no piece at all.  ``separator`` is a regular expression matching a
    non-empty run.  When every character belongs either to a separator or to a
    piece, and both are as long as they can be, ``piece`` may match a piece:
    the text is then read once, instead of twice for its end and once to cut it.
    """
    s = _col(c)
    if piece:
        # An empty text and a separator before the first piece give an empty piece.
        return F.regexp_extract_all(s, F.lit(rf"\A\z|\A(?={separator}{piece})|{piece}"), 0)
    stripped = F.regexp_replace(s, r"(?:" + separator + r")+\z", "")
    return (
        F.when(s.isNull(), F.lit(None))
        .when((stripped == "") & (s != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def nonword_tokens(c: Column | str) -> Column:
    """Lower-case, then split at runs of non-word characters (Java split rules)."""
    return java_split(F.lower(_col(c)), NON_WORD_RUN, WORD_ONLY)


def before_first_tab(c: Column | str) -> Column:
    """The text before the first tab, or the whole string when it has none."""
    return F.substring_index(_col(c), "\t", 1)


def replace_commas(c: Column | str) -> Column:
    """Replace every comma with a semicolon, so the text fits a comma-separated file."""
    return F.translate(_col(c), ",", ";")
