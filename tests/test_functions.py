import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.text import (
    before_first_tab,
    delimiter_tokens,
    full_match,
    nonword_tokens,
    whitespace_tokens,
)

# Letters, punctuation, ASCII whitespace, a no-break space and accented letters.
ALPHABET = 'ab Z,.!"()*\t\n\r\x0c\xa0é_9'


def _df(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "s string")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=15))
def test_tokenizers_match_python_rules(spark, texts):
    rows = _df(spark, texts).select(
        whitespace_tokens("s").alias("ws"), delimiter_tokens(before_first_tab("s")).alias("dl"),
        nonword_tokens("s").alias("nw")).collect()
    for t, r in zip(texts, rows):
        assert r.ws == re.findall(r"[^ \t\n\r\f]+", t)
        assert r.dl == re.findall(r'[^ ",()*]+', t.split("\t", 1)[0])
        low = t.lower()
        stripped = re.sub(r"[^A-Za-z0-9_]+\Z", "", low)
        want = [] if (stripped == "" and low != "") else re.split(r"[^A-Za-z0-9_]+", stripped)
        assert r.nw == want


def test_words_are_cut_in_one_reading_of_the_text(spark):
    words = _df(spark, [None, "", " ?", "?é Ab\n", "\u212a9"]).select(nonword_tokens("s"))
    assert [r[0] for r in words.collect()] == [None, [""], [], ["", "ab"], ["k9"]]
    assert words._jdf.queryExecution().analyzed().toString().count("lower(s#") == 1


def test_full_match_is_anchored(spark):
    df = _df(spark, ["movie:1", " movie:1", "movie:", "xmovie:2", "movie:3\n", None])
    got = [r[0] for r in df.select(full_match("s", "movie:.*")).collect()]
    assert got == [True, False, True, False, False, None]
