import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from quarry.plans import sales as S
from quarry.plans import text as T
from tests.support import duck, rows_of_spark

DIRS = ["tables_dir", "odd_tables_dir"]


def _java_like_lower_words(line):
    s = line.lower()
    stripped = re.sub(r"[^A-Za-z0-9_]+\Z", "", s)
    if stripped == "" and s != "":
        return []
    return re.split(r"[^A-Za-z0-9_]+", stripped)


@pytest.mark.parametrize("which", DIRS)
def test_lowercase_counts_equal_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    lines = [r[0] for r in duck(d).execute("SELECT line FROM text_lines WHERE line IS NOT NULL").fetchall()]
    want = Counter(w for line in lines for w in _java_like_lower_words(line))
    got = {r.word: r.cnt for r in T.word_count_lowercase(spark, d).collect()}
    assert got == dict(want)


def test_tokenizers_on_invented_line(spark):
    df = spark.createDataFrame([('"Oh, dear! Café oh\tnote',), (", a b!",), ("",), ("!!!",), (None,)],
                               "line string")
    ws = {r.word: r.cnt for r in T.whitespace_word_counts(df).collect()}
    assert ws == {'"Oh,': 1, "dear!": 1, "Café": 1, "oh": 1, "note": 1, ",": 1, "a": 1,
                  "b!": 1, "!!!": 1}
    clean = {r.word: r.cnt for r in T.clean_word_counts(df).collect()}
    assert clean == {"Oh": 1, "oh": 1, "a": 1}
    low = {r.word: r.cnt for r in T.lowercase_word_counts(df).collect()}
    assert low == {"": 3, "oh": 2, "dear": 1, "caf": 1, "note": 1, "a": 1, "b": 1}


@pytest.mark.parametrize("which", DIRS)
def test_distinct_words_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = duck(d).execute(
        r"SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) w "
        "FROM text_lines)").fetchone()[0]
    got = T.text_distinct_words_approx(spark, d).collect()[0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_cells_upsert_rules(spark):
    w = spark.createDataFrame(
        [("r1", "cf", "price", b"1.0", 1), ("r1", "cf", "price", b"2.0", 2),
         ("r1", "cf", "price", b"3.0", 2), ("r1", "cf", "price", b"3.0", 2),
         ("r2", "cf", "town", b"X", 5), ("r2", "meta", "source", b"s", 1)],
        "row_key string, family string, qualifier string, cell_value binary, version long")
    from quarry.operators.cells import current_cells, lookup, merge_writes
    cur = {(r.row_key, r.family, r.qualifier): (r.cell_value, r.version)
           for r in current_cells(w).collect()}
    assert cur == {("r1", "cf", "price"): ("3.0", 2), ("r2", "cf", "town"): ("X", 5),
                   ("r2", "meta", "source"): ("s", 1)}
    again = merge_writes(w, w.where(F.col("version") == 2))
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(current_cells(w)))
    got = {r.row_key: r.cell_value for r in lookup(w).collect()}
    assert got == {"r1": "3.0", "r2": None}


def test_unparsable_price_fails(spark):
    w = spark.createDataFrame([("r1", "cf", "price", b"12,50", 1)],
                              "row_key string, family string, qualifier string, cell_value binary, version long")
    with pytest.raises(Exception, match="unparsable price"):
        S.total(S.typed_sales(w)).collect()
    empty = w.limit(0)
    assert [tuple(r) for r in S.stats(S.typed_sales(empty)).collect()] == [(0.0, None, None)]
    assert [tuple(r) for r in S.total(S.typed_sales(empty)).collect()] == [(0.0,)]


def test_written_lines(spark, tables_dir, scratch):
    from quarry.plans import employees, flights

    routes = flights.flight_top_routes(spark, tables_dir, output=f"{scratch}/routes")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/routes").collect())
    assert lines == sorted(f"{r.route or ''},{r.frequency}" for r in routes.collect())
    depts = employees.emp_departments_with_names(spark, tables_dir, output=f"{scratch}/depts")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/depts").collect())
    assert lines == sorted(f"{r.depno},{r.departement}" for r in depts.collect())
    with pytest.raises(Exception):
        employees.emp_departments_with_names(spark, tables_dir, output=f"{scratch}/depts")


def test_word_count_files_refuse_existing_output(spark, scratch):
    books = f"{scratch}/books"
    spark.createDataFrame([("a b a",), ("",), ("b\tc",)], "value string").write.text(books)
    got = {r.word: r.cnt for r in T.word_count_files(spark, books, f"{scratch}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["a\t2", "b\t2", "c\t1"]
    with pytest.raises(Exception):
        T.word_count_files(spark, books, f"{scratch}/out")
