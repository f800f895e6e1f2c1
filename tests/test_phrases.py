from quarry.plans import phrases, sales
from quarry.plans.text import search_index
from tests.support import check_against_sql, duck


def test_phrases_of_the_books(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        assert check_against_sql(phrases.text_phrases(spark, folder), duck(folder), phrases.TEXT_PHRASES_SQL)


def test_short_and_missing_lines(spark):
    lines = spark.createDataFrame([("Red  fox!",)] * 5 + [("red",), ("",), (None,), ("fox",)], "line string")
    (row,) = phrases.frequent_phrases(lines, least_lift=1.5).collect()
    assert tuple(row) == ("red fox", 2, 5, 5 * 12 / 36)


def test_signs_around_words_and_no_lines(spark):
    lines = spark.createDataFrame([("-- Red, fox?! é",)] * 5 + [("é",), ("owl",), ("owl owl",)], "line string")
    rows = {tuple(r) for r in phrases.frequent_phrases(lines, least_lift=0).collect()}
    assert rows == {("red fox", 2, 5, 5 * 13 / 25)}
    assert phrases.frequent_phrases(lines.limit(0)).collect() == []


def test_lines_are_read_once_for_words_and_sequences(spark, tmp_path):
    folder = str(tmp_path / "book")
    spark.createDataFrame([("red fox owl",)] * 5, "line string").write.parquet(folder)
    found = phrases.frequent_phrases(spark.read.parquet(folder))
    assert {r.phrase for r in found.collect()} == {"red fox", "fox owl", "red fox owl"}
    assert not any(folder in file for file in found.inputFiles())


def test_lines_are_read_once_for_the_index(spark, tmp_path):
    folder = str(tmp_path / "book")
    lines = [("a", 2, "Red fox"), ("a", 1, "?red"), ("a", 1, "?red"), ("b", 1, "fox"), ("c", 1, None), ("c", 2, "--")]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(folder)
    index = search_index(spark.read.parquet(folder))
    assert {tuple(r)[:5] for r in index.collect()} == {("red", "a", 3, 1, 1), ("fox", "a", 1, 2, 2), ("fox", "b", 1, 1, 2)}
    assert not any(folder in file for file in index.inputFiles())


def test_cells_at_a_moment(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        assert check_against_sql(sales.cells_get_as_of(spark, folder), duck(folder), sales.CELLS_GET_AS_OF_SQL)
