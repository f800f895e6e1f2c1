"""Word counts and file jobs over book lines.

The input is ``text_lines`` (line_id, file_name, line_no, line) or plain text
files with one line per row.  Three word counts differ in what a word is
(see :mod:`quarry.functions.text`).  Tokens are exploded and counted with a
map-side combined aggregation, so a very frequent word is summed inside each
task before the shuffle and a line of thousands of words is just more rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    WORD_ONLY,
    before_first_tab,
    delimiter_tokens,
    full_match,
    nonword_tokens,
    whitespace_tokens,
)
from quarry.plans.common import write_result
from quarry.session import materialize, new_folder
from quarry.sources.text import read_lines, write_delimited, write_if_absent
from quarry.tables import read_table


def _count(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def whitespace_word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of every whitespace-separated token, case and punctuation kept."""
    return _count(lines.select(F.explode(whitespace_tokens(col)).alias("word")))


def clean_word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of tokens made only of ASCII letters, digits or underscore.

    Only the text before the first tab counts; tokens with any other
    character are dropped whole, not trimmed.
    """
    tokens = lines.where(F.col(col).isNotNull()).select(
        F.explode(delimiter_tokens(before_first_tab(col))).alias("word")
    )
    return _count(tokens.where(full_match("word", WORD_ONLY)))


def lowercase_word_counts(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of lower-cased words cut at non-word characters; the empty word counts."""
    return _count(lines.where(F.col(col).isNotNull())
                  .select(F.explode(nonword_tokens(col)).alias("word")))


def distinct_words_estimate(lines: DataFrame, col: str = "line", rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct whitespace tokens (HyperLogLog++, mergeable per task)."""
    return lines.select(F.explode(whitespace_tokens(col)).alias("word")).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def word_count_files(spark: SparkSession, books_path: str, output_path: str) -> DataFrame:
    """Count whitespace tokens of plain-text books and write ``word TAB count`` lines.

    ``output_path`` must not exist; the job fails before writing otherwise.
    Returns the counts as written.
    """
    counts = materialize(whitespace_word_counts(read_lines(spark, books_path), "value"))
    write_delimited(counts, output_path, "\t")
    return counts


# Jobs over the input tables -------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count_clean(spark: SparkSession, tables_dir: str,
                     output: str | None = None) -> DataFrame:
    """Clean word counts, also written as ``word,count`` lines to ``output``."""
    return write_result(clean_word_counts(_lines(spark, tables_dir)), "word_count_clean",
                        write_delimited, output)


def word_count_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowercase_word_counts(_lines(spark, tables_dir))


def word_count_whitespace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts straight from the ``text_lines`` table."""
    return whitespace_word_counts(_lines(spark, tables_dir))


def text_distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_words_estimate(_lines(spark, tables_dir))


def books_write_if_absent(spark: SparkSession, tables_dir: str,
                          target: str | None = None) -> DataFrame:
    """Write the non-null book lines to ``target`` unless something exists there.

    Without ``target`` a new folder under the shared root is used.  Returns
    one row ``(written, lines)``.
    """
    target = target or new_folder(spark, "books")
    lines = _lines(spark, tables_dir).where(F.col("line").isNotNull()).select("line")
    written, n = write_if_absent(lines, target)
    return spark.createDataFrame([(written, n)], "written boolean, lines bigint")


# SQL statements of the same results, for checking --------------------------

WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word"""
WORD_COUNT_CLEAN_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(split_part(line, chr(9), 1), '[^ ",()*]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE regexp_full_match(word, '[A-Za-z0-9_]+')
GROUP BY word"""
WRITE_IF_ABSENT_SQL = "SELECT true AS written, count(line) AS lines FROM text_lines"


def search_index(lines: DataFrame) -> DataFrame:
    """For each word and file: occurrences, first line, files with the word, and a relevance weight.

    The weight is the word's share of the file's words times the logarithm of
    how rare the word is among all files; a word of every file weighs nothing.
    The counts are stored once, since the sizes of files and the spread of words
    are sums of them.
    """
    files = lines.agg(F.count_distinct("file_name")).first()[0]
    words = lines.select("file_name", "line_no", F.explode(nonword_tokens("line")).alias("word")).where("word <> ''")
    counts = materialize(words.groupBy("word", "file_name").agg(
        F.count("*").alias("cnt"), F.min("line_no").alias("first_line")), "word_counts")
    sizes = counts.groupBy("file_name").agg(F.sum("cnt").alias("words"))
    spread = counts.groupBy("word").agg(F.count("file_name").alias("files"))
    return counts.join(sizes, "file_name").join(spread, "word").select(
        "word", "file_name", "cnt", "first_line", "files",
        (F.col("cnt") / F.col("words") * F.log(F.lit(float(files or 1)) / F.col("files"))).alias("weight"))


def text_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_index(read_table(spark, tables_dir, "text_lines"))


TEXT_SEARCH_INDEX_SQL = """
WITH words AS (SELECT file_name, line_no, unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word
               FROM text_lines),
counts AS (SELECT word, file_name, count(*) AS cnt, min(line_no) AS first_line FROM words WHERE word <> '' GROUP BY ALL)
SELECT word, file_name, cnt, first_line, count(*) OVER (PARTITION BY word) AS files,
       cnt / sum(cnt) OVER (PARTITION BY file_name)
       * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts"""
