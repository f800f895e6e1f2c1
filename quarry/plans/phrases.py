"""Phrases: words that follow each other more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import nonword_tokens
from quarry.session import materialize
from quarry.tables import read_table


def frequent_phrases(lines: DataFrame, col: str = "line", least_count: int = 5, least_lift: float = 2.0) -> DataFrame:
    """Sequences of two or three words of a line with their exact count and lift.

    The lift compares the count with what it would be if words came in any
    order.  Words and sequences are counted together, as text joined by
    blanks, so each line is read once and a sequence is moved in its shortest
    form.  Only sequences found ``least_count`` times meet the counts of their words.
    """
    words = lines.where(F.col(col).isNotNull()).select(F.array_remove(nonword_tokens(col), "").alias("words"))
    # The outer form keeps lines without words; the plain one would cut every line twice to leave them out.
    places = words.select("words", F.posexplode_outer("words").alias("at", "word"))
    second, third = (F.concat(F.lit(" "), F.get("words", F.col("at") + i)) for i in (1, 2))
    found = places.select(F.explode(F.array("word", F.concat("word", second), F.concat("word", second, third)))
                          .alias("phrase")).where(F.col("phrase").isNotNull())
    is_word = ~F.contains("phrase", F.lit(" "))
    counts = materialize(found.groupBy("phrase").agg(F.count("*").alias("cnt"))
                         .where(is_word | (F.col("cnt") >= least_count)), "phrase_counts")
    # Stored alone, the words show their own size to the planner of the joins.
    word_counts = materialize(counts.where(is_word), "word_counts")
    total = word_counts.agg(F.sum("cnt")).first()[0] or 0
    kept = counts.where(~is_word).withColumn("parts", F.split("phrase", " "))
    lift = F.col("cnt").cast("double")
    for place in range(3):
        word = word_counts.select(F.col("phrase").alias(f"word_{place}"), F.col("cnt").alias(f"n_{place}"))
        kept = kept.withColumn(f"word_{place}", F.get("parts", F.lit(place))).join(word, f"word_{place}", "left")
        lift = lift / F.coalesce(F.col(f"n_{place}"), F.lit(1)) * (1.0 if place == 0 else F.when(
            F.col(f"n_{place}").isNull(), 1.0).otherwise(float(total)))
    return kept.select("phrase", F.size("parts").alias("words"), "cnt", lift.alias("lift")).where(
        F.col("lift") >= least_lift)


def text_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of the books."""
    return frequent_phrases(read_table(spark, tables_dir, "text_lines"))


TEXT_PHRASES_SQL = """
WITH lines AS (SELECT regexp_extract_all(lower(line), '[a-z0-9_]+') AS w FROM text_lines WHERE line IS NOT NULL),
counts AS (SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM lines) GROUP BY word),
size AS (SELECT sum(n) AS total FROM counts),
found AS (SELECT unnest(list_transform(range(1, len(w) - k + 2), lambda i: w[i:i + k - 1])) AS p
          FROM lines, (VALUES (2), (3)) t(k)),
kept AS (SELECT p, count(*) AS cnt FROM found GROUP BY p HAVING count(*) >= 5)
SELECT array_to_string(p, ' ') AS phrase, len(p) AS words, cnt,
       cnt / a.n::DOUBLE * total / b.n * coalesce(total / c.n::DOUBLE, 1) AS lift
FROM kept CROSS JOIN size JOIN counts a ON a.word = p[1] JOIN counts b ON b.word = p[2]
LEFT JOIN counts c ON c.word = p[3]
WHERE lift >= 2"""
