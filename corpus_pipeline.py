"""Clean a document table and pack it for training, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import find_contamination
from quarry.llm.packing import pack_documents
from quarry.llm.secrets import redact_secrets
from quarry.llm.simhash import simhash_components
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.session import materialize
from quarry.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Every row as ``document``, with its ``text`` under a key that equal texts with equal ids share.

    Rows without an id come last in the order of keys.
    """
    return docs.select(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id",
                                F.xxhash64("text").alias("print")).alias("key"),
                       "text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("document"))
    return score_toxicity(rows, model, ["document"]).where("score < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without an id stay only if no document with one is in their
    group.  Different texts with the same id are documents of their own.
    """
    rows = _keyed(docs)
    groups = simhash_components(rows, doc_id="key", words=4, bits=4)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.drop("text").join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of whose words less than a twentieth repeats benchmark items."""
    rows = _keyed(docs)
    found = find_contamination(rows, read_table(spark, sf_dir, "benchmark"), doc_id="key")
    bad = found.where("n_hit > 0 and 20 * n_hit >= n_words").select(F.col("doc_id").alias("key")).distinct()
    return rows.drop("text").join(bad, "key", "left_anti").select("document.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their texts replaced."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token ids in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table in turn; each reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
