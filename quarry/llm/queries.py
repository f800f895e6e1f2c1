"""Queries that apply the operators to whole tables; each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.contamination import find_contamination
from quarry.llm.languages import guess_languages, language_samples
from quarry.llm.licenses import find_licenses
from quarry.llm.minhash import minhash_components
from quarry.llm.notices import find_named_licenses
from quarry.llm.packing import pack_documents
from quarry.llm.pages import extract_text, fit_extraction
from quarry.llm.repeats import keyed_texts, remove_repeats
from quarry.llm.secrets import KINDS, scan_secrets
from quarry.llm.simhash import simhash_components
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.llm.vectors import scaled, top_k
from quarry.tables import read_table


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when 200-byte strings that occur elsewhere, too, are removed."""
    texts = keyed_texts(read_table(spark, tables_dir, "documents"))
    changed = remove_repeats(texts).select(
        "doc", "copy", F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"]).alias("removed"),
        F.size("runs").cast("long").alias("runs"), F.sha2("kept", 256).alias("kept"))
    return (texts.select("doc_id", "doc", "copy", F.length("raw").cast("long").alias("n_bytes"),
                         F.sha2("raw", 256).alias("whole"))
            .join(changed, ["doc", "copy"], "left")
            .select("doc_id", "n_bytes", F.coalesce("removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("runs", F.lit(0).cast("long")).alias("n_spans"),
                    F.coalesce("kept", "whole").alias("kept_sha256")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of four folds in five."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~_held_out(5, 0))
    return (score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
            .select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which; contaminated from a twentieth on."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.col("items").cast("array<string>")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"),
                        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the credentials in each document."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    named = F.filter("secrets", lambda s: s["kind"].isin(KINDS[:3]))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places(named), 256).alias("base_sha256"),
                        places(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    found = simhash_components(read_table(spark, tables_dir, "documents"), words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of documents with a shingle similarity of 0.8 that each belongs to, and which one of it to keep."""
    found = minhash_components(read_table(spark, tables_dir, "documents"), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner products for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding"), 1024).alias("vector"))
    found = top_k(vectors, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three folds in four."""
    docs = read_table(spark, tables_dir, "documents")
    samples = language_samples(docs.where(~_held_out(4, 2)))
    return guess_languages(docs, samples, ["doc_id"]).select(
        "doc_id", _held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document, as name:start:end with the share of the notice's words found."""
    found = find_licenses(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"),
        F.concat_ws(",", F.array_sort(F.array_distinct("licenses.license"))).alias("licenses"),
        F.coalesce(F.array_max("licenses.coverage"), F.lit(0.0)).alias("coverage"),
        F.concat_ws(",", F.transform("licenses", lambda x: F.concat_ws(
            ":", x["license"], x["start"].cast("string"), x["end"].cast("string")))).alias("spans"))


def text_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a notice in a program source or manual names, with the place of its name."""
    found = find_named_licenses(read_table(spark, tables_dir, "licensed_texts"), ["text_id"], "body")
    return found.select("text_id", F.inline("names")).select(
        "text_id", F.col("start").cast("int").alias("start_char"), F.col("end").cast("int").alias("end_char"), "license")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, tables_dir, "pages")
    return (extract_text(pages, fit_extraction(spark), ["page_id", "url"])
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
