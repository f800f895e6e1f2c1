"""The stages of the corpus pipeline over invented documents, credentials and benchmark items."""

import random

import pytest

import corpus_pipeline
from quarry.llm.packing import Encoder
from quarry.llm.vocabulary import vocabulary_path
from quarry.tables import table_path
from tests.llm.rows import documents, words

CLASHING = ["score", "document", "key", "absent", "clean", "row", "component_id", "n_words", "_text", "label"]
DDL = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "benchmark item " + " ".join(words(random.Random(77), 30))
SECRET = "password = hunter2hunter2"


def _tables(spark, folder, rows, labels=(), items=()):
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], DDL).repartition(4)
    for name in CLASHING:
        docs = docs.selectExpr("*", f"'extra' as {name}")
    docs.write.parquet(table_path(folder, "documents"))
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(
        table_path(folder, "labels"))
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(table_path(folder, "benchmark"))
    return spark.read.parquet(table_path(folder, "documents"))


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.select("doc_id", "text").collect()), key=str)


def test_toxic_documents_go_and_others_stay(spark, scratch):
    rnd = random.Random(3)
    rows = [(i, " ".join(words(rnd, 40) + (["you", "zorkface", "zorkface"] if i % 4 == 0 else []))) for i in range(800)]
    docs = _tables(spark, scratch, rows + [(None, None), (2000, "")], [(i, 1, int(i % 4 == 0)) for i in range(800)])
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert _rows(kept) == sorted([(i, t) for i, t in rows if i % 4] + [(None, None), (2000, "")], key=str)


def test_one_document_of_each_group_stays(spark, scratch):
    rnd = random.Random(4)
    texts = [" ".join(words(rnd, 200)) for _ in range(5)]
    rows = [(7, texts[0]), (3, texts[0]), (3, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[2]),
            (None, texts[2]), (9, "".join(c.upper() if c.isascii() else c for c in texts[3])), (8, texts[3]), (20, None), (21, ""), (22, " \n")]
    docs = _tables(spark, scratch, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert _rows(kept) == sorted([(3, texts[0]), (3, texts[1]), (None, texts[2]), (8, texts[3]), (20, None)], key=str)


def test_contaminated_documents_go(spark, scratch):
    rnd = random.Random(5)
    clean = " ".join(words(rnd, 300))
    rows = [(1, clean), (2, f"{clean} {ITEM}"), (3, ITEM), (3, clean), (None, ITEM), (None, clean), (4, None), (5, ""),
            (6, " ".join(words(rnd, 5_000)) + " " + ITEM)]
    docs = _tables(spark, scratch, rows, items=[(1, ITEM), (1, ITEM), (2, None), (None, "")])
    kept = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert _rows(kept) == sorted([rows[i] for i in (0, 3, 5, 6, 7, 8)], key=str)


def test_secrets_are_replaced_and_lengths_follow(spark, scratch):
    docs = _tables(spark, scratch, [(1, f"see {SECRET} here"), (1, f"see {SECRET} here"), (2, None), (None, "plain")])
    kept = corpus_pipeline.remove_secrets(spark, docs, scratch)
    assert kept.columns == docs.columns and kept.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    assert _rows(kept) == sorted([(1, "see [secret] here")] * 2 + [(2, None), (None, "plain")], key=str)
    assert {(r.text, r.n_chars) for r in kept.collect()} == {("see [secret] here", 17), (None, None), ("plain", 5)}
    assert {r[name] for r in kept.collect() for name in CLASHING} == {"extra"}


@pytest.mark.parametrize("rows", [[], documents()], ids=["empty", "odd"])
def test_all_stages(spark, scratch, rows):
    docs = _tables(spark, scratch, rows, items=[(1, ITEM)] if rows else [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    kept = _rows(docs)
    pieces = corpus_pipeline.run(spark, scratch).collect()
    encoder = Encoder(vocabulary_path())
    assert sorted((p.doc_id, p.doc_tokens) for p in pieces if p.start == 0 and p.doc_id is not None) == sorted(
        (i, len(encoder.ids(t or "")) + 1) for i, t in kept if i is not None)
    assert bool(pieces) == bool(rows)
