"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from stellate.session import cut_plan, run_folder

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "Some words", None), (2, "Des mots", None), (3, "12 !?", None), (4, None, None)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_short_items_reject_no_documents(spark):
    passage = "one two three four five six seven eight nine tën"
    folder = run_folder(spark, "test")
    spark.createDataFrame([("a", "Paris"), ("b", passage), ("c", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "We met in Paris.", None), (2, f"So: {passage}!", None), (3, None, None)], SCHEMA)
    assert {r["doc_id"] for r in corpus_pipeline.without_benchmark_passages(spark, docs, folder).collect()} == {1, 3}


def test_near_copies_go_row_by_row(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [
        (2, text, "a"), (5, text + " end", "b"), (5, "another text that is like no other one", "c"),
        (None, text + " fin", "d"), (7, "x " + " ".join(f"v{i}" for i in range(60)), "e"), (7, " ".join(f"v{i}" for i in range(60)), "f"),
        (None, None, "g"), (None, "alone without an id", "h"),
    ]
    docs = cut_plan(spark.createDataFrame(rows, SCHEMA).repartition(3), "test")
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    kept = {r["lang"] for r in kept.collect()}
    assert kept - {"e", "f"} == {"a", "c", "g", "h"} and len(kept & {"e", "f"}) == 1
