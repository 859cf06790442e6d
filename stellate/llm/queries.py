"""The operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import language_id, toxicity
from stellate.llm.decontamination import find_items
from stellate.llm.exact_copies import CopyIndex
from stellate.llm.fill_in_middle import fill_in_middle, restored
from stellate.llm.hard_negatives import mine_hard_negatives
from stellate.llm.near_copies import near_copies
from stellate.llm.packing import pack_documents
from stellate.llm.personal_data import KINDS
from stellate.llm.personal_data import find_personal_data as personal_data_spans
from stellate.llm.repeated_passages import remove_repeats
from stellate.llm.sampling import held_out
from stellate.llm.source_mix import mix_sources
from stellate.llm.token_files import read_token_files, write_token_files
from stellate.operators.merge import assign_ids
from stellate.session import run_folder

END_ID = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    pieces = pack_documents(_documents(spark, folder), tokenizer_file(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back."""
    path = run_folder(spark, "token-files")
    write_token_files(_documents(spark, folder), path, tokenizer_file(), END_ID)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact copies of every document, and which one stays."""
    index = CopyIndex(spark, run_folder(spark, "copies"))
    index.add(_documents(spark, folder).select("doc_id", "text"))
    return index.marked().select(
        "document.doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items."""
    found = find_items(_documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))), "lang")
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"),
        F.col("language").alias("lang_pred"), "score")


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    # Labels grow with the documents, so they are never broadcast.
    network = toxicity.train(docs.join(labels.hint("shuffle_hash"), "doc_id"), "toxic", lang_col="lang")
    scored = toxicity.score_texts(docs, network, lang_col="lang")
    return scored.select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; counts and checksum are of what is written openly."""
    found = personal_data_spans(_documents(spark, folder).select("doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def is_kind(kind: str) -> Callable[[Column], Column]:
        return lambda k: k == kind

    return found.select(
        "document.doc_id",
        *[F.size(F.filter("plain.kind", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined("plain"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and the number of its links."""
    return near_copies(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once repeated strings of 100 bytes are gone."""
    result = remove_repeats(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return result.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.  A seventh of the labels is changed first, so that some are wrong."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", label.alias("label"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged so that its middle comes last, with checksums of the result and the text."""
    cut = fill_in_middle(_documents(spark, folder).select("doc_id", "text"))
    return cut.select(
        "document.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix takes from every document; sources weigh 5, 2 and 1 in turn, by name."""
    docs = _documents(spark, folder)
    names = docs.select("source", F.col("source").isNull().alias("unnamed")).distinct()
    turn = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.pmod(F.col("id") - 1, F.lit(3)) + 1).cast("int"))
    weights = assign_ids(names, ["unnamed", "source"]).select("source", turn.alias("weight"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
