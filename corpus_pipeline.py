"""From raw documents to packed training sequences, in five stages.

Each stage takes a table of documents and returns what it keeps of it, with all
columns; the last one returns the pieces of the sequences.  ``run`` writes the result
of each stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import language_id
from stellate.llm.decontamination import find_items
from stellate.llm.exact_copies import CopyIndex
from stellate.llm.near_copies import near_copies
from stellate.llm.packing import pack_documents
from stellate.llm.queries import END_ID, tokenizer_file
from stellate.session import cut_plan, run_folder

PASSAGE = 10  # words


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject texts without a letter, and those for which no language reaches a probability of 0.4.

    If no document has a label to learn from, all texts with a letter stay.
    """
    model = language_id.train(docs, "lang")
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.where((F.col("language") != language_id.UNKNOWN) & (F.col("score") >= 0.4)).select("document.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    index = CopyIndex(spark, run_folder(spark, "copies"))
    index.add(docs)
    return index.marked().where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of similar texts, keep the document with the smallest id.

    Ids may repeat or be missing, so a row is known by its place in the Parquet files
    that ``docs`` is read from; one without an id comes last.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id",
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    rows = docs.select("*", key.alias("_row"))
    others = near_copies(rows, id_col="_row").where("_row != class_id").select("_row.file", "_row.place")
    return rows.join(
        others, (F.col("_row.file") == others["file"]) & (F.col("_row.place") == others["place"]), "left_anti",
    ).select(docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold ``PASSAGE`` words in a row of a benchmark item.

    Shorter items reject nothing: an answer such as a name or a number also stands in
    documents that have nothing to do with the benchmark.
    """
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    items = items.where(F.regexp_count("text", F.lit(r"[0-9A-Za-z\P{ASCII}]+")) >= PASSAGE)
    return find_items(docs, items, PASSAGE).where("n_hit = 0").select("document.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("language identification", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_plan(stage(spark, docs, folder), "stage")
    return docs
