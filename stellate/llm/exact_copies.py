"""Find exact copies among documents that keep arriving.

A stream with state on disk (RocksDB, no expiry) holds for each digest of a
normalised text how many documents had it, the smallest document id, and where
that document's text lies.  Each load of documents is written to the index folder,
the stream takes in what is new there, and every hit is then compared byte by byte
with the retained text, so that a digest shared by different texts joins nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.session import cut_plan

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition would reserve several megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """NULL as an empty text, and every run of ASCII white space as one space."""
    # Only runs that would change are matched: most white space is a single blank.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class CopyIndex:
    """The index below ``path``, a folder that all executors share."""

    def __init__(
        self, spark: SparkSession, path: str, id_col: str = "doc_id", text_col: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark, self.path, self.digest = spark, path, digest
        self.id_col, self.text_col = id_col, text_col

    def add(self, docs: DataFrame) -> None:
        """Take in a load of documents with all their columns.

        A repeated row is a document of its own.  A NULL id counts as larger than
        any other.  Loads of one index have the same columns.
        """
        text = normalised(F.col(self.text_col))
        docs.select(
            F.struct(*[docs[c] for c in docs.columns]).alias("document"),
            self.digest(text).alias("digest"),
            F.struct(
                F.col(self.id_col).isNull().alias("no_id"), F.col(self.id_col).alias("id"),
                F.lit(uuid.uuid4().hex).alias("load"), F.monotonically_increasing_id().alias("row"),
            ).alias("place"),
        ).write.mode("append").option("compression", "zstd").parquet(f"{self.path}/documents")
        self._catch_up()

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/documents")

    def _catch_up(self) -> None:
        """Bring the state up to date with all loads.

        Counts only grow and ids only fall, so a batch that is written again after
        a failure changes nothing.
        """
        schema = self._documents().schema
        before = {key: self.spark.conf.get(key, None) for key in _STATE}
        for key, value in _STATE.items():
            self.spark.conf.set(key, value)
        try:
            (
                self.spark.readStream.schema(schema).parquet(f"{self.path}/documents")
                .groupBy("digest").agg(F.min("place").alias("keep"), F.count(F.lit(1)).alias("n"))
                .writeStream.outputMode("update").trigger(availableNow=True)
                .option("checkpointLocation", f"{self.path}/state")
                .foreachBatch(lambda batch, _: batch.write.mode("append").parquet(f"{self.path}/groups"))
                .start().awaitTermination()
            )
        finally:
            for key, value in before.items():
                if value is None:
                    self.spark.conf.unset(key)
                else:
                    self.spark.conf.set(key, value)

    def marked(self) -> DataFrame:
        """All documents so far: ``document`` (all its columns), ``keep_id``,
        ``group_size``, ``kept`` and ``digest``.

        Of equal texts the document with the smallest id stays, of rows that also
        share the id exactly one.
        """
        docs = self._documents()
        groups = self.spark.read.parquet(f"{self.path}/groups").groupBy("digest").agg(
            F.min("keep").alias("keep"), F.max("n").alias("n"))
        # Plain joins on the digest: Spark splits the partition of a digest that very many documents share.
        hits = cut_plan(docs.select(
            "digest", "place", normalised(F.col(f"document.`{self.text_col}`")).alias("text"),
        ).join(groups.where("n > 1"), "digest"), "hits")
        retained = hits.where("place = keep").select("digest", F.col("text").alias("_text"))
        other = cut_plan(hits.join(retained, "digest").where("text != _text").select("digest", "place", "text"), "other")
        if other.isEmpty():
            marked = docs.join(groups, "digest")
        else:  # different texts with one digest: group them by their bytes
            texts = other.groupBy("digest", "text").agg(F.min("place").alias("_keep"), F.count(F.lit(1)).alias("_n"))
            own = other.join(texts, ["digest", "text"]).select("place", "_keep", "_n")
            fewer = other.groupBy("digest").agg(F.count(F.lit(1)).alias("_less"))
            groups = groups.join(fewer, "digest", "left").select(
                "digest", "keep", (F.col("n") - F.coalesce("_less", F.lit(0))).alias("n"))
            marked = docs.join(groups, "digest").join(own, "place", "left").select(
                "document", "digest", "place", F.coalesce("_keep", "keep").alias("keep"),
                F.coalesce("_n", "n").alias("n"))
        return marked.select(
            "document", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("place") == F.col("keep")).alias("kept"), "digest")
