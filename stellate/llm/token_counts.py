"""Document lengths from flat token files that have no index.

A flat file holds little-endian ids of one width; the end-of-document id
separates the documents.  Each task searches its files block by block with
numpy.  A document may cross blocks and files: what a file leaves open is added to
the first document that ends in a later file, by a running sum over one row per
file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellate.llm.texts import blocks
from stellate.llm.token_ids import encoder
from stellate.session import cut_plan

BLOCK_IDS = 1 << 20


def document_lengths(ids: np.ndarray, end_id: int, block: int = BLOCK_IDS) -> tuple[np.ndarray, int]:
    """Lengths of the documents that end in ``ids``, with their end id, and the
    number of ids after the last end.  The first length also holds what belongs
    to a document begun before."""
    found = [at + np.flatnonzero(ids[at:at + block] == end_id) for at in range(0, len(ids), block)]
    ends = np.concatenate(found) + 1 if found else np.zeros(0, np.int64)
    return np.diff(ends, prepend=0), len(ids) - int(ends[-1] if len(ends) else 0)


def count_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """One row per document of the flat files below ``path``, taken in the order of their names.

    Columns: ``file`` (the name of the file in which the document ends),
    ``position`` (0 for the first document that ends there) and ``n_tokens`` with
    the end id.  Ids after the last end of all files are a document that was cut
    off; it has no row.  Without files there are no rows.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                lengths, rest = document_lengths(np.frombuffer(content.as_buffer(), f"<u{id_bytes}"), end_id)
                n = len(lengths) + 1  # the last row, without an end, is what the file leaves open
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * n, pa.string()), pa.array(np.arange(n), pa.int64()),
                    pa.array(np.append(lengths, rest), pa.int64()), pa.array(np.arange(n) < n - 1),
                ], names=["file", "position", "n_tokens", "ended"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = cut_plan(files.select("path", "content").mapInArrow(
        scan, "file string, position long, n_tokens long, ended boolean"), "token-counts")
    in_order = Window.orderBy("file")
    carried = (
        found.where(~F.col("ended"))  # one row per file
        .withColumn("_run", F.sum((F.col("position") > 0).cast("long")).over(in_order))
        .withColumn("_open", F.sum("n_tokens").over(Window.partitionBy("_run").orderBy("file")))
        .select("file", F.lag("_open", 1, 0).over(in_order).alias("carried"), F.lit(0).cast("long").alias("position"))
        .where("carried > 0")
    )
    return found.where("ended").join(carried, ["file", "position"], "left").select(
        F.element_at(F.split("file", "/"), -1).alias("file"), "position",
        (F.col("n_tokens") + F.coalesce("carried", F.lit(0))).alias("n_tokens"),
    )


def write_flat_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, text_col: str = "text",
) -> None:
    """Write the ids of all texts as flat files of unsigned 16-bit ids, one file per task.

    Spark's text writer puts the rows' bytes into its files and a line separator
    after each; here a row's bytes are a document's ids and the separator is the
    end id.  ``end_id`` must be a special token, whose id no text can produce.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer, end_id, True)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                ids, ends = coder.encode(data, offsets)
                ids = ids.astype("<u2")
                yield pa.RecordBatch.from_arrays([pa.array(
                    [ids[a:b - 1].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())], names=["value"])

    separator = np.array([end_id], "<u2").tobytes().decode("latin-1")
    (
        docs.select(text_col).mapInArrow(encode, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", separator).text(path)
    )
