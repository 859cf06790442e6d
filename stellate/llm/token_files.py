"""Token ids of a corpus in compressed files, in the order of the documents.

The ids of some whole documents form a chunk.  A chunk is cut into blocks of
``BLOCK_IDS`` ids, each block is transposed into four byte planes (all lowest
bytes, all second bytes and so on), and each plane is compressed by itself:
high bytes vary little and almost vanish.  A chunk is one row of a Parquet file,
next to its index entry: its shard, the ids before it in the shard, its documents
with their lengths, and the size of each plane.  So Spark's committed writes hold
the files, on any storage that Spark can reach, and a reader fetches the index
without the planes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.texts import blocks
from stellate.llm.token_ids import encoder
from stellate.session import shuffle_partitions

BLOCK_IDS = 1 << 16


def to_planes(ids: np.ndarray, level: int = 1) -> tuple[list[int], bytes]:
    """Sizes of the compressed planes of ``ids``, block by block, and the planes themselves."""
    compress = zstandard.ZstdCompressor(level=level).compress
    planes = [
        compress(plane.tobytes())
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum([0, *sizes])
    parts = [np.frombuffer(expand(planes[a:b]), np.uint8) for a, b in zip(ends[:-1], ends[1:])]
    found = [np.stack(parts[i:i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(parts), 4)]
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``id_col``.

    ``tokenizer`` is the path of a tokenizers file that every worker can read.
    NULL ids come first; rows with equal ids are ordered by their text.  A NULL
    text is an empty one.  An empty table gives files without chunks.
    """
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("docs", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("tokens", T.ArrayType(T.LongType())),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("planes", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                ids, ends = encoder(tokenizer, end_id).encode(data, offsets)
                sizes, planes = to_planes(ids)
                row = ([shard], [before], [batch.column(0).slice(first, end - first).to_pylist()],
                       [np.diff(ends).tolist()], [sizes], [planes])
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, arrow)], schema=arrow)
                before += len(ids)

    (
        docs.select(id_col, text_col)
        .repartitionByRange(shuffle_partitions(docs.sparkSession), id_col)
        .sortWithinPartitions(id_col, text_col)
        .mapInArrow(encode, schema)
        .write.option("compression", "none").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: its id, ``start`` (ids of all documents
    before it), ``n_tokens`` with the end id, and ``ids`` (little-endian unsigned 32-bit)."""
    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(
        F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("_n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("before"))
    schema = T.StructType([
        T.StructField(id_col, chunks.schema["docs"].dataType.elementType), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                at, docs, tokens, sizes, planes = (batch.column(c)[i].as_py() for c in range(5))
                ids = from_planes(sizes, planes)
                ends = np.cumsum([0, *tokens])
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, arrow.field(0).type), pa.array(at + ends[:-1], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], arrow.field(3).type),
                ], schema=arrow)

    # One row per shard: as many as the writing job had partitions.
    placed = chunks.join(F.broadcast(shards), "shard")
    return placed.select(
        (F.col("before") + F.col("first")).alias("at"), "docs", "tokens", "sizes", "planes",
    ).mapInArrow(decode, schema)
