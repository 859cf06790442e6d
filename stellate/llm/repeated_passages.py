"""Remove passages that already stand elsewhere in a corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.

Only strings that share a fingerprint can be equal.  The texts are cut into segments of
neighbouring strings with one fingerprint, segments whose fingerprint occurs once are
left out unless they repeat themselves, and each group of the others is searched through its sorted suffixes.  A
fingerprint with very many segments is dealt over several groups first; the strings
that are the earliest in their group then meet again, spread by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.cells import whole_cells
from stellate.llm.decontamination import merged
from stellate.llm.fingerprints import segments
from stellate.llm.suffix_array import repeats
from stellate.llm.texts import blocks, utf8
from stellate.session import cut_plan

HOT = 50_000

_SEGMENT = "bucket long, id long, version int, first long, starts int, dealt boolean, bytes binary"
_FOUND = "id long, version int, begin long, end long, again binary"


def _search(length: int):
    """Find repeated strings within each bucket; see ``_FOUND``: runs of bytes to
    remove, and from dealt buckets the earliest strings (``again``) with their start."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            bucket, doc, version, first, starts = (table.column(c).to_numpy() for c in range(5))
            dealt = table.column("dealt").to_numpy()
            parts = table.column("bytes").to_pylist()
            order = np.lexsort((first, version, doc))
            new = np.zeros(len(order), bool)  # repeated rows of a document share a rank
            for key in (doc, version, first):
                new[1:] |= key[order[1:]] != key[order[:-1]]
            ranks = np.empty(len(order), np.int64)
            ranks[order] = np.cumsum(new)
            rows: list[tuple] = []
            for i, later in enumerate(repeats(parts, starts.astype(np.int64), ranks, length)):
                if later.any():
                    edge = np.flatnonzero(np.diff(later, prepend=False, append=False))
                    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
                        rows.append((doc[i], version[i], first[i] + a, first[i] + b - 1 + length, None))
                if dealt[i]:
                    for a in np.flatnonzero(~later).tolist():
                        rows.append((doc[i], version[i], first[i] + a, 0, parts[i][a:a + length]))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["id", "version", "begin", "end", "again"])
    return search


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT,
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``spans`` (removed runs of bytes, end
    exclusive) and ``kept`` (the remaining bytes).

    Offsets count the bytes of the text in UTF-8; a NULL text is empty.  The id is an
    integer; NULL counts as the largest.  Rows that repeat both id and text are the same
    document and get the same result; different texts of one id follow in an arbitrary
    but fixed order.
    """
    docs = docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.hash(F.coalesce(F.col(text_col), F.lit(""))).alias("version"), F.col(text_col).alias("text"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in (0, 1))
            for at, _, data, offsets in blocks(batch.column(2)):
                first, starts, fingerprint, periodic = segments(data, offsets, length)
                text = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(fingerprint.view(np.int64)), pa.array(ids[at + text]), pa.array(versions[at + text]),
                    pa.array((first - offsets[text]).astype(np.int64)), pa.array(starts.astype(np.int32)),
                    pa.array(periodic),
                ], names=["fingerprint", "id", "version", "first", "starts", "periodic"])

    found = docs.select("id", "version", "text").mapInArrow(
        cut, "fingerprint long, id long, version int, first long, starts int, periodic boolean")
    # A document has few segments with one fingerprint, so none holds a large share of these slim rows.
    shared = found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("fingerprint"))).where("n > 1 or periodic")
    groups = F.ceil(F.col("n") / hot).cast("int")
    shared = shared.select("id", "version", F.struct(
        F.when(groups == 1, F.col("fingerprint")).otherwise(
            F.xxhash64("fingerprint", F.pmod(F.hash("id", "first"), groups))).alias("bucket"),
        "first", "starts", (groups > 1).alias("dealt")).alias("segment"))
    listed = cut_plan(shared.groupBy("id", "version").agg(F.collect_list("segment").alias("segments")), "segments")

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = batch.column(4)[i].values
                text = batch.column(3)[i].as_buffer()
                first, starts = own.field("first"), own.field("starts")
                parts = [
                    text[a:a + n + length - 1].to_pybytes() for a, n in zip(first.to_pylist(), starts.to_pylist())]
                n = len(parts)
                yield pa.RecordBatch.from_arrays([
                    own.field("bucket"), pa.array([batch.column(0)[i].as_py()] * n, pa.int64()),
                    pa.array([batch.column(1)[i].as_py()] * n, pa.int32()), first, starts, own.field("dealt"),
                    pa.array(parts, pa.binary())],
                    names=["bucket", "id", "version", "first", "starts", "dealt", "bytes"])

    def searched(rows: DataFrame) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search(length), _FOUND)

    # Both joins with the texts take the same columns, so that Spark shuffles these only once.
    removed = searched(docs.join(listed, ["id", "version"]).mapInArrow(fetch, _SEGMENT))
    if not listed.where(F.exists("segments.dealt", lambda dealt: dealt)).isEmpty():
        removed = cut_plan(removed, "repeats")
        again = removed.where("again is not null").select(
            F.xxhash64("again").alias("bucket"), "id", "version", F.col("begin").alias("first"),
            F.lit(1).alias("starts"), F.lit(False).alias("dealt"), F.col("again").alias("bytes"))
        removed = removed.where("again is null").union(searched(again))
    runs = removed.groupBy("id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField(id_col, docs.schema["doc"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            spans, kept = [], []
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]]
                own = batch.column(2)[i].values
                if own is None:
                    spans.append([])
                else:
                    a, b = merged(own.field("begin").to_numpy(), own.field("end").to_numpy())
                    spans.append([{"start": x, "end": y} for x, y in zip(a.tolist(), b.tolist())])
                    text = np.concatenate([text[x:y] for x, y in zip(np.append(0, b), np.append(a, len(text)))])
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(offsets)), pa.array(spans, arrow.field(2).type),
                pa.array(kept, arrow.field(3).type)], names=arrow.names)

    return docs.join(runs, ["id", "version"], "left").select("doc", "text", "runs").mapInArrow(apply, schema)
