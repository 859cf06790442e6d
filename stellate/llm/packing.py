"""Pack documents into training sequences of balanced attention cost.

Each task packs the documents that it reads, so no text is shuffled.  A group of
a few hundred sequences is filled at a time: documents go in descending length
to the cheapest sequence that has room for them, where a piece of ``n`` tokens
costs ``linear * n + quadratic * n**2``.  A document that fits nowhere whole is
cut.  Tokens left over wait for the task's next group; those of its last group
fill sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.texts import blocks
from stellate.llm.token_ids import encoder

GROUP_SEQUENCES = 256

Piece = tuple[object, int, np.ndarray, int]  # document, ids before it, ids, ids of the document


def fill(
    pieces: list[Piece], rooms: np.ndarray, linear: float, quadratic: float
) -> tuple[list[tuple[Piece, int, int]], list[Piece]]:
    """Assign pieces to sequences with the given rooms.

    Returns ``(piece, sequence, offset)`` entries and the pieces for which no
    room was left.  Equal lengths keep their order; equal costs go to the first
    sequence.
    """
    room, cost = rooms.copy(), np.zeros(len(rooms))
    placed, left = [], []
    for doc, start, ids, total in sorted(pieces, key=lambda piece: -len(piece[2])):
        while len(ids):
            fits = room >= len(ids)
            if not fits.any():
                fits = room > 0
                if not fits.any():
                    left.append((doc, start, ids, total))
                    break
            k = int(np.argmin(np.where(fits, cost, np.inf)))
            n = min(len(ids), int(room[k]))
            placed.append(((doc, start, ids[:n], total), k, int(rooms[k] - room[k])))
            room[k] -= n
            cost[k] += linear * n + quadratic * n * n
            start, ids = start + n, ids[n:]
    return placed, left


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to ``n``, largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096,
    id_col: str = "doc_id", text_col: str = "text", linear: float = 1.0, quadratic: float = 1.0 / 4096,
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every worker can read;
    ``end_id`` follows the ids of each text, also of an empty or NULL one.  Each
    id of each row lies in exactly one piece.  Columns: the document id,
    ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence.  An empty table gives no rows.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence = TaskContext.get().partitionId() << 33
        waiting: list[Piece] = []
        tokens = 0

        def emit(rooms: np.ndarray) -> pa.RecordBatch:
            nonlocal next_sequence, waiting, tokens
            placed, waiting = fill(waiting, rooms, linear, quadratic)
            tokens -= int(rooms.sum())
            rows = [
                (doc, start, len(ids), ids.tobytes(), total, next_sequence + k, offset)
                for (doc, start, ids, total), k, offset in placed
            ]
            next_sequence += len(rooms)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, end, data, offsets in blocks(batch.column(1)):
                ids, ends = encoder(tokenizer, end_id).encode(data, offsets)
                for i, doc in enumerate(names[first:end]):
                    own = ids[ends[i]:ends[i + 1]]
                    waiting.append((doc, 0, own, len(own)))
                tokens += len(ids)
                while tokens >= GROUP_SEQUENCES * length:
                    yield emit(np.full(GROUP_SEQUENCES, length))
        if tokens:
            yield emit(np.array([length] * (tokens // length) + powers_of_two(tokens % length)))

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
