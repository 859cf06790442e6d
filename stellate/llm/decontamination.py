"""Find passages of test items in training documents.

Each task builds a full-text index of the words of its shard of documents and
searches it for all windows of the items.  Only stretches of words that occur in the
items, and that are as long as the shortest window, can hold an occurrence, so only
these enter the index; that changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stellate.llm.fm_index import FMIndex
from stellate.llm.texts import blocks, ranges, utf8, word_hashes, words
from stellate.session import cut_plan

SHARD_BYTES = 4 << 20
ITEM_BYTES = 16 << 20


class Phrases:
    """The windows of a group of items as symbols 2, 3, ... of their words."""

    def __init__(self, ids: list, texts: list[str | None], window: int) -> None:
        data, offsets = utf8(pa.array(texts, pa.string()))
        low, starts, ends, firsts = words(data, offsets)
        self.words, symbols = np.unique(word_hashes(low, starts, ends), return_inverse=True)
        symbols = symbols + 2
        self.ids = ids
        by_length: dict[int, tuple[list, list]] = {}
        for item, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
            n = min(window, int(b - a))
            if n:
                rows, owners = by_length.setdefault(n, ([], []))
                own = np.lib.stride_tricks.sliding_window_view(symbols[a:b], n)
                rows.append(own)
                owners.append(np.full(len(own), item))
        self.windows = {n: (np.concatenate(rows), np.concatenate(owners)) for n, (rows, owners) in by_length.items()}
        self.shortest = min(self.windows, default=0)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.words >> np.uint64(48)] = True

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """The symbol of each word, 0 for words that no item has."""
        result = np.zeros(len(hashes), np.int64)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(self.words, hashes[some]), len(self.words) - 1)
        same = self.words[at] == hashes[some]
        result[some[same]] = at[same] + 2
        return result

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences in documents whose words begin at ``firsts``: ``(first word, end word, item)``."""
        nothing = np.zeros(0, np.int64)
        symbols = self.symbols_of(hashes) if self.windows else np.zeros(len(hashes), np.int64)
        known = symbols > 0
        edge = np.zeros(len(hashes) + 1, bool)
        edge[firsts] = True
        begins = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])[:len(known)]))
        ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False)[:len(known)])) + 1
        long = ends - begins >= self.shortest
        begins, lengths = begins[long], (ends - begins)[long]
        if not len(begins):
            return nothing, nothing, nothing
        origin = ranges(begins, lengths + 1)  # each stretch and a place for the separator, symbol 1
        text = np.where(ranges(np.zeros_like(lengths), lengths + 1) < np.repeat(lengths, lengths + 1),
                        symbols[np.minimum(origin, len(symbols) - 1)], 1)
        index = FMIndex(text)
        found = []
        for n, (rows, owners) in self.windows.items():
            phrase, position = index.search(rows)
            found.append((origin[position], origin[position] + n, owners[phrase]))
        return tuple(np.concatenate(part) for part in zip(*found))


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint runs that cover the same places; runs that touch become one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)]


def item_groups(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The items in groups of about ``ITEM_BYTES``: what the driver and each task hold at once."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size > ITEM_BYTES:
            yield Phrases(ids, texts, window)
            ids, texts, size = [], [], 0
    yield Phrases(ids, texts, window)


def find_items(
    docs: DataFrame, items: DataFrame, window: int = 10,
    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The documents with all their columns in ``document``, and what to remove.

    An item's windows are all its runs of ``window`` words; a shorter item is one
    window.  ``n_words`` counts the document's words, ``n_hit`` those inside any
    occurrence of a window.  ``spans`` are the stretches from the first to the last
    character of such words (code points, end exclusive), merged where words follow
    one another.  ``items`` holds the sorted distinct ids (as text) of the items that
    occur; one without an id has hits but is not named.  Texts and items that are
    NULL or without words have no hits.
    """
    hit = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(hit)), T.StructField("spans", T.ArrayType(hit)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ])
    arrow = to_arrow_schema(schema)
    place = docs.columns.index(text_col)

    def searcher(phrases: Phrases):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(0).field(place)
                for first, end, data, offsets in blocks(texts, SHARD_BYTES):
                    low, starts, ends, firsts = words(data, offsets)
                    own = [[], [], []]
                    a, b, item = phrases.find(word_hashes(low, starts, ends), firsts)
                    doc = np.searchsorted(firsts, a, "right") - 1
                    hits = set(np.unique(doc).tolist())
                    for i in range(end - first):
                        runs, spans, names = (batch.column(c)[first + i].as_py() for c in (2, 3, 4))
                        if i in hits:
                            mine = doc == i
                            earlier = np.array([(r["start"], r["end"]) for r in runs], np.int64).reshape(-1, 2)
                            x, y = merged(np.append(a[mine] - firsts[i], earlier[:, 0]),
                                          np.append(b[mine] - firsts[i], earlier[:, 1]))
                            runs = [{"start": s, "end": e} for s, e in zip(x.tolist(), y.tolist())]
                            text = (data[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80
                            count = np.append(0, np.cumsum(text))
                            spans = [{"start": int(count[s]), "end": int(count[e])} for s, e in zip(
                                starts[x + firsts[i]] - offsets[i], ends[y + firsts[i] - 1] - offsets[i])]
                            found = {phrases.ids[k] for k in np.unique(item[mine])} - {None}
                            names = sorted(found | set(names))
                        for column, value in zip(own, (runs, spans, names)):
                            column.append(value)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, end - first).cast(arrow.field(0).type),
                         pa.array(np.diff(firsts), pa.int64()),
                         *(pa.array(v, arrow.field(c).type) for c, v in enumerate(own, 2))], schema=arrow)
        return search

    empty = F.array().cast(T.ArrayType(hit))
    found = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.lit(0).cast("long").alias("n_words"),
        empty.alias("runs"), empty.alias("spans"), F.array().cast("array<string>").alias("items"))
    for i, phrases in enumerate(item_groups(items, item_col, item_text_col, window)):
        if i:  # a job takes one group along, and the driver forgets it before it reads the next
            found = cut_plan(found, "items")
        found = found.mapInArrow(searcher(phrases), schema)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("document", "n_words", n_hit.alias("n_hit"), "spans", "items")
