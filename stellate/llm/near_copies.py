"""Find near copies: texts whose sets of word n-grams have a high Jaccard similarity.

Texts with the same words count as one.  Texts that agree in one of ``BANDS`` bands of
a MinHash signature are candidates; a pair is looked at in the first band in which it
agrees.  More and more signature values are compared, and a pair is dropped as soon as
the probability that it reaches the threshold, given the agreement so far, falls below
a tolerance.  The rest are verified on the sets themselves.

Pairs never leave the task that looks at them: it reports the number of each text's
links and, for each text, one neighbour that keeps linked texts connected.  The members
of a large bucket are dealt over a square of cells, so that no task holds all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.llm.cells import whole_cells
from stellate.llm.texts import blocks, mix, ranges, word_hashes, words
from stellate.session import cut_plan

BANDS = 32
VALUES = 128  # MinHash values of 16 bits; each band holds four
CELL = 1024  # members of a bucket that one side of a cell holds on average
_PAIRS = 1 << 18
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
    """Hashed word n-grams of the texts of a block with repeats, where each text's
    begin, and a key of each text's words (None without words).  A text of fewer than
    ``n`` words has one n-gram of all its words."""
    low, starts, ends, firsts = words(data, offsets)
    h = word_hashes(low, starts, ends)
    keys = [xxhash.xxh3_128_digest(h[a:b].tobytes()) if b > a else None for a, b in zip(firsts[:-1], firsts[1:])]
    counts = np.diff(firsts)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = ranges(firsts[:-1], sizes)
    left = np.repeat(firsts[1:], sizes) - at
    grams = np.zeros(len(at), np.uint64)
    for k in range(n):
        grams = grams * _PRIME + np.where(left > k, h[np.minimum(at + k, len(h) - 1)], np.uint64(1)) if len(at) else grams
    return mix(grams), np.append(0, np.cumsum(sizes)), keys


def signatures(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``BANDS`` 64-bit integers for each text, which must have n-grams."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
    addends = random.integers(0, 1 << 32, VALUES, np.uint32)
    h = (grams >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(offsets) - 1, VALUES), np.uint16)
    for k, (a, b) in enumerate(zip(factors, addends)):
        low = np.minimum.reduceat(h * a + b, offsets[:-1])
        result[:, k] = mix(low.astype(np.uint64)) >> np.uint64(40)
    return result.view(np.int64)


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` values that leave a probability of at least
    ``tolerance`` that the similarity reaches ``threshold``, from a uniform prior."""
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def candidate_pairs(
    cell: np.ndarray, side: np.ndarray, band: np.ndarray, bands: np.ndarray, threshold: float, tolerance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one cell that survive the comparison of their signatures.

    Rows are ordered by cell.  ``side`` is 0 and 1 in a cell that joins two parts of a
    bucket, and -1 where all pairs count.
    """
    values = bands.view(np.uint16)
    n = len(cell)
    after = np.searchsorted(cell, cell, "right") - np.arange(n) - 1  # later rows of the same cell
    total = np.append(0, np.cumsum(after))
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(total, total[first] + _PAIRS, "right")) - 1)
        a = np.repeat(np.arange(first, last), after[first:last])
        b = ranges(np.arange(first, last) + 1, after[first:last])
        first = last
        keep = (side[a] < 0) | (side[a] != side[b])
        a, b = a[keep], b[keep]
        keep = np.ones(len(a), bool)
        for k in range(BANDS):  # only in the first band in which the two agree
            keep &= (band[a] <= k) | (bands[a, k] != bands[b, k])
        keep &= bands[a, band[a]] == bands[b, band[a]]
        a, b = a[keep], b[keep]
        matches = np.zeros(len(a), np.int64)
        for k in range(0, VALUES, 16):
            matches += (values[a, k:k + 16] == values[b, k:k + 16]).sum(axis=1)
            keep = matches >= least_matches(k + 16, threshold, tolerance)
            a, b, matches = a[keep], b[keep], matches[keep]
        if len(a):
            yield a, b


def similar(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sets of each pair reach the threshold, exactly."""
    sizes = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    width = int(code.max()) + 1
    member = np.zeros(len(sets) * width, bool)
    member[np.repeat(np.arange(len(sets)), sizes) * width + code] = True
    result = np.zeros(len(a), bool)
    step = max(1, (1 << 20) // int(sizes.max()))
    for at in range(0, len(a), step):
        x, y = a[at:at + step], b[at:at + step]
        found = member[np.repeat(y * width, sizes[x]) + code[ranges(starts[x], sizes[x])]]
        both = np.add.reduceat(found, np.cumsum(sizes[x]) - sizes[x], dtype=np.int64)
        result[at:at + step] = both >= threshold * (sizes[x] + sizes[y] - both) - 1e-9
    return result


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The roots once each ``a`` is linked to its ``b``; rows that had one root still have one.

    Each root is its own.  Only roots are moved, each to a smaller one, and the rows below follow.
    """
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it is connected to) for all nodes of
    the edges ``a``, ``b``.  A round moves each root along the edges, then replaces it by
    its own root, so long chains need few rounds."""
    both = cut_plan(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = cut_plan(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hop = cut_plan(roots.join(near, "node").select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("root")), "hop")
        jump = hop.select(F.col("node").alias("root"), F.col("root").alias("far"))
        roots = cut_plan(hop.join(jump, "root").select("node", "was", F.col("far").alias("root")), "roots")
        if roots.where("root != was").isEmpty():
            return roots.select("node", "root")
        roots = roots.select("node", "root")


def near_copies(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-9,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Texts are linked if the Jaccard similarity of their word ``n``-grams is at least
    ``threshold``; ``n_links`` counts the different texts (by their words) linked to the
    document's.  A class holds all documents connected by links or by equal words;
    ``class_id`` is its smallest document id.  A text without words is alone.  A pair at
    the threshold is missed with a probability of about 5e-8.
    """
    id_type = docs.schema[id_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("key", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                grams, places, keys = word_sets(data, offsets, n)
                some = np.flatnonzero(np.diff(places))
                bands: list = [None] * len(keys)
                if len(some):
                    for i, row in zip(some, signatures(grams, np.append(places[some], len(grams)))):
                        bands[i] = row
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64()))], names=["id", "key", "bands"])

    signed = cut_plan(docs.mapInArrow(sign, schema), "signed")
    texts = cut_plan(
        signed.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "texts")

    # Members of buckets with company, dealt over cells.
    members = texts.select("node", F.posexplode("bands").alias("band", "value"))
    company = members.groupBy("band", "value").count().where("count > 1")
    parts = F.ceil(F.col("count") / CELL).cast("int")
    dealt = members.join(company, ["band", "value"]).select(
        "node", "band", "value", parts.alias("parts"), F.pmod(F.hash("node"), parts).alias("part"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = dealt.select(
        F.xxhash64("band", "value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "band", "node",
        F.when(F.col("part") == F.col("other"), -1).when(F.col("part") < F.col("other"), 0).otherwise(1).alias("side"))

    def columns(table: pa.Table) -> list[np.ndarray]:
        cell, band, side = (table.column(c).to_numpy() for c in ("cell", "band", "side"))
        bands = table.column("bands").combine_chunks()
        bands = bands.flatten() if isinstance(bands, pa.ListArray) else pa.concat_arrays([c.flatten() for c in bands.chunks])
        return [cell, side, band, np.ascontiguousarray(bands.to_numpy()).reshape(-1, BANDS)]

    def prune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            alive = np.zeros(table.num_rows, bool)
            for a, b in candidate_pairs(*columns(table), threshold, tolerance):
                alive[a] = alive[b] = True
            if alive.any():
                yield from table.filter(pa.array(alive)).combine_chunks().to_batches()

    signed_cells = cells.join(texts.select("node", "id", "key", "bands"), "node").select(
        "cell", "band", "side", "node", "id", "key", "bands")
    alive = cut_plan(
        signed_cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(prune, signed_cells.schema), "alive")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            sets: list = [None] * table.num_rows
            known = np.zeros(table.num_rows, bool)
            text, key = table.column("text").combine_chunks(), table.column("key").to_pylist()
            for first, _, data, offsets in blocks(text):
                grams, places, keys = word_sets(data, offsets, n)
                for i, own in enumerate(keys, first):
                    known[i] = own == key[i]  # another text may share the document's id
                    sets[i] = np.unique(grams[places[i - first]:places[i - first + 1]])
            cell, side, band, bands = columns(table)
            node = table.column("node").to_numpy()
            order = np.lexsort((node, cell))
            known[order[1:]] &= ~((cell[order[1:]] == cell[order[:-1]]) & (node[order[1:]] == node[order[:-1]]) & known[order[:-1]])
            rows = np.flatnonzero(known)
            cell, node = cell[rows], node[rows]
            links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for a, b in candidate_pairs(cell, side[rows], band[rows], bands[rows], threshold, tolerance):
                begins = np.flatnonzero(np.append(True, cell[a[1:]] != cell[a[:-1]]))
                for x, y in zip(begins, np.append(begins[1:], len(a))):
                    used, place = np.unique(np.concatenate((a[x:y], b[x:y])), return_inverse=True)
                    same = similar([sets[rows[i]] for i in used], place[:y - x], place[y - x:], threshold)
                    p, q = a[x:y][same], b[x:y][same]
                    np.add.at(links, p, 1)
                    np.add.at(links, q, 1)
                    root = join_roots(root, p, q)
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some]), pa.array(node[root[some]]), pa.array(links[some])], names=["a", "b", "n"])

    with_text = alive.join(docs.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).drop("_id")
    linked = cut_plan(
        with_text.repartition("cell").sortWithinPartitions("cell").mapInArrow(verify, "a long, b long, n long"), "linked")

    classes = components(linked).join(texts.select("node", "id"), "node")
    smallest = classes.groupBy("root").agg(F.min("id").alias("class_id"))
    counts = linked.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    found = classes.join(smallest, "root").join(counts, "node").select("node", "class_id", "n_links")
    by_key = texts.join(found, "node", "left").select(
        "key", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return signed.select("id", "key").join(by_key, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
