"""Hard negatives: for an anchor and a row of its own label, the best rows of other labels.

Vectors become integers, so scores are exact.  Each row keeps its angles to a few
reference directions.  By the triangle inequality, the angle between two vectors lies
between the difference and the sum of their angles to one direction; its cosine times both
lengths bounds their score.  The rows of a shard are sorted by angle and cut into windows,
and a window gets exact scores only for the anchors whose wanted scores its bounds reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellate.session import cut_plan

REFERENCES = 8
SAMPLE = 512  # vectors from which the reference directions are chosen; results do not depend on them
SHARD_NUMBERS = 1 << 22  # components that a task holds at a time
SHARD_ROWS = 4096  # the least rows that are worth a task
WINDOW = 512
ANCHORS = 256
_NO_LIMIT = 1 << 60
_ANGLE_ERROR = 1e-5


def integers(vectors: pa.Array, size: int) -> np.ndarray:
    """``floor(256 * x)`` of each component; vectors with fewer than ``size`` end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), size), np.int32)
    found[np.arange(size) < lengths[:, None]] = np.floor(256 * vectors.flatten().to_numpy().astype(float))
    return found


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors among those given, each far from the ones chosen before it."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(units), -2.0)
    while len(chosen) < min(count, len(units)):
        chosen.append(units[np.argmin(nearest)])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(-1, vectors.shape[1])


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angles of vectors to unit vectors; a vector of zeros is at a right angle to all."""
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return np.arccos(np.clip(vectors @ directions.T / lengths[:, None], -1, 1)).astype(np.float32)


@dataclass
class Anchors:
    """Anchors with the ranges of scores that each of them wants."""

    keys: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    angles: np.ndarray
    least: np.ndarray  # anchors x ranges
    most: np.ndarray


class Shard:
    """Rows sorted by angle, in windows with bounds of their angles and lengths."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray) -> None:
        if angles.shape[1]:
            near = angles.argmin(axis=1)
            order = np.lexsort((angles[np.arange(len(near)), near], near))
            ids, labels, vectors, angles = ids[order], labels[order], vectors[order], angles[order]
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(float)
        self.starts = np.arange(0, len(ids), WINDOW)
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.shortest = np.minimum.reduceat(lengths, self.starts)
        self.longest = np.maximum.reduceat(lengths, self.starts)
        self.low = np.minimum.reduceat(angles, self.starts, axis=0)
        self.high = np.maximum.reduceat(angles, self.starts, axis=0)

    def bounds(self, anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest score that each anchor can have in each window."""
        closest = np.zeros((len(anchors.ids), len(self.starts)))
        farthest = np.full_like(closest, np.pi)
        for own, low, high in zip(anchors.angles.T[:, :, None], self.low.T, self.high.T):
            closest = np.maximum(closest, np.maximum(own - high, low - own))
            # Beyond half a turn the sum bounds the angle from the other side.
            farthest = np.minimum(farthest, np.where(own + low >= np.pi, 2 * np.pi - own - low, own + high))
        lengths = np.linalg.norm(anchors.vectors, axis=1)[:, None]
        top = np.cos(np.maximum(closest - _ANGLE_ERROR, 0))
        bottom = np.cos(np.minimum(farthest + _ANGLE_ERROR, np.pi))
        room = 1 + 1e-12 * lengths * self.longest
        upper = lengths * top * np.where(top > 0, self.longest, self.shortest) + room
        lower = lengths * bottom * np.where(bottom > 0, self.shortest, self.longest) - room
        return lower, upper

    def scores(self, anchors: np.ndarray, rows: slice) -> np.ndarray:
        """Exact inner products."""
        own = self.vectors[rows]
        if np.linalg.norm(anchors, axis=1).max() * np.linalg.norm(own, axis=1).max() < 1 << 52:
            return (anchors @ own.T).astype(np.int64)
        return anchors.astype(np.int64) @ own.T.astype(np.int64)

    def best(self, anchors: Anchors, same_label: bool, count: int) -> tuple[np.ndarray, ...]:
        """``(anchor, range, id, score)`` of the ``count`` best rows in each wanted range."""
        lower, upper = self.bounds(anchors)
        least = anchors.least.copy()
        found = [np.zeros((4, 0), np.int64)]
        for w in np.argsort(-upper.max(axis=0)):
            reached = (upper[:, w, None] >= least) & (lower[:, w, None] <= anchors.most) & (least <= anchors.most)
            live = np.flatnonzero(reached.any(axis=1))
            if not len(live):
                continue
            rows = slice(self.starts[w], self.starts[w] + WINDOW)
            scores = self.scores(anchors.vectors[live], rows)
            fits = (self.labels[rows] == anchors.labels[live, None]) == same_label
            fits &= self.ids[rows] != anchors.ids[live, None]
            for k in range(least.shape[1]):
                good = fits & (scores >= least[live, k, None]) & (scores <= anchors.most[live, k, None])
                a, r = np.nonzero(good)
                if not len(a):
                    continue
                found.append(np.stack((live[a], np.full(len(a), k), self.ids[rows][r], scores[a, r])))
                if good.shape[1] >= count:  # later windows have to reach the best of this one
                    ranked = np.partition(np.where(good, scores, -_NO_LIMIT), -count, axis=1)
                    least[live, k] = np.maximum(least[live, k], ranked[:, -count])
        anchor, wanted, ids, scores = np.concatenate(found, axis=1)
        order = np.lexsort((ids, -scores, wanted, anchor))
        group = (anchor * anchors.least.shape[1] + wanted)[order]
        order = order[np.arange(len(order)) - np.searchsorted(group, group) < count]
        return anchor[order], wanted[order], ids[order], scores[order]


def _read(batch: pa.RecordBatch, size: int) -> dict[str, np.ndarray]:
    """The columns ``key``, ``id``, ``label``, ``vector`` and ``angles`` as arrays."""
    found = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id", "label")}
    found["vector"] = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(-1, size)
    found["angles"] = np.frombuffer(b"".join(batch.column("angles").to_pylist()), "<f4").reshape(batch.num_rows, -1)
    return found


def _read_anchors(batch: pa.RecordBatch, size: int) -> Anchors:
    own = _read(batch, size)
    wanted = batch.column("wanted")
    lengths = pc.list_value_length(wanted).to_numpy(zero_copy_only=False)
    real = np.arange(lengths.max()) < lengths[:, None]
    least, most = np.full(real.shape, _NO_LIMIT), np.full(real.shape, -_NO_LIMIT)
    least[real], most[real] = (wanted.flatten().field(c).to_numpy() for c in ("least", "most"))
    return Anchors(own["key"], own["id"], own["label"], own["vector"].astype(float), own["angles"], least, most)


def best_rows(rows: DataFrame, anchors: DataFrame, size: int, shards: int, same_label: bool, count: int) -> DataFrame:
    """``key``, ``range``, ``id``, ``score`` and ``rank`` of the best rows in each range that an anchor wants.

    Rows are dealt to shards of bounded size.  Every shard gets a copy of each anchor;
    anchors pass through a few at a time.
    """
    copies = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("is_anchor", F.lit(True))
    dealt = rows.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int")).withColumn("is_anchor", F.lit(False))
    parts = dealt.unionByName(copies, allowMissingColumns=True)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, np.ndarray]] = []
        number, shard = None, None
        for batch in batches:
            place = batch.column("shard").to_numpy() * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if place[a] % 2 == 0:
                    if number != place[a]:
                        number, held, shard = place[a], [], None
                    held.append(_read(batch.slice(a, b - a), size))
                    continue
                if number != place[a] - 1:
                    continue  # a shard without rows
                if shard is None:
                    shard = Shard(*(np.concatenate([part[c] for part in held]) for c in ("id", "label", "vector", "angles")))
                    held = []
                for at in range(a, b, ANCHORS):
                    own = _read_anchors(batch.slice(at, min(ANCHORS, b - at)), size)
                    anchor, wanted, ids, scores = shard.best(own, same_label, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.keys[anchor]), pa.array(wanted.astype(np.int32)), pa.array(ids), pa.array(scores)],
                        names=["key", "range", "id", "score"])

    found = (
        parts.repartition(shards, "shard").sortWithinPartitions("shard", "is_anchor")
        .mapInArrow(search, "key long, range int, id long, score long"))
    order = Window.partitionBy("key", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """The best negatives of each anchor for each of its best positives.

    A score is the inner product of the vectors' integers, ``floor(256 * x)``.  Of equal
    scores the smaller id comes first.  An anchor's positives are the ``positives`` best
    other rows of its label.  Its negatives for one of them are the ``negatives`` best rows
    of other labels that score from ``least_percent`` to ``most_percent`` of the positive's
    score; there are none for a negative score.  ``is_anchor`` is a condition on ``vectors``.

    Ids and labels are integers.  A row without id, label or vector, with a component that
    is missing or not finite, or whose components exceed about a million takes no part.
    Repeated rows are rows of their own, but no partners of each other.  An empty table gives no rows.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    squares = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + F.pow(256 * x.cast("double"), 2))
    chosen = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where((squares < float(1 << 56)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    n, size = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    size = max(size or 0, 1)
    sample = pa.array([list(r[0]) for r in chosen.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE).collect()], pa.list_(pa.float64()))
    directions = spread_directions(integers(sample, size).astype(float), REFERENCES)
    parallel = min(vectors.sparkSession.sparkContext.defaultParallelism, n // SHARD_ROWS)
    shards = max(1, parallel, -(-n * size // SHARD_NUMBERS))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = integers(batch.column("vector"), size)
            angles = angles_to(directions, own.astype(float))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("id", "label", "anchor")),
                pa.array([v.tobytes() for v in own], pa.binary()), pa.array([v.tobytes() for v in angles], pa.binary()),
            ], names=["id", "label", "anchor", "vector", "angles"])

    described = chosen.mapInArrow(describe, "id long, label long, anchor boolean, vector binary, angles binary")
    described = cut_plan(described.withColumn("key", F.monotonically_increasing_id()), "vectors")
    rows, anchors = described.drop("anchor"), described.where("anchor").drop("anchor")

    def wanted(least: Column, most: Column) -> Column:
        return F.struct(least.cast("long").alias("least"), most.cast("long").alias("most"))

    anything = F.array(wanted(F.lit(-_NO_LIMIT), F.lit(_NO_LIMIT)))
    nearest = cut_plan(best_rows(rows, anchors.withColumn("wanted", anything), size, shards, True, positives), "positives")
    # Integer bounds: the least score is rounded up, the most down.
    least, most = (F.expr(e) for e in (f"-floor(-score * {least_percent} / 100BD)", f"floor(score * {most_percent} / 100BD)"))
    ranges = nearest.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", wanted(least, most).alias("wanted")))).alias("ranges"))
    ranges = ranges.select("key", F.col("ranges.wanted").alias("wanted"))
    hard = best_rows(rows, anchors.join(ranges, "key"), size, shards, False, negatives)
    names = nearest.join(anchors.select("key", F.col("id").alias("anchor_id")), "key").select(
        "key", (F.col("rank") - 1).alias("range"), "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(names, ["key", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
