"""A small convolutional classifier of toxic texts.

Words are hashed to rows of an embedding table; a word is the sum of the rows of its
whole form and of its beginnings, so that unseen forms of a known word resemble it.  Filters that span one, two and
three words slide over a text, the largest response of each filter is kept, and a
logistic output weighs these.  The network starts from a fit to a bounded sample of labelled
texts.  All labelled texts then train it, each task on its own share, and the tasks' changes
are averaged.  A fifth of the texts is kept out of this: on all of these the score is calibrated,
and a decision threshold is chosen for each language.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.llm.sampling import sample_labelled
from stellate.llm.texts import blocks, word_hashes, words
from stellate.session import cut_plan

BITS = 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
BEGINNINGS = (4, 5, 6, 7)  # bytes
BLANK = 1 << BITS  # the row of zeros that separates texts
UNIT = 1 << 24  # changes are added up as whole numbers of 1 / UNIT, so that their order does not matter
STEPS = 64  # of a margin, for calibration


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the words of a block, a column for the whole word and one for
    each beginning, and where each text's words begin.

    Each text ends with as many blanks as the widest filter spans, so that none sees two texts.
    """
    low, starts, ends, firsts = words(data, offsets)
    columns = [word_hashes(low, starts, ends)]
    columns += [word_hashes(low, starts, np.minimum(ends, starts + n)) * np.uint64(2 * n + 1) for n in BEGINNINGS]
    rows = (np.stack(columns, axis=1) >> np.uint64(64 - BITS)).astype(np.int32)
    for column, n in enumerate(BEGINNINGS, 1):
        rows[ends - starts <= n, column] = BLANK
    gap = max(WIDTHS)
    rows = np.insert(rows, np.repeat(firsts[1:], gap), BLANK, axis=0)
    return rows, firsts + gap * np.arange(len(firsts))


@dataclass
class Network:
    words: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray  # a weight for each filter, and the intercept
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 3) -> Network:
        random = np.random.default_rng(seed)
        table = random.normal(0, 0.02, (BLANK + 1, SIZE)).astype(np.float32)
        table[BLANK] = 0
        filters = [random.normal(0, 0.4 / np.sqrt(w), (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(table, filters, np.zeros(n, np.float32), np.append(random.normal(0, 0.3, n), -1.0).astype(np.float32))

    def layers(self) -> list[np.ndarray]:
        return [self.words, *self.filters, self.biases, self.output]

    def flat(self) -> np.ndarray:
        """All parameters in rows of ``SIZE``; those of the embedding table come first."""
        values = np.concatenate([layer.reshape(-1) for layer in self.layers()])
        return np.pad(values, (0, -len(values) % SIZE)).reshape(-1, SIZE)

    def add(self, places: np.ndarray, changes: np.ndarray) -> None:
        """Change rows of ``flat``."""
        values = self.flat()
        values[places] += changes
        ends = np.cumsum([layer.size for layer in self.layers()])
        for layer, part in zip(self.layers(), np.split(values.reshape(-1), ends)):
            layer[...] = part.reshape(layer.shape)

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.words[column] for column in rows.T)

    def responses(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each text."""
        x = self.vectors(rows)
        best = []
        for width, f in zip(WIDTHS, self.filters):
            y = x @ f[:SIZE]
            for k in range(1, width):
                y[:-k] += x[k:] @ f[k * SIZE:(k + 1) * SIZE]
            for k in range(1, width):  # here the filter would reach the next text
                y[offsets[1:] - k] = -np.inf
            best.append(np.maximum.reduceat(y, offsets[:-1], axis=0))
        return np.concatenate(best, axis=1) + self.biases

    def margins(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.maximum(self.responses(rows, offsets), 0) @ self.output[:-1] + self.output[-1]

    def score(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        a, b = self.scale
        return 1 / (1 + np.exp(-np.clip(a * self.margins(rows, offsets) + b, -30, 30)))


class Adagrad:
    """Steps that shrink with the gradients each parameter has seen."""

    def __init__(self, value: np.ndarray, rate: float) -> None:
        self.value, self.rate, self.seen = value, rate, np.full(value.shape, 1e-6, np.float32)

    def step(self, gradient: np.ndarray, at=slice(None)) -> None:
        self.seen[at] += gradient * gradient
        self.value[at] -= self.rate * gradient / np.sqrt(self.seen[at])


def steps_for(network: Network) -> list[Adagrad]:
    """The steps of each of the network's layers."""
    return [Adagrad(layer, 0.1 if layer is network.words else 0.05) for layer in network.layers()]


def fit(
    network: Network, steps: list[Adagrad], texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray,
    epochs: int = 12, batch: int = 32,
) -> None:
    """Train on texts given as embedding rows, by the logistic loss."""
    random = np.random.default_rng(5)
    table, *layers, biases, output = steps
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            rows = np.concatenate([texts[i] for i in chosen])
            offsets = np.cumsum([0, *(len(texts[i]) for i in chosen)])
            x = network.vectors(rows)
            hidden = network.responses(rows, offsets)
            active = np.maximum(hidden, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ network.output[:-1] + network.output[-1], -30, 30)))
            error = ((p - labels[chosen]) * weights[chosen] / len(chosen)).astype(np.float32)
            back = error[:, None] * network.output[:-1] * (hidden > 0)
            touched, changes = [], []
            for k, (width, layer) in enumerate(zip(WIDTHS, layers)):
                f, own = layer.value, back[:, k * FILTERS:(k + 1) * FILTERS]
                y = sum(np.pad(x[j:], ((0, j), (0, 0))) @ f[j * SIZE:(j + 1) * SIZE] for j in range(width))
                place = np.array([a + y[a:b - width + 1].argmax(axis=0) for a, b in zip(offsets[:-1], offsets[1:])])
                change = np.zeros_like(f)
                for j in range(width):
                    where = place + j
                    part = slice(j * SIZE, (j + 1) * SIZE)
                    change[part] = np.einsum("bfs,bf->sf", x[where], own)
                    shared = (own[:, :, None] * f[part].T[None]).reshape(-1, SIZE)
                    for column in rows.T:  # the rows of a word share its gradient
                        touched.append(column[where].reshape(-1))
                        changes.append(shared)
                layer.step(change)
            distinct, group = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(distinct), SIZE), np.float32)
            np.add.at(total, group, np.concatenate(changes))
            total[distinct == BLANK] = 0
            table.step(total, distinct)
            biases.step(back.sum(axis=0))
            output.step(np.append(error @ active, error.sum()).astype(np.float32))


def calibrate(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that make the scores probabilities, by Newton's method."""
    positive = (weights * labels).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / ((weights * (1 - labels)).sum() + 2))
    x = np.stack((margins, np.ones_like(margins)), axis=1)
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        gradient = x.T @ (weights * (p - target)) + 1e-3 * (theta - [1.0, 0.0])
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        theta = theta - step / max(1.0, np.abs(step).max())
    return float(max(theta[0], 1e-3)), float(theta[1])


def best_threshold(found: dict[float, tuple[float, float]], positive: float, total: float, default: float) -> float:
    """The threshold with the best F1 score; ``default`` if it does as well or a label is missing.

    ``found`` has for each threshold how many texts reach it, and how many toxic ones.
    """
    if positive in (0, total):
        return default
    return max([default, *found], key=lambda t: 2 * found[t][1] / (found[t][0] + positive))


def refine(network: Network, steps: list[Adagrad], docs: DataFrame, weights: dict[int, float]) -> None:
    """Train on every row of ``docs`` (``text, label``) once.

    Each task starts from ``network`` and goes through its own rows.  Their changes of a parameter are
    averaged, by the number of texts of each task that changed it; the result has the fixed size of the network.
    """
    sent = docs.sparkSession.sparkContext.broadcast((network, [step.seen for step in steps]))

    def changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = copy.deepcopy(sent.value)
        own_steps = steps_for(own)
        for step, gradients in zip(own_steps, seen):
            step.seen = gradients
        n = 0
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(0)):
                rows, places = word_rows(data, offsets)
                labels = np.array(batch.column(1).slice(first, end - first), np.float32)
                texts = [rows[a:b] for a, b in zip(places[:-1], places[1:])]
                fit(own, own_steps, texts, labels, np.where(labels == 1, weights.get(1, 1.0), weights.get(0, 1.0)), epochs=1)
                n += len(texts)
        change = np.rint((own.flat() - sent.value[0].flat()).astype(float) * UNIT).astype(np.int64)
        places = np.flatnonzero(change.any(axis=1))
        for at in range(0, len(places), 10_000):
            part = places[at:at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(np.full(len(part), n)), *(pa.array(c * n) for c in change[part].T)],
                names=["place", "texts", *columns])

    columns = [f"c{k}" for k in range(SIZE)]
    changed = docs.select("text", "label").mapInArrow(changes, ", ".join(["place int", "texts long", *(f"{c} long" for c in columns)]))
    mean = changed.groupBy("place").agg(*[(F.sum(c) / F.sum("texts") / UNIT).cast("float").alias(c) for c in columns]).toArrow()
    if len(mean):
        network.add(mean["place"].to_numpy(), np.stack([mean[c].to_numpy() for c in columns], axis=1))


def train(
    docs: DataFrame, label_col: str, text_col: str = "text", id_col: str = "doc_id", lang_col: str | None = None,
    per_label: int = 3000, default_threshold: float = 0.3,
) -> Network:
    """Fit to all documents with a label (1 toxic, 0 not); others teach nothing.

    The network starts from a fit to about ``per_label`` documents of each label.  ``lang_col`` serves
    only to choose thresholds.  Without labelled rows every score is that of an untrained network.
    """
    labelled = cut_plan(docs.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id"),
        (F.col(lang_col).cast("string") if lang_col else F.lit(None).cast("string")).alias("lang"),
        (F.pmod(F.xxhash64(id_col, F.lit(5)), F.lit(5)) == 4).alias("unseen")), "labelled")
    seen, unseen = labelled.where("NOT unseen"), labelled.where("unseen")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(0)):
                rows, places = word_rows(data, offsets)
                yield pa.RecordBatch.from_arrays([
                    pa.array([rows[a:b].tobytes() for a, b in zip(places[:-1], places[1:])], pa.binary()),
                    batch.column(1).slice(first, end - first)], names=["words", "label"])

    sample = sample_labelled(seen, "label", per_label, "id").select("text", "label")
    rows = sample.mapInArrow(encode, "words binary, label int").collect()
    network = Network.new()
    if not rows:
        return network
    steps = steps_for(network)
    texts = [np.frombuffer(row["words"], np.int32).reshape(-1, 1 + len(BEGINNINGS)) for row in rows]
    fit(network, steps, texts, np.array([row["label"] for row in rows], np.float32), np.ones(len(rows), np.float32))
    counts = dict(seen.groupBy("label").count().collect())
    if max(counts.values()) > per_label:  # else the sample was everything
        refine(network, steps, seen, {label: sum(counts.values()) / len(counts) / n for label, n in counts.items()})
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(0)):
                own = [batch.column(c).slice(first, end - first) for c in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(sent.value.margins(*word_rows(data, offsets)).astype(float))], names=["label", "lang", "margin"])

    judged = cut_plan(unseen.select("text", "label", "lang").mapInArrow(margins, "label int, lang string, margin double"), "margins")
    near = F.round(F.greatest(F.lit(-100), F.least(F.lit(100), "margin")) * STEPS)
    groups = judged.groupBy("label", near.alias("near")).agg(F.avg("margin").alias("margin"), F.count("*").alias("n"))
    groups = groups.orderBy("near", "label").collect()
    if groups:
        network.scale = calibrate(*(np.array([row[c] for row in groups], float) for c in ("margin", "label", "n")))
        a, b = network.scale
        score = F.lit(1.0) / (1 + F.exp(-(F.col("margin") * a + b)))
        limits = sorted({default_threshold, *np.linspace(0.05, 0.95, 19).tolist()})
        reached = [F.struct(F.count_if(score >= t), F.count_if((score >= t) & (F.col("label") == 1))) for t in limits]
        by_lang = judged.where("lang IS NOT NULL").groupBy("lang").agg(
            F.count_if(F.col("label") == 1).alias("positive"), F.count("*").alias("n"), F.array(*reached).alias("found"))
        for row in by_lang.collect():
            found = {t: tuple(pair) for t, pair in zip(limits, row["found"])}
            network.thresholds[row["lang"]] = best_threshold(found, row["positive"], row["n"], default_threshold)
    return network


def score_texts(
    docs: DataFrame, network: Network, text_col: str = "text", lang_col: str | None = None, default_threshold: float = 0.3,
) -> DataFrame:
    """The documents, all their columns in ``document``, with ``score`` (0 to 1, also for
    empty and NULL texts) and ``toxic``: whether the score reaches the threshold of the
    document's language, or ``default_threshold`` where that is unknown."""
    place = docs.columns.index(text_col)
    lang = docs.columns.index(lang_col) if lang_col else None
    sent = docs.sparkSession.sparkContext.broadcast(network)  # of a fixed size

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(0).field(place)):
                own = batch.column(0).slice(first, end - first)
                scores = sent.value.score(*word_rows(data, offsets)).astype(float)
                names = own.field(lang).to_pylist() if lang is not None else [None] * len(own)
                limits = [sent.value.thresholds.get(name, default_threshold) for name in names]
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(scores), pa.array(scores >= np.array(limits))], names=["document", "score", "toxic"])

    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("score", T.DoubleType()), T.StructField("toxic", T.BooleanType())])
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).mapInArrow(score, schema)
