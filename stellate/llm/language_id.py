"""Language identification by a sparse linear model on character n-grams.

A text is the mean over its n-grams of one to three characters, each weighted by
its inverse document frequency.  Frequencies are counted over all training texts.
A multinomial logistic regression learns from a bounded sample of them by
follow-the-regularised-leader with L1 and L2 penalties, which leaves most weights at
zero.  A temperature, fitted to texts that training did not see, turns its outputs
into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.llm.sampling import sample_labelled
from stellate.llm.texts import blocks

BITS = 16
ORDERS = (1, 2, 3)
SCALE = 50.0  # a mean over many n-grams is small; this brings the inputs near one
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_MIX = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams, a row for each order, and where each text's columns begin.

    Letters are lower-cased and everything between them counts as one blank; a text
    begins and ends with blanks.
    """
    padded = [f" {text.lower()}  " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes >= 0x80) | ((codes >= 97) & (codes <= 122))
    codes = np.where(letter, codes, np.uint32(32))
    offsets = np.cumsum([0, *map(len, padded)])
    last = np.zeros(len(codes), bool)  # blanks within a run, and at the end of a text
    last[1:] = ~letter[1:] & ~letter[:-1]
    last[offsets[:-1]] = False
    keep = ~last
    keep[offsets[1:] - 1] = True
    codes = codes[keep]
    offsets = np.append(0, np.cumsum(keep))[offsets]
    rows, h = [], np.zeros(len(codes), np.uint32)
    for order in ORDERS:
        shifted = np.full(len(codes), 32, np.uint32)
        shifted[:len(codes) - order + 1] = codes[order - 1:]
        h = (h ^ shifted) * np.uint32(_MIX[order - 1])
        h = h ^ (h >> np.uint32(15))
        rows.append((h * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS))
    return np.stack(rows), offsets


@dataclass
class Model:
    labels: list[str]
    table: np.ndarray  # score of each hashed n-gram for each label
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> np.ndarray:
        grams, offsets = ngrams(texts)
        total = sum(self.table[row] for row in grams)
        # The last two columns of a text only complete the n-grams before them.
        sums = np.add.reduceat(total, np.stack((offsets[:-1], offsets[1:] - 1), 1).reshape(-1)[:-1], axis=0)[::2]
        return sums / (len(ORDERS) * (np.diff(offsets) - 1))[:, None] * SCALE + self.bias

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        p = softmax(self.logits(texts) / self.temperature)
        best = p.argmax(axis=1)
        return [self.labels[k] for k in best], p[np.arange(len(p)), best]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def learn(
    features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.001, epochs: int = 4,
) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last row is the bias.

    ``features`` holds each text's n-grams and their values.
    """
    z = np.zeros(((1 << BITS) + 1, classes))
    n = np.zeros_like(z)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            index, value = features[i]
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            error = softmax(value @ w)
            error[labels[i]] -= 1
            g = value[:, None] * error
            grown = ni + g * g
            z[index] = zi + g - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[index] = grown
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(labels):
        return 1.0

    def loss(t: float) -> float:
        p = softmax(logits / t)[np.arange(len(labels)), labels]
        return -((1 - doubt) * np.log(p + 1e-12) + doubt * np.log(1 - p + 1e-12)).mean()

    doubt = 1 / (len(labels) + 2)  # no sample shows that errors never happen
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    return float(grid[np.argmin([loss(t) for t in grid])])


def document_frequencies(texts: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many of all texts each hashed n-gram occurs, and the number of texts.

    Each task sends one row for each n-gram hash that it met, 2**16 at most.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, met = np.zeros((1 << BITS) + 1, np.int64), np.zeros(1 << BITS, bool)
        for batch in batches:
            for first, end, _, _ in blocks(batch.column(0)):
                grams, offsets = ngrams([t or "" for t in batch.column(0).slice(first, end - first).to_pylist()])
                for a, b in zip(offsets[:-1], offsets[1:]):
                    met[grams[:, a:b - 1]] = True
                    found = np.flatnonzero(met)
                    total[found] += 1
                    met[found] = False
                total[-1] += end - first
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    rows = texts.select(text_col).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    result = np.zeros((1 << BITS) + 1, np.int64)
    for gram, n in rows.collect():
        result[gram] = n
    return result[:-1], int(result[-1])


def train(
    docs: DataFrame, label_col: str, text_col: str = "text", id_col: str = "doc_id", per_label: int = 1500,
) -> Model | None:
    """Fit a model to labelled documents; None if there are none.

    Document frequencies come from all of them, weights from about ``per_label`` of
    each label.  Rows without a label or a letter teach nothing.
    """
    docs = docs.where(F.col(label_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    frequency, total = document_frequencies(docs, "text")
    if not total:
        return None
    idf = (np.log((1 + total) / (1 + frequency)) + 1).astype(np.float32)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                grams, _ = ngrams([text.as_py()])
                index, n = np.unique(grams[:, :-1], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([index.astype(np.uint32).tobytes()]),
                    pa.array([(n / n.sum()).astype(np.float32).tobytes()]), pa.array([label.as_py()], pa.string()),
                ], names=["grams", "share", "label"])

    sample = sample_labelled(docs, "label", per_label, "id").select("text", "label")
    rows = sample.mapInArrow(featurise, "grams binary, share binary, label string").collect()
    labels = sorted({row["label"] for row in rows})
    if not labels:
        return None
    y = np.array([labels.index(row["label"]) for row in rows])
    features = []
    for row in rows:
        index = np.frombuffer(row["grams"], np.uint32)
        features.append((np.append(index, 1 << BITS), np.append(np.frombuffer(row["share"], np.float32) * idf[index] * SCALE, 1)))
    unseen = np.arange(len(rows)) % 5 == 4
    unseen &= len(rows) >= 50
    w = learn([f for f, u in zip(features, unseen) if not u], y[~unseen], len(labels))
    logits = np.array([value @ w[index] for (index, value), u in zip(features, unseen) if u]).reshape(-1, len(labels))
    return Model(labels, (w[:-1] * idf[:, None]).astype(np.float32), w[-1], fit_temperature(logits, y[unseen]))


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The documents, all their columns in ``document``, with ``language`` and ``score`` (0 to 1).

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text
    if there is no model.
    """
    place = docs.columns.index(text_col)
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 2**16 numbers for each label

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(place)
            for first, end, _, _ in blocks(texts):
                own = [t or "" for t in texts.slice(first, end - first).to_pylist()]
                known = [i for i, text in enumerate(own) if sent.value and _LETTER.search(text)]
                language, score = [UNKNOWN] * len(own), np.zeros(len(own))
                if known:
                    labels, p = sent.value.predict([own[i] for i in known])
                    score[known] = p
                    for i, label in zip(known, labels):
                        language[i] = label
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(language), pa.array(score)],
                    names=["document", "language", "score"])

    schema = T.StructType([
        T.StructField("document", docs.schema), T.StructField("language", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ])
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document")).mapInArrow(predict, schema)
