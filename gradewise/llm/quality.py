"""Document quality, from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's vector is the sum of the
index vectors of its neighbours over all documents, so words used alike get
similar vectors. A document is the mean of its words' vectors; a two-layer
network scores it, and one temperature, fitted on rows that the network did
not see, calibrates its probabilities. Words share a fixed number of hashed
places, which bounds the table of vectors for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.batches import Rolling, text_slices, words
from gradewise.llm.labelled import feature_rows, scored, training_rows

PLACES, AXES, WINDOW = 1 << 14, 24, 2


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed place of every word (bytes between white space) and its row."""
    starts, ends, row = words(data, offsets)
    return (Rolling(data).ranges(starts, ends) >> np.uint64(50)).astype(np.int64), row


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors (places x axes, each of length 1) from the neighbours of every word of all documents."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        axis, sign = rng.integers(0, AXES, (2, PLACES)), rng.choice([-1.0, 1.0], (2, PLACES))
        total = np.zeros(PLACES * AXES)
        for _, data, offsets in text_slices(batches, "text"):
            place, row = word_places(data, offsets)
            for gap in range(1, WINDOW + 1):
                left = np.flatnonzero(row[gap:] == row[:-gap])
                right = left + gap
                for a, b in ((left, right), (right, left)):
                    for k in range(2):
                        total += np.bincount(place[a] * AXES + axis[k, place[b]], sign[k, place[b]], PLACES * AXES)
        sums = total.astype(np.int64).reshape(PLACES, AXES)
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(sums[used, i]) for i in range(AXES))], names=["place", *(f"v{i}" for i in range(AXES))])

    axes = [f"v{i}" for i in range(AXES)]
    sums = docs.select("text").mapInArrow(per_task, "place long, " + ", ".join(f"{a} long" for a in axes)).groupBy("place").agg(*(F.sum(a).alias(a) for a in axes))
    vectors = np.zeros((PLACES, AXES))
    for found in sums.toArrow().to_batches():  # at most PLACES rows
        vectors[found.column(0).to_numpy()] = np.stack([found.column(i + 1).to_numpy() for i in range(AXES)], axis=1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Each text's mean word vector, the vector's length, and the logarithm of the number of words."""
    place, row = word_places(data, offsets)
    n = len(offsets) - 1
    count = np.bincount(row, minlength=n)
    mean = np.stack([np.bincount(row, vectors[place, i], n) for i in range(vectors.shape[1])], axis=1) / np.maximum(count, 1)[:, None]
    return np.column_stack([mean, np.linalg.norm(mean, axis=1), np.log1p(count)])


class Network:
    """Two layers, fitted by Adam on standardised inputs; ``temperature`` divides the margins."""

    def fit(self, x: np.ndarray, y: np.ndarray, hidden: int = 48, passes: int = 60, batch: int = 128, rate: float = 3e-3) -> Network:
        rng = np.random.default_rng(0)
        self.centre, self.scale, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-9, 1.0
        x = (x - self.centre) / self.scale
        self.weights = [rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden), rng.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step, steps = 0, passes * -(-len(x) // batch)
        for _ in range(passes):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                own = order[at : at + batch]
                inner = np.maximum(x[own] @ self.weights[0] + self.weights[1], 0)
                error = (1 / (1 + np.exp(-(inner @ self.weights[2] + self.weights[3]))) - y[own]) / len(own)
                back = np.outer(error, self.weights[2]) * (inner > 0)
                step += 1
                for i, g in enumerate((x[own].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True))):
                    g = g + 1e-4 * self.weights[i]
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.weights[i] -= rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        return self

    def margins(self, x: np.ndarray) -> np.ndarray:
        inner = np.maximum((x - self.centre) / self.scale @ self.weights[0] + self.weights[1], 0)
        return inner @ self.weights[2] + self.weights[3]

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> Network:
        """Set the temperature under which the labels of these rows are likeliest."""
        margins, sign = self.margins(x), 2 * y - 1
        self.temperature = min(np.geomspace(0.2, 20, 100), key=lambda t: np.logaddexp(0, -sign * margins / t).mean())
        return self

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x) / self.temperature, -50, 50)))


def _score(data: np.ndarray, offsets: np.ndarray, model: tuple[np.ndarray, Network | float]) -> np.ndarray:
    vectors, network = model
    if isinstance(network, float):
        return np.full(len(offsets) - 1, network)
    return network.chances(pooled(data, offsets, vectors))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network | float]:
    """Word vectors of all documents, and a network from labelled ones that are not held out."""
    vectors = word_vectors(docs)
    x, y = feature_rows(training_rows(docs, labels, "quality"), partial(pooled, vectors=vectors))
    if len(set(y.tolist())) < 2:  # nothing to tell apart
        return vectors, float(y.mean()) if len(y) else 0.0
    check = np.arange(len(y)) % 5 == 0
    return vectors, Network().fit(x[~check], y[~check]).calibrate(x[check], y[check])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance of quality label 1) and ``predicted`` of every row.

    Only texts are scored; null is empty text, and repeated rows get equal
    scores. Without labels of both kinds, every score is the share of label 1
    (0 without any).
    """
    return scored(docs, partial(_score, model=fit(docs, labels))).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
