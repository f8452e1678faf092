"""Toxic documents, by gradient-boosted trees over a few dense features of the text.

The lexicon holds beginnings of words that labelled toxic documents use and
others do not. The features are the density of such words, their closeness to
second-person words, capitals, punctuation, and letters mixed with digits or
signs. Isotonic regression on rows that the trees did not see turns their
margins into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.batches import Rolling, text_slices
from gradewise.llm.labelled import feature_rows, scored, training_rows

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tus usted vosotros"
#: Lengths, in bytes, of the word beginnings in the lexicon.
BEGINNINGS = (4, 5)
NEAR_WORDS = 5

UPPER, LETTER, DIGIT, SIGN = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = True
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
DIGIT[48:58] = True
SIGN[[ord(c) for c in "@$*#%&_.-+!|"]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
WORD = re.compile(rb"[a-z\x80-\xff]+")


def learn_lexicon(rows: DataFrame, least: int = 8, purity: float = 0.9, most: int = 2000) -> list[bytes]:
    """Word beginnings found in at least ``least`` toxic rows, which make up ``purity`` of the rows with them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: Counter = Counter()
        every: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = set(WORD.findall((text or "").encode().lower()))
                begins = {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}
                every.update(begins)
                if label:
                    toxic.update(begins)
        yield pa.RecordBatch.from_arrays([pa.array(list(every), pa.binary()), pa.array([toxic[w] for w in every], pa.int64()), pa.array(list(every.values()), pa.int64())], names=["word", "toxic", "every"])

    counts = rows.select("text", "label").mapInArrow(count, "word binary, toxic long, every long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every"))
    chosen = counts.where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("every"))).orderBy(F.desc("toxic"), "word").limit(most)
    return [bytes(r.word) for r in chosen.collect()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    return np.sort(Rolling(data).ranges(ends - [len(w) for w in words], ends)) if words else np.zeros(0, np.uint64)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """One row of features for each text."""
    n = len(offsets) - 1
    letter = LETTER[data]
    row_starts = np.zeros(len(data) + 1, bool)
    row_starts[offsets] = True
    before = np.concatenate([[False], letter[:-1]])[: len(data)] & ~row_starts[:-1]
    after = np.concatenate([letter[1:], [False]])[: len(data)] & ~row_starts[1:]
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    rolling = Rolling(LOWERED[data])
    hit = np.zeros(len(starts), bool)
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts >= size)
        hit[long] |= _among(rolling.ranges(starts[long], starts[long] + size), lexicon)
    person = _among(rolling.ranges(starts, ends), persons)
    # Hits with a second-person word of the same text at most NEAR_WORDS away.
    places = np.flatnonzero(person)
    near = np.zeros(len(starts), bool)
    if len(places):
        hits = np.flatnonzero(hit)
        at = np.searchsorted(places, hits)
        for side in (np.minimum(at, len(places) - 1), np.maximum(at - 1, 0)):
            other = places[side]
            near[hits] |= (np.abs(other - hits) <= NEAR_WORDS) & (row[other] == row[hits])

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets]).astype(float)

    words = np.bincount(row, minlength=n).astype(float)
    hits = np.bincount(row, hit, n)
    size, letters = np.diff(offsets).astype(float), per_row(letter)
    mixed = (DIGIT[data] | SIGN[data]) & before & after
    some = np.maximum(words, 1)
    return np.stack(
        [hits / some, np.log1p(hits), np.bincount(row, near, n) / some, np.bincount(row, person, n) / some, per_row(UPPER[data]) / np.maximum(letters, 1), per_row(data == 33) / some, per_row(SIGN[data]) / some, per_row(mixed) / some, np.log1p(size)],
        axis=1,
    )


class BoostedTrees:
    """Binary classification by gradient-boosted trees on binned features."""

    def __init__(self, trees: int = 60, depth: int = 3, bins: int = 64, rate: float = 0.2):
        self.trees, self.depth, self.bins, self.rate = trees, depth, bins, rate

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        shares = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x[:, f], shares)) for f in range(x.shape[1])]
        binned, base = self._binned(x), np.clip(y.mean(), 1e-4, 1 - 1e-4)
        self.start, self.found = float(np.log(base / (1 - base))), []
        margin = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(binned, y - p, p * (1 - p))
            self.found.append(tree)
            margin += self._walk(binned, tree)
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(self.edges)], axis=1)

    def _grow(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        split, cut, value = np.full(2**self.depth, -1), np.zeros(2**self.depth, int), np.zeros(2 ** (self.depth + 1))
        node = np.ones(len(binned), int)
        for at in range(1, 2**self.depth):
            own = np.flatnonzero(node == at)
            best = 1e-6
            for f in range(binned.shape[1]):
                g = np.cumsum(np.bincount(binned[own, f], slope[own], self.bins))
                h = np.cumsum(np.bincount(binned[own, f], curve[own], self.bins))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                gain[(h < 1) | (h[-1] - h < 1)] = 0
                if gain.max() > best:
                    best, split[at], cut[at] = gain.max(), f, int(gain.argmax())
            node[own] = 2 * at + (binned[own, split[at]] > cut[at] if split[at] >= 0 else 0)
        for leaf in np.unique(node):
            own = node == leaf
            value[leaf] = self.rate * slope[own].sum() / (curve[own].sum() + 1)
        return split, cut, value

    def _walk(self, binned: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        split, cut, value = tree
        node = np.ones(len(binned), int)
        for _ in range(self.depth):
            right = binned[np.arange(len(binned)), np.maximum(split[node], 0)] > cut[node]
            node = 2 * node + (right & (split[node] >= 0))
        return value[node]

    def margins(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x)
        return self.start + sum((self._walk(binned, tree) for tree in self.found), np.zeros(len(x)))


def isotonic(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising probabilities that fit the labels best, as points (margin, probability) to read between."""
    blocks: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, label in sorted(zip(margins.tolist(), y.tolist(), strict=True)):
        blocks.append([label, 1, m])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    # One row of either class more in each block keeps certainty off 0 and 1.
    return table[:, 2] / table[:, 1], (table[:, 0] + 0.01) / (table[:, 1] + 0.02)


def _score(data: np.ndarray, offsets: np.ndarray, model: tuple) -> np.ndarray:
    lexicon, persons, trees, points, chances = model
    return np.interp(trees.margins(features(data, offsets, lexicon, persons)), points, chances)


def fit(docs: DataFrame, labels: DataFrame) -> tuple:
    """A model from labelled documents that are not held out (see ``gradewise.llm.labelled``)."""
    rows = training_rows(docs, labels, "toxic")
    lexicon, persons = word_hashes(learn_lexicon(rows)), word_hashes(SECOND_PERSON.encode().split())
    x, y = feature_rows(rows, partial(features, lexicon=lexicon, persons=persons))
    if len(set(y.tolist())) < 2:  # nothing to tell apart
        chance = float(y.mean()) if len(y) else 0.0
        return lexicon, persons, BoostedTrees(trees=0).fit(np.zeros((2, 9)), np.array([0.0, 1.0])), np.zeros(1), np.full(1, chance)
    check = np.arange(len(y)) % 4 == 0
    trees = BoostedTrees().fit(x[~check], y[~check])
    return lexicon, persons, trees, *isotonic(trees.margins(x[check]), y[check])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (the chance that the document is toxic) and ``predicted`` of every row.

    Only texts are scored; repeated rows get equal scores. Without labels of
    both kinds, every score is the share of toxic labels (0 without any).
    """
    return scored(docs, partial(_score, model=fit(docs, labels))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic, with their columns. Rows without doc_id are judged too."""
    model = fit(docs, labels)
    names = docs.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield part.filter(pa.array(_score(data, offsets, model) < 0.5))

    return docs.mapInArrow(keep, docs.schema).select(*names)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return toxicity_scores(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
