"""Labelled documents for the text classifiers, and the split that keeps some for testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.batches import text_slices

#: Labelled rows that a classifier is fitted on at most, chosen by a hash of their doc_id.
MOST_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a fifth, by the checksum of its id. A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents that are not held out."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` pairs of numbers


def feature_rows(rows: DataFrame, features: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of :func:`training_rows`, whose number is bounded, in the order of doc_id."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(list(features(data, offsets)), pa.list_(pa.float64()))], names=["doc_id", "label", "x"])

    found = sorted(rows.select(F.col("doc_id").cast("long"), "label", "text").mapInArrow(per_batch, "doc_id long, label int, x array<double>").collect())
    return np.array([r.x for r in found]), np.array([r.label for r in found], float)


def scored(docs: DataFrame, score: Callable) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` of every row, by ``score(data, offsets)``; null text is empty text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(data, offsets), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch, "doc_id long, score double").select("doc_id", held_out().alias("held_out"), "score")
