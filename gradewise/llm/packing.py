"""Pack documents into training sequences along a space-filling curve.

Every document becomes a vector of hashed token counts, projected to four
dimensions; its place on the Hilbert curve through that space is its key. The
documents are range-sorted by this key and laid end to end, so neighbours on
the curve, which are alike, share sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.operators.ranges import key_bounds, part_count, part_of
from gradewise.llm.tokens import REMEMBERED, encoded, tokenizer_file
from gradewise.session import staged

HASHED, AXES, BITS = 1024, 4, 12
#: Ids in one unit of a document's weight when documents are dealt to tasks.
WEIGHED = 256


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of integers of ``bits`` bits) on the Hilbert curve."""
    x = points.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        for i in range(len(x)):
            high = (x[i] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (step - 1))
            x[0] ^= np.where(high, step - 1, swap)
            x[i] ^= swap
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, step = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while step > 1:
        turn ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def curve_keys(documents: list[bytes]) -> np.ndarray:
    """The Hilbert keys of documents given as 32-bit ids."""
    rows = np.repeat(np.arange(len(documents)), [len(d) // 4 for d in documents])
    ids = np.frombuffer(b"".join(documents), "<u4").astype(np.int64)
    counts = np.bincount(rows * HASHED + (ids * 2654435761 >> 12 & (HASHED - 1)), minlength=len(documents) * HASHED).reshape(-1, HASHED)
    vectors = np.log1p(counts)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    places = vectors @ np.random.default_rng(0).normal(size=(HASHED, AXES))
    # The logistic curve spreads the projections, about normal, evenly over the cells.
    return hilbert_key(((1 << BITS) / (1 + np.exp(-1.7 * places))).astype(np.int64), BITS)


def sequence_sizes(ids: int, length: int, last: bool) -> list[int]:
    """Full sequences for ``ids`` ids; at the end of a part also the rest, in falling powers of two, which need no padding."""
    sizes, rest = [length] * (ids // length), ids % length
    while last and rest:
        sizes.append(1 << (rest.bit_length() - 1))
        rest -= sizes[-1]
    return sizes


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, remembered: int = REMEMBERED) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``ids`` (binary, 32 bits each), ``doc_tokens``, ``sequence_id``, ``offset``.

    Each document's ids end with id 0; null text is empty text. A document is
    cut where a sequence of ``length`` ids is full. Only the last few
    sequences of a part are shorter; their lengths are powers of two. Repeated
    rows, and rows without doc_id, are packed like any other. Only ``doc_id``
    and ``text`` are read. Workers that go on to other jobs keep up to twice
    ``remembered`` words in memory; fewer make encoding slower.
    """
    parts = part_count(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = encoded(batch.column("text"), tokenizer, remembered)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(curve_keys(ids)), pa.array(ids, pa.binary())], names=["doc_id", "place", "ids"])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # doc_id, start, ids, all ids of the document
        sequence = 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            rows, at = [], 0
            start, ids = held[0][1:3] if held else (0, memoryview(b""))
            for size in sequence_sizes(sum(len(h[2]) for h in held) // 4, length, last):
                offset = 0
                while offset < size:
                    if not ids:
                        at += 1
                        start, ids = held[at][1:3]
                    taken = bytes(ids[: 4 * (size - offset)])
                    rows.append((held[at][0], start, taken, held[at][3], sequence, offset))
                    start, ids, offset = start + len(taken) // 4, ids[len(taken) :], offset + len(taken) // 4
                sequence += 1
            held = [(held[at][0], start, ids, held[at][3]), *held[at + 1 :]] if held else []
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                if not sequence:
                    sequence = batch.column("part")[0].as_py() << 32
                held += [(d, 0, memoryview(ids), len(ids) // 4) for d, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True)]
                yield cut(last=False)
        yield cut(last=True)

    encoded_docs = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, place long, ids binary")
    # Equal documents have equal keys; low bits of their own let a large group of them be split.
    spread = F.shiftleft("place", 15).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit(2**15 - 1)))
    table = staged(encoded_docs.withColumn("place", spread))
    # A document counts once for every WEIGHED ids that it has, so parts hold about as many ids each.
    weighed = table.select(F.explode(F.array_repeat("place", (F.length("ids") / (4 * WEIGHED)).cast("int") + 1)).alias("place"))
    dealt = table.withColumn("part", part_of(F.col("place"), key_bounds(weighed, "place", parts)))
    dealt = dealt.repartitionById(parts, F.col("part")).sortWithinPartitions("place", "doc_id")
    return dealt.select("doc_id", "ids", "part").mapInArrow(lay, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(docs: DataFrame, tokenizer: str, remembered: int = REMEMBERED) -> DataFrame:
    """The pieces of :func:`pack`, with their length and the checksum of their ids in place of the ids."""
    return pack(docs, tokenizer, remembered=remembered).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 1024 ids."""
    return packed_pieces(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
