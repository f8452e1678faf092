"""Approximate nearest neighbours by a permutation index.

Each vector is represented by its nearest pivots in order. It is posted, with
their ranks, in the inverted files of these pivots. A query visits the files of
its own nearest pivots, ranks what is posted there by footrule distance (how
far the ranks differ), and compares only the best tenth exactly. Rows are dealt
to blocks by a hash of their id; each block has inverted files of its own, so
vectors are sent once for each block of queries, not once for each file.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows that serve as pivots, chosen by a hash of their id.
PIVOTS = 512
#: Inverted files that a row is posted in, and that a query visits.
POSTED, VISITED = 128, 64
#: Share of a block, and number of rows at least, that a query compares exactly.
SHARE, LEAST = 0.1, 200
#: Rows and queries that one task compares, about.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 5_000


def sound_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of the rows that take part: no null id, no null, zero or endless vector, nor a missing component."""
    v = F.col("embedding").cast("array<double>")
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).where("vec_id is not null and v is not null")
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(~odd & F.exists("v", lambda x: x != 0))


def _nearest_pivots(v: np.ndarray, pivots: np.ndarray, most: int) -> np.ndarray:
    """The numbers of each vector's ``most`` nearest pivots, nearest first."""
    away = (pivots**2).sum(axis=1) - 2 * v @ pivots.T
    return np.argsort(away, axis=1, kind="stable")[:, :most]


class InvertedFiles:
    """For every pivot, the rows posted there and the pivot's rank among each row's nearest."""

    def __init__(self, v: np.ndarray, pivots: np.ndarray):
        near = _nearest_pivots(v, pivots, POSTED)
        self.rows, self.ranked = len(v), near.shape[1]
        by_file = np.argsort(near.ravel(), kind="stable")
        self.row, self.rank = by_file // max(self.ranked, 1), (by_file % max(self.ranked, 1)).astype(np.int16)
        self.begin = np.searchsorted(near.ravel()[by_file], np.arange(len(pivots) + 1))

    def best(self, files: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` rows of least footrule distance over the visited ``files``; a row that isn't posted in one ranks last there."""
        posted = [slice(self.begin[f], self.begin[f + 1]) for f in files]
        nearer = [self.ranked - at - np.abs(self.rank[p] - at) for at, p in enumerate(posted)]
        saved = np.bincount(np.concatenate([self.row[p] for p in posted]), np.concatenate(nearer), self.rows)
        return np.argsort((-saved).astype(np.int16), kind="stable")[:most]  # sorted by radix; at most POSTED * VISITED


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(block: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each of its queries."""
    block = block.sort_by("vec_id")
    asks, v, ids = block["asks"].to_numpy(), _matrix(block["v"]), block["vec_id"].to_numpy()
    row_v, row_ids, queries = v[~asks], ids[~asks], np.flatnonzero(asks)
    files = InvertedFiles(row_v, pivots)
    most = max(LEAST, int(SHARE * len(row_v)))
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for q, visited in zip(queries, _nearest_pivots(v[queries], pivots, VISITED), strict=True):
        best = files.best(visited, most) if most < len(row_v) else np.arange(len(row_v))
        best = best[row_ids[best] != ids[q]]
        away = row_v[best] - v[q]
        score = np.sqrt(np.einsum("ij,ij->i", away, away))
        order = np.lexsort((row_ids[best], score))
        _, once = np.unique(row_ids[best[order]], return_index=True)  # repeated rows count once, by the nearest
        first = order[np.sort(once)[:k]]
        found.append((np.full(len(first), ids[q]), row_ids[best[first]], score[first]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _blocks(rows: DataFrame, most: int) -> int:
    return max(1, -(-rows.count() // most))


def _dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
    """Each row in one block of its own kind, for every block of the other kind."""
    every: Column = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
    return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, every)


def nearest(table: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of each query's ``k`` nearest rows found.

    Both tables have ``vec_id`` and ``embedding``. A query's own vec_id is no
    candidate, and repeated rows of a vec_id count once, by the nearest.
    Vectors that are null, zero or hold null or endless components take no
    part, nor do those of another length than most pivots.
    """
    rows, asking = sound_vectors(table), sound_vectors(queries)
    sample = rows.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    lengths = [len(r.v) for r in sample]
    length = max(set(lengths), key=lengths.count, default=0)
    pivots = np.unique([r.v for r in sample if len(r.v) == length], axis=0) if sample else np.zeros((0, 0))
    rows, asking = (df.where(F.size("v") == length) for df in (rows, asking))
    row_blocks, query_blocks = _blocks(rows, BLOCK_ROWS), _blocks(asking, BLOCK_QUERIES)
    dealt = _dealt(rows.withColumn("asks", F.lit(False)), "row_block", row_blocks, "query_block", query_blocks).unionByName(
        _dealt(asking.withColumn("asks", F.lit(True)), "query_block", query_blocks, "row_block", row_blocks)
    )
    found = dealt.groupBy("row_block", "query_block").applyInArrow(lambda block: _compare(block, pivots, k), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding, by id, among all embeddings."""
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(table, table.where(F.col("vec_id") % 100 == 0))
