"""Whitened embeddings, by Golub-Kahan-Lanczos bidiagonalisation of the centred rows.

Each step takes one pass over the rows: every task multiplies its rows X by a
direction, and the result by the rows' transpose. Only sums as long as one
vector reach the driver. Left vectors, which have an entry for every row, are
never stored: each is X times a short vector, which is kept instead. All vectors
are made orthogonal to all earlier ones. The singular values and vectors of the
small bidiagonal matrix then give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.session import staged

#: Vectors in one block, which a task multiplies at once.
ROWS = 4096
#: A direction counts as empty, and a component as found, below this share of the largest deviation.
EMPTY, FOUND = 1e-7, 1e-14
COLUMNS = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Centre(NamedTuple):
    """The rows' number and mean, the latter as whole numbers and what is left of each."""

    n: int
    whole: np.ndarray
    rest: np.ndarray  # n times the mean, less n times its whole part

    def rows(self, block: bytes) -> np.ndarray:
        """The rows of a block, less their mean."""
        return self.less_whole(block) - self.rest / self.n

    def less_whole(self, block: bytes) -> np.ndarray:
        return np.frombuffer(block, np.int64).reshape(-1, len(self.whole)) - self.whole


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors and their ids, packed in blocks."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            vectors = part.column("x").flatten().to_numpy().astype(np.int64)
            known = part.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
            ids = part.column("vec_id").fill_null(0).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in (ids, known, vectors)], names=["ids", "known", "x"])


def _summed(blocks: DataFrame, of: Callable[[bytes], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum over all blocks of ``of(block)``, which has a fixed length."""
    name = {float: "double", int: "long"}[kind]

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("x"):
                total = of(block.as_py()) if total is None else total + of(block.as_py())
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    rows = blocks.select("x").mapInArrow(per_task, f"at long, value {name}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, rows))], kind)


def bidiagonal(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, at most ``wanted``, and their right vectors as columns.

    ``multiply(w)`` gives the squared length of u = X w, and X's transpose times
    u. Directions in which the rows do not differ are left out.
    """
    rng = np.random.default_rng(0)
    right: list[np.ndarray] = []  # v, orthonormal
    short: list[np.ndarray] = []  # w, with u = X w orthonormal
    back: list[np.ndarray] = []  # X's transpose times u
    diagonal, above = [], []

    def orthogonal(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for v in right:
                vector = vector - (v @ vector) * v
        return vector

    step, beta, largest = rng.normal(size=size), 0.0, 0.0
    while len(right) < size:
        v = step / np.linalg.norm(step)
        # u = X v without its parts along earlier left vectors; these parts are known without a pass.
        w = v.copy()
        for earlier, product in zip(short, back, strict=True):
            w -= (product @ v) * earlier
        square, product = multiply(w)
        alpha = np.sqrt(square)
        largest = max(largest, alpha, beta)
        right.append(v)
        above.append(beta)
        diagonal.append(alpha)
        if alpha <= EMPTY * largest:  # the rows do not differ along what is new in v
            diagonal[-1] = 0.0
            short.append(np.zeros(size))
            back.append(np.zeros(size))
            step, beta = np.zeros(size), 0.0
        else:
            short.append(w / alpha)
            back.append(product / alpha)
            step = orthogonal(back[-1])
            beta = np.linalg.norm(step)
        if beta <= EMPTY * largest:  # nothing leads on from here: begin anew beside all that was found
            step, beta = orthogonal(rng.normal(size=size)), 0.0
        values, vectors = _decomposed(diagonal, above)
        if beta and len(values) > wanted and (beta * np.abs(vectors[0][-1, :wanted]) <= FOUND * largest).all():
            break
    kept = values[:wanted] > EMPTY * largest
    return values[:wanted][kept], (np.array(right).T @ vectors[1])[:, :wanted][:, kept]


def _decomposed(diagonal: list[float], above: list[float]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Singular values, and left and right vectors, of a matrix with these entries on and above its diagonal."""
    left, values, right = np.linalg.svd(np.diag(diagonal) + np.diag(above[1:], 1))
    return values, (left, right.T)


def whitened(embeddings: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """One row per vector and component: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are not read.
    Vectors become whole numbers, ``floor(scale * c) + shift``, so that sums
    and each row's ``deviation`` (the sum of (n x - S)**2 over its dimensions,
    with the sums S) are exact. Components are numbered by falling variance,
    of which they explain the share ``explained``. ``identity_error`` is the
    largest error in the covariance of ``whitened``.

    Vectors that are null, or hold null or non-finite entries, are left out;
    so are those of another length than most have. Repeated rows count again.
    Components without variance have no rows, and a table without any
    variance gives none.
    """
    c = F.col("embedding")
    sound = embeddings.select(F.col("vec_id").cast("long"), c.cast("array<double>").alias("embedding")).where(
        F.forall(c, lambda value: F.coalesce(~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False))) & (F.size(c) > 0)
    )
    common = sound.groupBy(F.size(c).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 1
    whole = F.transform(c, lambda value: F.floor(value * scale).cast("long") + shift)
    blocks = staged(sound.where(F.size(c) == size).select("vec_id", whole.alias("x")).mapInArrow(_blocks, "ids binary, known binary, x binary"))
    def sums(block: bytes) -> np.ndarray:
        rows = np.frombuffer(block, np.int64).reshape(-1, size)
        return np.append(rows.sum(axis=0), len(rows))

    *total, n = map(int, _summed(blocks, sums, int) if common else [0, 0])
    if not n:
        return embeddings.sparkSession.createDataFrame([], COLUMNS)
    centre = Centre(n, np.array([t // n for t in total]), np.array([t % n for t in total]))

    def multiply(w: np.ndarray) -> tuple[float, np.ndarray]:
        def products(block: bytes) -> np.ndarray:
            rows = centre.rows(block)
            u = rows @ w
            return np.append(u @ rows, u @ u)

        *product, square = _summed(blocks, products)
        return square, np.array(product)

    variance = _summed(blocks, lambda block: np.array([(centre.rows(block) ** 2).sum()]))[0]
    values, vectors = bidiagonal(multiply, size, components)
    white = vectors / (values / np.sqrt(n))
    explained = values**2 / variance if variance else values

    def covariance(block: bytes) -> np.ndarray:
        rows = centre.rows(block) @ white
        return (rows.T @ rows).ravel() / n

    error = float(np.abs(_summed(blocks, covariance) - np.eye(len(values)).ravel()).max()) if len(values) else 0.0

    def per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for ids, known, block in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            ids, known = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(known.as_py(), bool)
            result, away = centre.rows(block.as_py()) @ white, _deviations(centre, block.as_py())
            for low in range(0, len(ids) if k else 0, 512):
                part = slice(low, low + 512)
                many = len(ids[part])
                each = pa.array(np.repeat(np.arange(many), k))
                same = [np.full(many * k, value) for value in (n, error)]
                arrays = [pa.array(ids[part], mask=~known[part]).take(each), np.tile(np.arange(1, k + 1, dtype=np.int32), many), same[0], away[low : low + 512].take(each), result[part].ravel(), np.tile(explained, many), same[1]]
                yield pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays], names=[c.split()[0] for c in COLUMNS.split(", ")])

    return blocks.mapInArrow(per_block, COLUMNS)


def _deviations(centre: Centre, block: bytes) -> pa.Array:
    """Each row's squared distance from the mean, times n squared, exactly."""
    less = centre.less_whole(block)
    most = (int(np.abs(less).max(initial=0)) + 1) * centre.n
    if most**2 * less.shape[1] < 2**63:
        return pa.array(((less * centre.n - centre.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((less.astype(object) * centre.n - centre.rest.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(value) for value in exact], pa.decimal128(38, 0))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings on their first 32 components, each with variance 1."""
    return whitened(spark.read.parquet(f"{tables}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
