"""Links between near items inside hashed buckets, and the groups they form."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.session import staged


def star(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links (a, b) replaced by one link from each item to the smallest item of its group."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, new = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _sweep(rows: pa.Table, near: Callable) -> pa.RecordBatch:
    """Compare each row with the later rows of its bucket, one distance in the order at a time."""
    ids, own = rows["id"].to_numpy(), rows["own"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1) if "code" in rows.column_names else ids
    keys = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("part", "key", "low", "high")])
    bucket = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])
    first, lag, found, pending = np.arange(len(ids)), 1, [np.zeros((2, 0), np.int64)], 0
    while len(first):
        first = first[first + lag < len(ids)]
        first = first[bucket[first] == bucket[first + lag]]
        pairs = first[own[first] | own[first + lag]]
        pairs = pairs[near(codes, pairs, pairs + lag)]
        found.append(np.stack([ids[pairs], ids[pairs + lag]]))
        pending, lag = pending + len(pairs), lag + 1
        if pending > 2_000_000:  # only the groups count, so links within a group collapse
            found, pending = [np.stack(star(*np.concatenate(found, axis=1)))], 0
    a, b = star(*np.concatenate(found, axis=1))
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def links_in_buckets(rows: DataFrame, near: Callable, block: int = 4096) -> DataFrame:
    """Links (a, b) that join all near items of a bucket into groups.

    ``rows`` has ``part`` and ``key`` (the bucket), ``id`` (long), ``own``
    (false for a row that only probes the bucket; two such rows are not
    compared) and perhaps ``code`` (binary, of one length), on which
    ``near(codes, i, j)`` decides; without it, ``near`` gets the ids. A bucket
    of over ``block`` rows is cut into blocks, and each pair of blocks is a
    bucket of its own, so that no task holds more than two blocks.
    """
    large = rows.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    code = ["code"] if "code" in rows.columns else []
    cut = (
        rows.join(large, ["part", "key"], "left")
        .withColumn("blocks", blocks)
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("part", "key", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "id", "own", *code)
    )
    bucket = ["part", "key", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            last = np.ones(table.num_rows, bool)
            for c in bucket:
                values = table[c].to_numpy()
                last &= values == values[-1]
            whole = int(np.argmax(last))  # rows are sorted: the last bucket may go on in the next batch
            if whole:
                yield _sweep(table.slice(0, whole), near)
            rest = table.slice(whole)
        if rest is not None:
            yield _sweep(rest, near)

    return cut.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(compare, "a long, b long")


def groups(links: DataFrame) -> DataFrame:
    """``id``, ``root``: each linked item with the smallest item of its connected component.

    Alternates two contractions (every item's larger, then smaller neighbours
    move to its smallest neighbour) until only stars are left, which takes a
    logarithmic number of rounds. Minima are combined before the shuffle and
    the joins can be split, so an item with very many links holds up no task.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        wide = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = wide.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = staged(near.select("e.a", "e.b").where("a != b").distinct())
