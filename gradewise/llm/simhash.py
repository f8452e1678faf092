"""Near-duplicate documents by SimHash, searched by the generalised pigeonhole principle.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. To find all fingerprints within ``limit`` differing bits, the
bits are split into parts with thresholds t1..tm whose sum of (t + 1) is
``limit + 1``: two near fingerprints differ by at most t in some part. Bits
that go together are put into one part, and dynamic programming picks the
thresholds with the fewest expected candidates, from bit counts over all
fingerprints. Each fingerprint probes the keys within t of its own, and every
candidate is checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gradewise.llm.batches import text_slices
from gradewise.llm.links import groups, links_in_buckets
from gradewise.session import staged

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of UTF-8 text: bit i is set if over half of the shingle hashes have it; 0 without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def simhashes(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long; null text counts as empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_slices(batches, "text"):
            whole = data.tobytes()
            codes = np.array([simhash(whole[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(per_batch, "doc_id long, code long")


def bit_counts(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of codes, and how many have both bit i and bit j set (64 x 64), over all codes."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((64, 64)), 0
        for batch in batches:
            values = batch.column("code").to_numpy()
            bits = np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, rows = total + bits.T @ bits, rows + len(values)
        yield pa.RecordBatch.from_arrays([pa.array([[rows, *total.astype(np.int64).ravel().tolist()]])], names=["sums"])

    sums = codes.select("code").mapInArrow(per_task, "sums array<long>").select(F.posexplode("sums").alias("at", "n"))
    found = dict(sums.groupBy("at").agg(F.sum("n")).collect())  # 4,097 rows for any input
    return found.get(0, 0), np.array([found.get(i + 1, 0) for i in range(4096)], float).reshape(64, 64)


def probing_plan(n: int, both: np.ndarray, limit: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits with their thresholds (at least 0): the cheapest plan that misses no pair."""
    share = np.diag(both) / max(n, 1)
    joint = both / max(n, 1)
    # Probability that two random codes agree on bit i, and on both bits i and j.
    alone = share**2 + (1 - share) ** 2
    left = share[:, None] - joint
    pair = joint**2 + left**2 + left.T**2 + (1 - joint - left - left.T) ** 2
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    tie = np.abs(joint - np.outer(share, share)) / np.maximum(spread, 1e-9)
    best: tuple[float, list] = (np.inf, [])
    for m in range(2, limit + 2):
        parts, free = [], set(range(64))
        for k in range(m):
            part = [min(free)]
            free.remove(part[0])
            while len(part) < (64 * (k + 1)) // m - (64 * k) // m:
                part.append(max(sorted(free), key=lambda b: tie[b, part].sum()))
                free.remove(part[-1])
            parts.append(part)
        costs = []
        for part in parts:
            # Chance that each bit agrees, given the earlier bit it goes with most.
            agree = [alone[part[0]], *(pair[b, a := max(part[:i], key=lambda e: tie[b, e])] / max(alone[a], 1e-9) for i, b in enumerate(part) if i)]
            within = np.zeros(limit + 2)
            within[0] = 1
            for p in agree:
                within[1:] = within[1:] * p + within[:-1] * (1 - p)
                within[0] *= p
            near, probes = np.cumsum(within), np.cumsum([comb(len(part), t) for t in range(limit + 1)])
            # A candidate costs one comparison, a probe about 200 (it is shuffled and sorted).
            costs.append([0.0, *(n * n / 2 * near[t] + 200 * n * probes[t] for t in range(limit + 1))])
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            table = {
                used: min(((table[used - u][0] + cost[u], [*table[used - u][1], u]) for u in range(limit + 2) if used - u in table), default=(np.inf, []))
                for used in range(limit + 2)
            }
        price, spent = table[limit + 1]
        if price < best[0]:
            best = price, [(part, u - 1) for part, u in zip(parts, spent, strict=True) if u]
    return best[1]


def _long(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _probe(at: int, own: Column, flipped: Column) -> Column:
    return F.struct(F.lit(at).alias("part"), own.bitwiseXOR(flipped["flip"]).alias("key"), F.lit(False).alias("own"))


def probes(codes: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """Each code under its own key in every part, and under the keys up to the part's threshold away.

    Of two codes that differ in a part, one probes the other's key: the one
    whose bit is 0 at the highest place where they differ.
    """
    keys = []
    for at, (part, most) in enumerate(plan):
        mask = sum(1 << b for b in part)
        own = F.col("code").bitwiseAND(F.lit(_long(mask)))
        keys.append(F.array(F.struct(F.lit(at).alias("part"), own.alias("key"), F.lit(True).alias("own"))))
        flips = [(_long(sum(1 << b for b in bits)), _long(1 << max(bits))) for t in range(1, most + 1) for bits in combinations(part, t)]
        if flips:
            choices = F.array(*(F.struct(F.lit(f).alias("flip"), F.lit(top).alias("top")) for f, top in flips))
            free = F.filter(choices, lambda c: F.col("code").bitwiseAND(c["top"]) == 0)
            keys.append(F.transform(free, partial(_probe, at, own)))
    return codes.select(F.col("code").alias("id"), F.explode(F.concat(*keys)).alias("k")).select("k.part", "k.key", "k.own", "id")


def _within(codes: np.ndarray, i: np.ndarray, j: np.ndarray, limit: int) -> np.ndarray:
    return np.bitwise_count((codes[i] ^ codes[j]).view(np.uint64)) <= limit


def near_duplicates(docs: DataFrame, shingle: int = 3, limit: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``limit`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to. Null text
    counts as empty, and all texts without words are linked. A row without
    doc_id gets its group's smallest doc_id, or null if the group has none.
    Repeated rows stay. Only the columns ``doc_id`` and ``text`` are read.
    """
    codes = staged(simhashes(docs, shingle))
    least = staged(codes.groupBy("code").agg(F.min("doc_id").alias("least")))
    plan = probing_plan(*bit_counts(least), limit)
    roots = groups(links_in_buckets(probes(least, plan), partial(_within, limit=limit)))
    placed = least.join(roots, least["code"] == roots["id"], "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    ids = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    named = placed.join(ids, "root").select("code", "component_id")
    return codes.join(named, "code").select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, limit: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id. Rows without doc_id stay."""
    found = near_duplicates(docs, shingle, limit).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def simhash_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
