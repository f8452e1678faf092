"""Document fingerprints by a randomised edit embedding.

All texts take the same random walk: at every step the walk writes the current
character, and a coin shared by all texts, tossed for this step and character,
decides whether it moves on. After an edit two walks soon meet again, so a
small edit distance becomes a small Hamming distance between what they write.
A fingerprint samples what was written at 128 steps; each sample keeps its step
when the text gets a little longer or shorter. The share of equal samples is
the likeness of two texts. Near pairs are searched by bands of samples and
verified on whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.links import groups, links_in_buckets
from gradewise.operators.ranges import FIRST, key_bounds, part_count, part_of
from gradewise.session import staged

SAMPLES = 128
#: Steps after which the coins repeat, and kinds of characters they tell apart.
PERIOD, KINDS = 1 << 12, 256
#: What a sample reads: the characters written at its step and a few steps on.
STRIDES = np.array([0, 3, 6, 9])
#: Code points that are walked at a time.
SLICE = 4_000_000


#: Independent walks; one alone may take long to meet its copy again after an edit.
WALKS = 4


def _coins(seed: int) -> np.ndarray:
    """For each kind of character and step: how many steps the walk stays on such a character."""
    moves = np.random.default_rng([7, seed]).random((KINDS, PERIOD)) < 0.5
    moves[:, -1] = True
    stays, after = np.ones((KINDS, PERIOD), np.uint8), np.zeros(KINDS, np.int64)
    for step in range(PERIOD - 1, -1, -1):
        after = np.where(moves[:, step], 1, np.minimum(after + 1, 200))
        stays[:, step] = after
    return stays.ravel()


def _steps() -> list[np.ndarray]:
    """For each sample the steps it moves to as texts get longer: always evenly spread over the walk, and seldom changed."""
    rng = np.random.default_rng(11)
    found = []
    for _ in range(SAMPLES):
        steps = [0]
        while steps[-1] < 2**40:
            steps.append(int((steps[-1] + 1) / rng.random()))
        found.append(np.unique(steps))
    return found


STAYS, STEPS = [_coins(seed) for seed in range(WALKS)], _steps()


def _walk(kinds: np.ndarray, offsets: np.ndarray, stays: np.ndarray) -> np.ndarray:
    """The step at which the walk leaves each character."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    begins, rising = offsets[:-1][order], -sizes[order]
    left, step = np.zeros(len(kinds), np.int64), np.zeros(len(order), np.int64)
    for at in range(int(sizes.max(initial=0))):
        active = int(np.searchsorted(rising, -at, "left"))  # texts of over ``at`` characters
        place, now = begins[:active] + at, step[:active]
        now += stays[kinds[place] * PERIOD + (now & (PERIOD - 1))]
        left[place] = now
    return left


def fingerprints(texts: list[str], walk: int = 0) -> list[bytes]:
    """A fingerprint of 128 bytes for each text; zeros for an empty one."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    kinds = ((codes * np.uint32(2654435761)) >> np.uint32(24)).astype(np.int64)
    left = _walk(kinds, offsets, STAYS[walk])
    lengths = np.array([left[b - 1] if b > a else 0 for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    steps = np.stack([s[np.maximum(np.searchsorted(s, lengths, "left") - 1, 0)] for s in STEPS], axis=1) if texts else np.zeros((0, SAMPLES))
    weights = np.array([1, 167, 27889, 4657463], np.int64)
    found = []
    for a, b, length, own in zip(offsets[:-1], offsets[1:], lengths, steps, strict=True):
        if a == b:
            found.append(bytes(SAMPLES))
            continue
        at = np.searchsorted(left[a:b], np.minimum(own[:, None] + STRIDES, length - 1), "right")
        value = (kinds[a + at] + 1) @ weights
        found.append(((value * 2654435761 >> 24) & 255).astype(np.uint8).tobytes())
    return found


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal samples."""
    return float((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean())


def _sliced(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= SLICE:
            yield held
            held, size = [], 0
    yield held


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row against the next; the last row of a task is only the next of the one before."""
    doc_ids: list = []
    texts: list[str] = []

    def rows() -> pa.RecordBatch:
        n = len(texts) - 1
        edited = []
        for text, follower in zip(texts[:-1], texts[1:], strict=True):
            quarter = len(text) // 4
            edited.append(text[: len(text) - quarter] + follower[:quarter])
        prints = fingerprints(texts)
        changed = fingerprints(edited)
        columns = [
            pa.array(doc_ids[:n], pa.int64()),
            pa.array([len(t) for t in texts[:n]], pa.int64()),
            pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([p.hex() for p in prints[:n]], pa.string()),
            pa.array([p.hex() for p in changed], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(prints[:n], changed, strict=True)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(prints[:n], prints[1:], strict=True)], pa.float64()),
        ]
        del doc_ids[:n], texts[:n]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            doc_ids.append(doc_id)
            texts.append(text or "")
            size += len(texts[-1])
            if size >= SLICE and len(texts) > 1:
                yield rows()
                size = len(texts[-1])
    if len(texts) > 1:
        yield rows()


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint, beside those of an edited copy and of the next document.

    Documents are taken in ascending doc_id order (null first, then by text),
    and the first follows the last. The edited copy's last quarter is replaced
    by as many characters from the start of the next document. Null text is
    empty.
    """
    parts = part_count(docs)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("place", F.coalesce("doc_id", F.lit(FIRST)))
    keyed = keyed.withColumn("part", part_of(F.col("place"), key_bounds(keyed, "place", parts)))
    # A part's first document is also sent to the part before it, as the next of that part's last.
    heads = sorted(map(tuple, keyed.groupBy("part").agg(F.min("place")).collect()))  # one for each part
    if not heads:
        return docs.sparkSession.createDataFrame([], DESCRIBED)
    before = {place: heads[i - 1][0] for i, (_, place) in enumerate(heads)}
    pairs = F.create_map(*(F.lit(v).cast(t) for p, b in before.items() for v, t in ((p, "long"), (b, "int"))))
    own = F.struct(F.col("part").alias("to"), F.lit(0).alias("guest"))
    guest = F.struct(F.element_at(pairs, F.col("place")).alias("to"), F.lit(1).alias("guest"))
    sent = keyed.withColumn("sent", F.explode(F.when(F.col("place").isin(*before), F.array(own, guest)).otherwise(F.array(own))))
    dealt = sent.select("doc_id", "text", "place", "sent.*").repartitionById(parts, F.col("to")).sortWithinPartitions("guest", "place", "text")
    return dealt.select("doc_id", "text", "guest").mapInArrow(_without_spare_guests, DESCRIBED)


DESCRIBED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _without_spare_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one doc_id are all sent along; only the first is the next document."""

    def kept() -> Iterator[pa.RecordBatch]:
        met = False
        for batch in batches:
            guests = int(np.sum(batch.column("guest").to_numpy()))
            yield batch.slice(0, batch.num_rows - guests + (1 if guests and not met else 0))
            met |= guests > 0

    return _described(kept())


def _alike(codes: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> np.ndarray:
    return (codes[i] == codes[j]).mean(axis=1) >= least if len(i) else np.zeros(0, bool)


def alike_groups(prints: DataFrame, least: float = 0.8, bands: int = 24, width: int = 6, walks: int = 1) -> DataFrame:
    """``code`` and ``group`` for each different fingerprint: the smallest id among those it is linked to.

    ``prints`` has ``id`` (long) and ``code`` (binary, the fingerprints of
    ``walks`` walks end to end). Candidates agree, in one walk, on all samples
    of one of ``bands`` random bands of ``width`` samples; each is verified on
    that walk's whole fingerprint. Pairs just at ``least`` are missed with a
    chance of (1 - least**width)**bands, below 0.1 % by default. Only keys of
    bands are shuffled for all fingerprints; the fingerprints themselves
    follow where a key is shared.
    """
    distinct = staged(prints.groupBy("code").agg(F.min("id").alias("id")))
    rng = np.random.default_rng(3)
    chosen = [sorted((rng.permutation(SAMPLES)[:width] + 1).tolist()) for _ in range(bands)]
    keys = [F.xxhash64(*(F.substring("code", w * SAMPLES + p, 1) for p in band)) for w in range(walks) for band in chosen]
    keyed = distinct.select("id", F.posexplode(F.array(*keys)).alias("part", "key"))
    shared = keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own_walk = F.substring("code", F.floor(F.col("part") / bands).cast("int") * SAMPLES + 1, F.lit(SAMPLES))
    rows = keyed.join(shared, ["part", "key"], "left_semi").join(distinct, "id").select("id", own_walk.alias("code"), F.lit(True).alias("own"), "part", "key")
    roots = groups(links_in_buckets(staged(rows), partial(_alike, least=least))).withColumnRenamed("id", "linked")
    return distinct.join(roots, distinct["id"] == roots["linked"], "left").select("code", F.coalesce("root", "id").alias("group"))


def _grouped(rows: DataFrame, code: Column, walks: int) -> DataFrame:
    """``rows`` with the ``group`` of their fingerprints; rows without doc_id count as one document."""
    found = alike_groups(rows.select(F.coalesce("doc_id", F.lit(FIRST)).alias("id"), code.alias("code")), walks=walks)
    named = found.select(F.col("code").alias("found"), F.nullif("group", F.lit(FIRST)).alias("group"))
    return rows.join(named, code == F.col("found")).drop("found")


def alike_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group``: documents whose fingerprints are alike share a group, named by its smallest doc_id.

    Each text has a fingerprint from each of several independent walks, and
    one walk on which two texts are alike is enough.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"".join(p) for texts in _sliced([t or "" for t in batch.column("text").to_pylist()]) for p in zip(*(fingerprints(texts, w) for w in range(WALKS)), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "code"])

    coded = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(prints, "doc_id long, code binary"))
    return _grouped(coded, F.col("code"), WALKS).select("doc_id", "group")


def grouped_fingerprints(docs: DataFrame) -> DataFrame:
    """:func:`edited_fingerprints` with ``group``: the smallest doc_id among the documents of like fingerprints."""
    return _grouped(staged(edited_fingerprints(docs)), F.unhex("fingerprint"), 1)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and the groups of alike documents."""
    return grouped_fingerprints(spark.read.parquet(f"{tables}/documents.parquet"))
