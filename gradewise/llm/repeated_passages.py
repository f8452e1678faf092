"""Remove passages that an earlier document already has, found by anchors of smallest hash.

A passage of ``SPAN`` bytes is repeated if the same bytes also start somewhere
in a document with a smaller doc_id. No suffixes are sorted; texts are compared
only around their anchors:

0. Whole copies of an earlier document go at once.
1. Every other document is represented by its anchors, the q-grams whose hash
   is smallest among those in some passage around them. Equal passages have
   equal anchors at equal places, so repeated ones meet in the group of their
   anchor's q-gram. Groups of one document are settled.
2. In the others, hashes of the text around the anchor are compared. Where the
   whole surroundings are equal, all but the first document's are repeated at
   once.
3. Where surroundings differ, the hashes of each passage that holds the anchor
   are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.batches import Rolling, mixed, text_bytes, text_slices
from gradewise.operators.ranges import part_count

SPAN, GRAM = 50, 20
#: Places of an anchor in the passages that hold it.
PLACES = SPAN - GRAM + 1
LEAD = SPAN - GRAM
AROUND = LEAD + SPAN
#: First surroundings of one q-gram that a task holds; beyond, passages are compared in a shuffle of their own.
HELD = 50_000
#: Bytes of text, and anchors, that a task looks at together.
SLICE, ANCHORS = 500_000, 10_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``width`` values from every position on."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Position, row and q-gram hash of every anchor of these texts; and the smallest hash in each passage, by its start."""
    if len(data) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    grams = Rolling(data).grams(GRAM)
    low = _sliding(grams, PLACES, np.minimum)  # one for each passage, by its start
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(low)]
    low[np.arange(len(low)) + SPAN > ends] = 0  # reaches into the next text
    held = np.concatenate([np.zeros(PLACES - 1, np.uint64), low, np.zeros(PLACES - 1, np.uint64)])
    at = np.flatnonzero((_sliding(held, PLACES, np.maximum)[: len(grams)] == grams) & (grams > 0))
    return at, np.searchsorted(offsets, at, "right") - 1, grams[at], low


def _bucket(gram: np.ndarray) -> np.ndarray:
    """48 bits name a bucket; a few that share a name do no harm, and the rows pack better."""
    return gram >> np.uint64(16)


def _short(gram: np.ndarray) -> np.ndarray:
    """32 bits are enough to find a bucket among those of one document."""
    return (gram & 0xFFFFFFFF).astype(np.uint32).view(np.int32)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the texts in ``doc``, beside the other columns."""
    flat = (b.append_column("text", b.column("doc").field("text")) for b in batches)
    return text_slices(flat, "text", SLICE)


def _packed(place: np.ndarray, gram: np.ndarray) -> bytes:
    """Buckets in six bytes each, then the places byte by byte: their high bytes are alike and compress well."""
    return gram.view(np.uint8).reshape(-1, 8)[:, :6].tobytes() + place.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each place and bucket in the packs."""
    for batch in batches:
        for low in range(0, batch.num_rows, 100):
            places, grams = [], []
            for pack in batch.column("pack").slice(low, 100).to_pylist():
                n = len(pack) // 14
                gram = np.zeros((n, 8), np.uint8)
                gram[:, :6] = np.frombuffer(pack, np.uint8, 6 * n).reshape(n, 6)
                grams.append(gram.view(np.int64).ravel())
                places.append(np.ascontiguousarray(np.frombuffer(pack, np.uint8, 8 * n, 6 * n).reshape(8, n).T).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(places)), pa.array(np.concatenate(grams))], names=["place", "gram"])


def _document_grams(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """The buckets of every document, packed for each share of the buckets."""
    for part, data, offsets in _texts(batches):
        _, row, gram, _ = anchors(data, offsets)
        gram = _bucket(gram)
        keep = _listed(part.column("first"), part.column("key").to_numpy())[row]
        row, gram = row[keep], gram[keep]
        _, one = np.unique(mixed(gram + row.astype(np.uint64) * ODD), return_index=True)
        place, gram = part.column("place").fill_null(0).to_numpy()[row[one]], gram[one]
        share = (gram % np.uint64(shares)).astype(np.int32)
        order = np.lexsort((place, share))
        place, gram, share = place[order], gram[order], share[order]
        found, begin = np.unique(share, return_index=True)
        packs = [_packed(place[a:b], gram[a:b]) for a, b in zip(begin, [*begin[1:], len(share)], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(packs, pa.binary())], names=["share", "pack"])


def _listed(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in its row's list; a null list is empty."""
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
    found = np.zeros(len(lists), bool)
    found[row[lists.flatten().to_numpy() == values[row]]] = True
    return found


def _shared_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, sorted by gram, whose gram has other documents too."""
    last: tuple[int, int] | None = None  # a gram of one document so far
    shared: int | None = None  # the last gram, if it has two documents
    for batch in batches:
        if not batch.num_rows:
            continue
        place, gram = (batch.column(i).to_numpy() for i in range(2))
        if last:
            place, gram = (np.concatenate([[value], column]) for value, column in zip(last, (place, gram), strict=True))
        starts = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(gram)]]))
        several = np.minimum.reduceat(place, starts) != np.maximum.reduceat(place, starts)
        several[0] |= shared == gram[0]
        last = None if several[-1] else (int(place[-1]), int(gram[-1]))
        shared = int(gram[-1]) if several[-1] else None
        kept = np.repeat(several, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(place[kept]), pa.array(_short(gram[kept]))], names=["place", "gram"])


def _reach(at: np.ndarray, gram: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far the passages that chose each anchor reach before it and from it on. They are neighbours."""
    lead, tail = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for some in (slice(i, i + ANCHORS) for i in range(0, len(at), ANCHORS)):
        start = at[some, None] + np.arange(-LEAD, 1)[None]
        chose = (start >= 0) & (start < len(low))
        chose[chose] = low[start[chose]] == np.broadcast_to(gram[some, None], chose.shape)[chose]
        lead[some], tail[some] = LEAD - chose.argmax(axis=1), SPAN - chose[:, ::-1].argmax(axis=1)
    return lead, tail


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors in shared buckets, with the text around them.

    Where several documents at hand have the same surroundings, only the first
    one's are sent on. The others' are repeated, and have no ``gram``. So few
    rows of a passage that very many documents share meet in one task.
    """
    for part, data, offsets in _texts(b.filter(b.column("grams").is_valid()) for b in batches):
        at, row, full, low = anchors(data, offsets)
        gram = _bucket(full)
        grams = part.column("grams")
        own = np.repeat(np.arange(len(grams)), grams.value_lengths().to_numpy()).astype(np.uint64)
        shared = mixed(grams.flatten().to_numpy().view(np.uint32) + own * ODD)
        kept = np.isin(mixed(_short(gram.view(np.int64)).view(np.uint32) + row.astype(np.uint64) * ODD), shared)
        at, row, gram = at[kept], row[kept], full[kept]
        if not len(at):
            continue
        lead, tail = _reach(at, gram, low)
        place, key = (part.column(name).to_numpy()[row] for name in ("place", "key"))
        lies = (at - offsets[row]) << 16 | lead << 8 | tail
        _, of = np.unique(mixed(Rolling(data).ranges(at - lead, at + tail) + (lead * 64 + tail).astype(np.uint64) * ODD), return_inverse=True)
        first = np.full(of.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, of, place)
        later = place > first[of]

        def sent(some: np.ndarray, grams: pa.Array, around: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(place[some]), pa.array(key[some]), grams, pa.array(lies[some]), around], names=["place", "key", "gram", "lies", "around"])

        settled = np.flatnonzero(later & (lead + tail >= SPAN))
        yield sent(settled, pa.nulls(len(settled), pa.int64()), pa.nulls(len(settled), pa.binary()))
        column = np.arange(AROUND)[None] - LEAD
        rest = np.flatnonzero(~later)
        for some in (rest[i : i + ANCHORS] for i in range(0, len(rest), ANCHORS)):
            # The q-gram itself stays out: its hash says the same in fewer bytes.
            there = (column >= -lead[some, None]) & (column < tail[some, None]) & ((column < 0) | (column >= GRAM))
            around = np.where(there, data[np.clip(at[some, None] + column, 0, len(data) - 1)], 0).astype(np.uint8)
            ends = np.arange(0, AROUND * (len(some) + 1), AROUND, dtype=np.int32)
            yield sent(some, _longs(gram[some]), pa.Array.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(around.tobytes())]))


def _passages(gram: np.ndarray, lead: np.ndarray, tail: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and each number of bytes before it: the passage's hash, and whether the text has it."""
    before = np.arange(PLACES)
    starts = np.arange(len(gram))[:, None] * AROUND + LEAD - before[None]
    hashes = Rolling(around.ravel()).ranges(starts, starts + SPAN)
    return mixed(hashes + gram[:, None] * ODD + before[None].astype(np.uint64)), (before[None] <= lead[:, None]) & (SPAN - before[None] <= tail[:, None])


def _refined(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[pa.RecordBatch]:
    """Repeated ranges, from anchors sorted by gram and document; ``passage`` is set where another shuffle has to decide."""
    old = None  # first surroundings of the last gram
    crowded: int | None = None  # the last gram, if it has more of them than are held

    def ranges(place, key, start, end, passage=None) -> pa.RecordBatch:
        passages = pa.nulls(len(place), pa.int64()) if passage is None else _longs(passage)
        return pa.RecordBatch.from_arrays([pa.array(place), pa.array(key), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), passages], names=["place", "key", "start", "end", "passage"])

    def undecided(rows: list[np.ndarray]) -> pa.RecordBatch:
        place, key, gram, at, lead, tail, around = rows
        passage, there = _passages(gram, lead, tail, around)
        row, before = np.nonzero(there)
        return ranges(place[row], key[row], at[row] - before, at[row] - before + SPAN, passage[row, before])

    for whole in batches:
        if whole.column("gram").null_count:
            done = whole.filter(whole.column("gram").is_null())
            place, key, lies = (done.column(name).to_numpy() for name in ("place", "key", "lies"))
            yield ranges(place, key, (lies >> 16) - (lies >> 8 & 255), (lies >> 16) + (lies & 255))
            whole = whole.filter(whole.column("gram").is_valid())
        for low in range(0, whole.num_rows, ANCHORS):
            batch = whole.slice(low, ANCHORS)
            *rows, lies = (batch.column(i).to_numpy() for i in range(4))
            rows[2] = rows[2].view(np.uint64)
            rows += [lies >> 16, lies >> 8 & 255, lies & 255]  # the anchor's position, and the bytes before and from there
            rows.append(text_bytes(batch.column("around"))[0].reshape(-1, AROUND))
            if crowded is not None:
                own = rows[2] == crowded
                if own.any():
                    yield undecided([c[own] for c in rows])
                    rows = [c[~own] for c in rows]
                    if not len(rows[0]):
                        continue
                crowded = None
            new = np.ones(len(rows[0]), bool)
            if old is not None:
                new = np.concatenate([np.zeros(len(old[0]), bool), new])
                rows = [np.concatenate(pair) for pair in zip(old, rows, strict=True)]
            place, key, gram, at, lead, tail, around = rows
            n = len(gram)
            line = np.arange(n) * AROUND
            same = mixed(Rolling(around.ravel()).ranges(line, line + AROUND) + gram * ODD + (lead * 64 + tail).astype(np.uint64))
            _, first, of = np.unique(same, return_index=True, return_inverse=True)
            later = place > place[first[of]]
            out = later & new & (lead + tail >= SPAN)
            yield ranges(place[out], key[out], at[out] - lead[out], at[out] + tail[out])
            # Refine further the first of each surroundings, if its bucket has several.
            leaders, at_leader = np.unique(gram[first], return_counts=True)
            several = leaders[at_leader > 1]
            rest = np.flatnonzero(~later & np.isin(gram, several))
            if len(rest):
                passage, there = _passages(gram[rest], lead[rest], tail[rest], around[rest])
                passage[~there] = 0
                _, one, of = np.unique(passage, return_index=True, return_inverse=True)
                found = there & (place[rest][:, None] > place[rest][one // PLACES][of.reshape(passage.shape)]) & new[rest][:, None]
                edge = np.diff(found, axis=1, prepend=False, append=False)
                row, before = (c.reshape(-1, 2) for c in np.nonzero(edge))  # where each run of passages begins and ends
                row = rest[row[:, 0]]
                yield ranges(place[row], key[row], at[row] - before[:, 1] + 1, at[row] - before[:, 0] + SPAN)
            last = np.sort(first[gram[first] == gram[-1]])
            old = [c[last] for c in rows]
            if len(last) > held:
                yield undecided(old)
                crowded, old = gram[-1], None


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges already found, and those whose passage, in order of documents, is not its first."""
    last, owner = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        open_ = ~batch.column("passage").is_null().to_numpy(zero_copy_only=False)
        kept = ~open_
        at = np.flatnonzero(open_)
        if len(at):
            passage, place = batch.column("passage").fill_null(0).to_numpy()[at], batch.column("place").to_numpy()[at]
            starts = np.concatenate([[True], passage[1:] != passage[:-1]])
            first = place[np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))]
            if last == passage[0]:
                first[: int(np.argmax(passage != last)) if (passage != last).any() else len(at)] = owner
            kept[at] = place > first
            last, owner = passage[-1], first[-1]
        yield batch.select(["place", "key", "start", "end"]).filter(pa.array(kept))


def repeated_ranges(docs: DataFrame, held: int = HELD) -> DataFrame:
    """For each ``place``, a list of ``key``, ``start`` and ``end``: the byte ranges to remove from its text.

    ``docs`` has ``doc``, a struct with the text, ``place`` (its doc_id) and
    ``key`` (a hash of the text, which tells rows of one doc_id apart). An
    entry that starts at -1 says that no earlier document has the same text;
    without one, the whole text is a copy.
    """
    shares = part_count(docs)
    texts = docs.where("place is not null").groupBy("key", F.octet_length("doc.text").alias("size")).agg(F.min("place").alias("place"))
    firsts = texts.groupBy("place").agg(F.collect_set("key").alias("first"))
    grams = docs.join(firsts, "place", "left").select("doc", "place", "key", "first").mapInArrow(partial(_document_grams, shares=shares), "share int, pack binary")
    dealt = grams.repartitionById(shares, F.col("share")).select("pack").mapInArrow(_unpacked, "place long, gram long")
    shared = dealt.sortWithinPartitions("gram").mapInArrow(_shared_grams, "place long, gram int")
    lists = shared.groupBy("place").agg(F.collect_set("gram").alias("grams"))
    columns = "place long, key long, gram long, lies long, around binary"
    around = docs.join(lists, "place", "left").select("doc", "place", "key", "grams").mapInArrow(_surroundings, columns)
    ranges = "place long, key long, start int, end int"
    refined = around.repartition(F.coalesce("gram", F.xxhash64("place", "lies"))).sortWithinPartitions("gram", "place").mapInArrow(partial(_refined, held=held), f"{ranges}, passage long")
    open_last = refined.repartition(F.coalesce("passage", F.xxhash64("place"))).sortWithinPartitions("passage", "place")
    settled = open_last.select("place", "key", "start", "end", "passage").mapInArrow(_settled, ranges)
    marks = texts.select("place", "key", F.lit(-1).alias("start"), F.lit(-1).alias("end"))
    return settled.union(marks).groupBy("place").agg(F.collect_list(F.struct("key", "start", "end")).alias("ranges"))


def _staying(part: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    """Which bytes of these texts stay."""
    ranges, keys = part.column("ranges"), part.column("key").to_numpy()
    row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy())
    entry = ranges.flatten()
    key, start, end = (entry.field(i).to_numpy() for i in range(3))
    own = key == keys[row]
    copy = part.column("place").is_valid().to_numpy(zero_copy_only=False) & (np.diff(offsets) >= SPAN)
    copy[row[own & (start < 0)]] = False
    found = own & (start >= 0)
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, offsets[row[found]] + start[found], 1)
    np.add.at(change, offsets[row[found]] + end[found], -1)
    np.add.at(change, offsets[:-1][copy], 1)
    np.add.at(change, offsets[1:][copy], -1)
    return np.cumsum(change[:-1]) == 0


def _cut(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in _texts(batches):
        stays = _staying(part, offsets)
        ends = np.concatenate([[0], np.cumsum(stays)])[offsets]
        begins = ~stays & np.concatenate([[True], stays[:-1]])[: len(stays)]
        first = offsets[:-1][np.diff(offsets) > 0]
        begins[first] = ~stays[first]
        spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
        kept = data[stays].tobytes()
        texts = [kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        doc, size = part.column("doc"), np.diff(offsets)
        counts = [pa.array(c.astype(np.int64)) for c in (size, size - np.diff(ends), spans)]
        if whole:
            before = part.column("text").to_pylist()
            new = pa.array([b if len(t) == n else t.decode(errors="ignore") for b, t, n in zip(before, texts, size, strict=True)], pa.string())
            fields = [new if f.name == "text" else doc.field(f.name) for f in doc.type]
            yield pa.RecordBatch.from_arrays([pa.StructArray.from_arrays(fields, names=[f.name for f in doc.type]), *counts], names=["doc", "n_bytes", "n_removed", "n_spans"])
        else:
            digests = pa.array([sha256(t).hexdigest() for t in texts], pa.string())
            yield pa.RecordBatch.from_arrays([doc.field("doc_id"), *counts, digests], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_ranges(docs: DataFrame, held: int) -> DataFrame:
    named = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("place"), F.xxhash64("text").alias("key"))
    return named.join(repeated_ranges(named, held), "place", "left").select("doc", "place", "key", "ranges")


def removed_passages(docs: DataFrame, held: int = HELD) -> DataFrame:
    """What is removed from every row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte in a passage of 50 bytes that also starts in a document with a
    smaller doc_id is removed; runs of them are spans. Null text is empty. A
    row without doc_id stays whole and is no earlier document for others;
    rows of one doc_id do not count against each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_ranges(rows, held).mapInArrow(partial(_cut, whole=False), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, held: int = HELD) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; a character that loses some of its bytes goes whole."""
    kind = docs.select(F.struct("*").alias("doc")).schema["doc"].dataType.simpleString()
    return _with_ranges(docs, held).mapInArrow(partial(_cut, whole=True), f"doc {kind}, n_bytes long, n_removed long, n_spans long").select("doc.*")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses when passages of earlier documents are removed."""
    return removed_passages(spark.read.parquet(f"{tables}/documents.parquet"))
