"""Token ids in binary files of patched frame-of-reference blocks.

A file holds whole documents, in order. All numbers are little-endian:

    "PFOR", then as 64-bit integers: documents, ids, blocks
    per document: doc_id (64 bits), whether it has one (8), its number of ids (64)
    per block: where it starts in the body (64), smallest id (32), bit width (8), exceptions (16)
    body, per block: 256 ids less the smallest, packed at the block's width;
    then its exceptions: their places (8 bits each) and their values less the smallest (32 each)

A block's width fits 90 % of its ids; the others are its exceptions. The last
block is filled up with its last id. The block starts let a reader decode any
range of ids without the blocks before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.operators.ranges import FIRST, key_bounds, part_count, part_of
from gradewise.llm.tokens import encoded, tokenizer_file
from gradewise.session import checkpoint_dir, staged

BLOCK = 256
FITS = 0.9
#: Ids after which a task begins another file.
FILE_IDS = 4_000_000
BLOCK_INDEX = np.dtype([("start", "<u8"), ("low", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
DOCUMENT_INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("ids", "<u8")])


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The block index and the body for 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    index = np.zeros(blocks, BLOCK_INDEX)
    if not blocks:
        return index, b""
    values = np.concatenate([ids, np.full(blocks * BLOCK - len(ids), ids[-1], np.uint32)]).astype("<u4").reshape(blocks, BLOCK)
    index["low"] = values.min(axis=1)
    values -= index["low"][:, None]
    at = int(FITS * (BLOCK - 1))
    index["width"] = np.ceil(np.log2(np.partition(values, at, axis=1)[:, at] + 1.0))
    odd = (values.astype(np.uint64) >> index["width"][:, None].astype(np.uint64)) > 0
    index["exceptions"] = odd.sum(axis=1)
    sizes = index["width"].astype(np.int64) * (BLOCK // 8) + index["exceptions"].astype(np.int64) * 5
    index["start"] = np.cumsum(sizes) - sizes
    body = np.zeros(int(sizes.sum()), np.uint8)
    starts = index["start"].astype(np.int64)
    for width in np.unique(index["width"]):
        for rows in np.array_split(own := np.flatnonzero(index["width"] == width), -(-len(own) // 1024)):
            low_bytes = values[rows].view(np.uint8).reshape(len(rows), BLOCK, 4)[:, :, : -(-int(width) // 8)]
            bits = np.unpackbits(low_bytes, axis=2, bitorder="little")[:, :, :width]
            packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
            body[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    row, place, at, fours = _exceptions(index, np.nonzero(odd)[1])
    body[at] = place
    body[fours] = values[row, place].view(np.uint8).reshape(-1, 4)
    return index, body.tobytes()


def _exceptions(index: np.ndarray, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]:
    """For every exception its block, place in it, and where in the body its place and the four bytes of its value are."""
    counts = index["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(index)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = (index["start"].astype(np.int64) + index["width"].astype(np.int64) * (BLOCK // 8))[row]
    return row, places, begin + number, (begin + counts[row] + 4 * number)[:, None] + np.arange(4)


def unpack_blocks(index: np.ndarray, body: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of the blocks in ``index``; ``body`` is the file's whole body."""
    values = np.zeros((len(index), BLOCK), "<u4")
    starts = index["start"].astype(np.int64)
    for width in np.unique(index["width"]):
        size = int(width) * BLOCK // 8
        for rows in np.array_split(own := np.flatnonzero(index["width"] == width), -(-len(own) // 1024)):
            packed = body[starts[rows][:, None] + np.arange(size)]
            bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
            whole = np.zeros((len(rows), BLOCK, 4), np.uint8)
            whole[:, :, : -(-int(width) // 8)] = np.packbits(bits, axis=2, bitorder="little")
            values[rows] = whole.reshape(len(rows), -1).view("<u4")
    row, _, at, fours = _exceptions(index)
    values[row, body[at]] = np.ascontiguousarray(body[fours]).view("<u4").ravel()
    return (values + index["low"][:, None]).ravel()[:count]


def file_bytes(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """One file for these documents."""
    docs = np.zeros(len(ids), DOCUMENT_INDEX)
    docs["doc_id"], docs["has_id"] = [d or 0 for d in doc_ids], [d is not None for d in doc_ids]
    docs["ids"] = [len(i) // 4 for i in ids]
    every = np.frombuffer(b"".join(ids), "<u4")
    index, body = pack_blocks(every)
    return b"PFOR" + np.array([len(docs), len(every), len(index)], "<u8").tobytes() + docs.tobytes() + index.tobytes() + body


def documents_of(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """The doc_ids of a file, where each document's ids start and end, and all ids."""
    if content[:4] != b"PFOR":
        raise ValueError("not a token file")
    documents, count, blocks = np.frombuffer(content, "<u8", 3, 4).tolist()
    docs = np.frombuffer(content, DOCUMENT_INDEX, documents, at := 28)
    index = np.frombuffer(content, BLOCK_INDEX, blocks, at := at + docs.nbytes)
    ids = unpack_blocks(index, np.frombuffer(content, np.uint8, -1, at + index.nbytes) if blocks else np.zeros(0, np.uint8), count)
    return [d if known else None for d, known in zip(docs["doc_id"].tolist(), docs["has_id"], strict=True)], np.concatenate([[0], np.cumsum(docs["ids"].astype(np.int64))]), ids


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if colon and scheme == "file" else path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every text and write the ids to new files in ``folder``, in ascending doc_id order.

    Returns one row per file: ``part`` and ``number`` (their order), ``path``,
    ``ids``. Each document ends with id 0; null text is empty text. Rows
    without doc_id come first; rows of one doc_id are ordered by text. A task
    that is repeated writes files of new names, and only those of the attempt
    that counted are returned. ``folder`` must be reachable by all executors.
    """
    parts = part_count(docs)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST)).alias("place"))
    keyed = keyed.withColumn("part", part_of(F.col("place"), key_bounds(keyed, "place", parts)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        held: tuple[list, list, list] = ([], [], [])
        number = size = 0

        def flush() -> pa.RecordBatch:
            path = f"{uuid.uuid4().hex}.pfor"
            with store.open_output_stream(f"{base}/{path}") as out:
                out.write(file_bytes(held[0], held[1]))
            row = [[held[2][0]], [number], [f"{folder.rstrip('/')}/{path}"], [size]]
            for column in held:
                column.clear()
            return pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.int32()), pa.array(row[2]), pa.array(row[3], pa.int64())], names=["part", "number", "path", "ids"])

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                for doc_id, ids, part in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text"), tokenizer), batch.column("part").to_pylist(), strict=True):
                    for column, value in zip(held, (doc_id, ids, part), strict=True):
                        column.append(value)
                    size += len(ids) // 4
                    if size >= FILE_IDS:
                        yield flush()
                        number, size = number + 1, 0
        if held[0]:
            yield flush()

    dealt = keyed.repartitionById(parts, F.col("part")).sortWithinPartitions("place", "text")
    return staged(dealt.select("doc_id", "text", "part").mapInArrow(write, "part int, number int, path string, ids long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (binary, 32 bits each) of every document."""
    # One row per file, so one task can add them up.
    placed = files.withColumn("start", F.sum("ids").over(Window.orderBy("part", "number")) - F.col("ids"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, name = _store(path)
                with store.open_input_stream(name) as file:
                    doc_ids, bounds, ids = documents_of(file.read())
                for low in range(0, len(doc_ids), 1000):
                    high = min(low + 1000, len(doc_ids))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[low:high], pa.int64()), pa.array(bounds[low:high] + start), pa.array([ids[a:b].tobytes() for a, b in zip(bounds[low:high], bounds[low + 1 : high + 1], strict=True)], pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    return placed.select("path", "start").repartition(part_count(files)).mapInArrow(read, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of all documents to token files, read them back, and describe each document's ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    files = write_token_files(docs, f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}", tokenizer_file())
    return read_token_files(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
