"""Arrow record batches as NumPy arrays: text bytes, row slices, word hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier and its inverse modulo 2**64, for rolling hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after another, and each row's offset; null is empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges that cover all rows, each of about ``size`` bytes or of one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def text_slices(batches: Iterator[pa.RecordBatch], name: str, size: int = 2_000_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches cut into slices of about ``size`` bytes of the text column ``name``, with its bytes and offsets."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(name))
        for low, high in slices(offsets, size):
            yield batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Rolling:
    """Hashes of any byte range of ``data``, from prefix sums modulo 2**64."""

    def __init__(self, data: np.ndarray):
        power = np.full(len(data) + 1, BASE, np.uint64)
        power[0] = 1
        np.cumprod(power, out=power)
        self.inverse = np.full(len(data) + 1, BASE_INVERSE, np.uint64)
        self.inverse[0] = 1
        np.cumprod(self.inverse, out=self.inverse)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(7)) * power[:-1], out=self.prefix[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position on."""
        if len(self.prefix) <= size:
            return np.zeros(0, np.uint64)
        return mixed((self.prefix[size:] - self.prefix[:-size]) * self.inverse[: len(self.prefix) - size])


SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (bytes between white space) and its row."""
    inside = ~SPACE[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    cuts = offsets[1:][(offsets[1:] > 0)] - 1
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1
