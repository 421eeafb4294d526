"""Array helpers for the text operators: hashing whole Arrow batches of texts, and packing columns for a shuffle.

Texts are treated as one run of bytes with document borders, so the cost of a
batch does not depend on how many documents it holds.  Hashes are polynomials
over 64-bit integers; they route and pre-select, and each operator says where
it compares the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at a time, so that intermediate arrays stay small.
BLOCK_BYTES = 1 << 18
#: Bytes of text whose results are packed together.
BATCH_BYTES = 1 << 22


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values.astype(np.uint64) + np.uint64(BASE)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(256))
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII characters other than letters and digits.
NO_LETTER = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_powers = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes as one array, and where each text begins (one entry more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about ``size`` bytes, or one longer document."""
    low, last = 0, len(offsets) - 1
    while low < last:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, last)
        low = high


def regrouped(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or one longer text."""
    waiting, held = [], 0
    for batch in batches:
        _, offsets = text_bytes(batch[column])
        for low, high in blocks(offsets, size):
            waiting.append(batch.slice(low, high - low))
            held += int(offsets[high] - offsets[low])
            if held >= size // 2:
                yield pa.concat_batches(waiting)
                waiting, held = [], 0
                pa.default_memory_pool().release_unused()
    if waiting:
        yield pa.concat_batches(waiting)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, between: np.ndarray = SPACE) -> tuple[np.ndarray, ...]:
    """Words split at the bytes marked in ``between``: their starts, ends and hashes, and the index of each document's first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = between[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts, ends = ~space, ~space
    starts[1:] &= space[:-1] | border[1:-1]
    ends[:-1] &= space[1:] | border[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values = BYTE_VALUES[LOWER_ASCII[data] if lower else data]
    values *= powers(BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts]
    return starts, ends, mix(hashes), np.searchsorted(starts, offsets)


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of every ``length`` consecutive symbols."""
    if len(symbols) < length:
        return np.zeros(0, np.uint64)
    part, width, out, done = symbols, 1, None, 0
    while True:
        if length & width:
            if out is None:
                out = part
            else:
                out = out[: len(out) - width] * np.uint64(pow(BASE, width, 1 << 64)) + part[done : done + len(out) - width]
            done += width
        if 2 * width > length:
            return out
        part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
        width *= 2


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in an array whose equal values stand together."""
    if not len(values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def smallest_of_equals(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the smallest value among rows with the same key."""
    if not len(keys):
        return values
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    least = np.minimum.reduceat(values[order], starts)
    out = np.empty_like(values)
    out[order] = np.repeat(least, np.diff(np.append(starts, len(keys))))
    return out


def to_blob(values: np.ndarray) -> bytes:
    """An array's bytes with equal places together, which compresses well when most values are small."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_blobs(column: pa.ChunkedArray, dtype) -> np.ndarray:
    """The arrays that :func:`to_blob` wrote, one after the other."""
    width = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x.as_buffer(), np.uint8).reshape(width, -1).T for x in column]
    return np.ascontiguousarray(np.concatenate(parts)).view(dtype)[:, 0] if parts else np.zeros(0, dtype)
