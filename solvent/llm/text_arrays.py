"""Texts of an Arrow batch as flat numpy arrays: words, lines and their hashes.

A text column already lies in memory as one UTF-8 buffer with offsets. The helpers here
find words and hash them over that buffer at once, without a Python object per word.
A word is a run of characters other than the space and U+0009 to U+000D; those are single
bytes in UTF-8 that never occur inside another character, so bytes give the same words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_C = ctypes.CDLL(None)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def give_back_memory() -> None:
    """Return freed memory to the system: workers outlive their tasks, and all of an executor's share its limit."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C, "malloc_trim"):  # in the GNU library, which otherwise keeps it
        _C.malloc_trim(0)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64; those that a chunk needs are kept between calls."""
    if len(_powers[base]) >= n:
        return _powers[base][:n]
    values = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
    values[0] = 1
    values = np.multiply.accumulate(values)
    _powers[base] = values if len(values) == CHUNK_BYTES + 1 else _powers[base]
    return values[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about chunk_bytes each.

    Yields (first row, end row, bytes, offsets of the rows in those bytes and their end).
    A null counts as an empty text; a longer row makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        end = min(end, len(texts), row + 65536)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    give_back_memory()


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True that do not cross a row: their starts, ends, and how many each row has."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if fold_case else _BYTE_CODES)[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each row."""
    starts, ends, counts = spans(~IS_SPACE[data], offsets)
    return hash_spans(data, starts, ends, fold_case), counts


def windows(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of `length` neighbouring hashes, by doubling; shorter input gives none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    base = _BASE + 2 * seed
    total, done = np.zeros(n, np.uint64), 0
    power, size, run = base, 1, hashes
    while True:
        if length & size:
            total = total * np.uint64(power) + run[done : done + n]
            done += size
        if size * 2 > length:
            return mix(total)
        run = run[:-size] * np.uint64(power) + run[size:]
        power, size = power * power % (1 << 64), size * 2


def starts_of_windows(counts: np.ndarray, length: int) -> np.ndarray:
    """Whether a window of `length` words that starts at each word stays within its row."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(int(counts.sum()))
    return left >= length


def without_words(data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts of a chunk without the chosen words; each goes with the white space behind it."""
    starts, _, counts = spans(~IS_SPACE[data], offsets)
    until = np.minimum(np.append(starts[1:], len(data))[: len(starts)], np.repeat(offsets[1:], counts))
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, starts[gone], 1)
    np.add.at(edge, until[gone], -1)
    keep = np.cumsum(edge[:-1], dtype=np.int8) == 0
    ends = np.concatenate(([0], np.cumsum(keep)))[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))
