"""NumPy views of Arrow text columns: blocks of bounded size, words and their hashes.

Texts stay the UTF-8 bytes that Arrow delivers.  A batch is walked in blocks of
a few megabytes, so that the arrays with eight bytes per text byte stay small
whatever the batch size; only a single text longer than a block makes a larger one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_FOLD = np.uint64(32)
_WINDOW = np.uint64(0xC2B2AE3D27D4EB4F)


def return_memory() -> None:
    """Give memory that Arrow, NumPy and Python have freed back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it, and keeps much without
    if trim:
        trim(0)


def returning_memory(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The function over a task's batches, giving memory that is no longer used back after each.

    Python workers wait for further tasks, and would otherwise keep it from the executor.
    """

    def run(batches: Batches) -> Batches:
        return_memory()  # what the worker's last task left
        for batch in function(batches):
            yield batch
            del batch
            return_memory()
        return_memory()

    return run


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 bounds in them; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(bounds: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold up to ``size`` bytes together, one row at least."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield row, min(end, rows)
        row = min(end, rows)


def spread(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _FOLD)) * _SPREAD
    values = (values ^ (values >> _FOLD)) * _SPREAD
    return values ^ (values >> _FOLD)


class WordRule:
    """Which bytes belong to words, with A-Z read as a-z; the other bytes separate them."""

    def __init__(self, separators: bytes):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        lower = np.arange(256, dtype=np.uint64)
        lower[65:91] += np.uint64(32)
        self.values = spread((lower + np.uint64(1)) * _STEP)


#: Runs of anything but a space or the ASCII controls tab to carriage return.
SPACED = WordRule(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = WordRule(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Words of a block of texts: byte ranges, 64-bit hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        factor = int(_STEP)
        for k, x in enumerate((factor, pow(factor, -1, 1 << 64))):
            steps = np.full(size, np.uint64(x))
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def words(data: np.ndarray, bounds: np.ndarray, rule: WordRule) -> Words:
    """Find and hash every word of texts lying one after the other in ``data``.

    A word's hash is a polynomial of its lower-cased bytes, taken from running
    sums over the whole block, so no word is handled alone.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    inside = rule.inside[data]
    edge = np.zeros(n + 1, bool)
    edge[1:n] = inside[1:] != inside[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    kept = inside[start]
    start, end = start[kept], end[kept]
    power, inverse = _powers_up_to(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(rule.values[data] * power, out=total[1:])
    return Words(start, end, spread((total[end] - total[start]) * inverse[start]), np.searchsorted(start, bounds))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text."""
    count = len(found.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = found.hash[:count] + np.uint64(size)
    for k in range(1, size):
        total *= _WINDOW
        total += found.hash[k : k + count]
    fits = np.ones(len(found.hash), bool)
    for k in range(1, size):  # the last words of a text begin no window
        fits[np.maximum(found.bounds[1:] - k, found.bounds[:-1])[found.bounds[1:] > found.bounds[:-1]]] = False
    first = np.flatnonzero(fits[:count])
    return first, spread(total[first])
