"""Words of a text column as 64-bit hashes, computed over Arrow buffers.

A word is a run of characters without white space (``[^\\x20\\x09-\\x0D]+``).
The hashes depend on the word alone, so every task of a job agrees on them.
Two different words share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_NOT_LETTER = np.ones(256, bool)
_NOT_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _BYTES.copy()
_LOWERED[0x41:0x5B] = _BYTES[0x61:0x7B]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of some consecutive rows: row ``first + i`` has words ``rows[i]:rows[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``, the rows' joined UTF-8 text,
    in which row ``first + i`` begins at ``bytes_at[i]``.
    """

    first: int
    rows: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bytes_at: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``values[start:end]`` of 64-bit values, equal for equal runs."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and joined UTF-8 bytes of a text column; a null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def words(column: pa.Array, lower: bool = False, letters_only: bool = False) -> Iterator[Words]:
    """Split a text column into words, about a megabyte of whole rows at a time.

    ``lower`` hashes A-Z like a-z. ``letters_only`` also ends words at ASCII characters
    that are neither letters nor digits.
    """
    if not len(column):
        return
    offsets, joined = text_buffers(column)
    separators, table = _NOT_LETTER if letters_only else _WHITE, _LOWERED if lower else _BYTES
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(column))
        at = offsets[first : last + 1] - offsets[first]
        data = joined[offsets[first] : offsets[last]]
        inside = ~separators[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        full = at[:-1] < at[1:]
        begins[at[:-1][full]] = inside[at[:-1][full]]
        stops[at[1:][full] - 1] = inside[at[1:][full] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Words(first, np.searchsorted(starts, at), spans_hash(table[data], starts, ends), starts, ends, data, at)
        first = last


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; the whole sequence as one if it is shorter."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[k : len(hashes) - size + 1 + k]
    return mix(total + np.uint64(size))
