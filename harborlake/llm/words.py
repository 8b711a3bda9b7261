"""Vectorised word and shingle hashing of Arrow string batches.

Words are runs of bytes other than ASCII white space.  A polynomial prefix sum
over the batch's bytes gives every word's 64-bit hash by one subtraction, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20
_U = np.uint64
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= size:
        up = np.full(max(size + 1, CHUNK_BYTES + 1), BASE, np.uint64)
        down = np.full(len(up), pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def byte_chunks(texts: pa.Array, chunk: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, text offsets) for runs of whole texts of about ``chunk`` bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk, "right")) - 1)
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's range in that list."""
    gap = _SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = edge[:-1].copy()
    before[1:] |= gap[:-1]
    after = edge[1:].copy()
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + _U(1)) * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, each text's range of words) chunk by chunk."""
    for first, data, offsets in byte_chunks(texts):
        data = _LOWER[data] if lower else data
        starts, ends, ranges = word_spans(data, offsets)
        yield first, span_hashes(data, starts, ends), ranges


def shingles(hashes: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and each text's range of them.

    A text with fewer words has one shingle of all of them; without words, none.
    """
    counts = np.diff(ranges)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_ranges = np.concatenate([[0], np.cumsum(per_text)])
    first = np.repeat(ranges[:-1] - out_ranges[:-1], per_text) + np.arange(out_ranges[-1])
    last = np.repeat(ranges[1:], per_text)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        inside = at < last
        total = total * _U(BASE) + np.where(inside, hashes[np.minimum(at, max(len(hashes) - 1, 0))], _U(k)) \
            if len(hashes) else total
    return mix(total), out_ranges


def sequence_keys(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each text's word sequence."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(ranges[:-1], np.diff(ranges)).astype(np.uint64)
    keys = []
    for salt in (0x51ED270B, 0x2545F4914F6CDD1D):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ mix(place + _U(salt))))])
        keys.append(total[ranges[1:]] - total[ranges[:-1]])
    return keys[0], keys[1]
