"""Hashed word shingles of many texts at once, with numpy.

Words are runs of characters other than the six ASCII white-space characters,
after lower-casing A to Z. A shingle is ``n`` successive words; a text with
fewer words is one shingle as a whole, a text without words has none. Shingles
are compared by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20260301))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for ``size`` places at least."""
    if not _powers or next(iter(_powers)) < size:
        length = 1 << max(16, (size - 1).bit_length())
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.ones(length, np.uint64)
            filled = 1
            while filled < length:
                np.multiply(table[:filled], np.uint64(pow(base, filled, 1 << 64)), out=table[filled : 2 * filled])
                filled *= 2
            tables.append(table)
        _powers.clear()
        _powers[length] = (tables[0], tables[1])
    return next(iter(_powers.values()))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the end of the last)."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in order, and the first word's number for each text."""
    data, offsets = utf8(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[0] = edge[-1] = True
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    words = inside[cuts[:-1]]
    starts, ends = cuts[:-1][words], cuts[1:][words]
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * power[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    count = max(0, len(words) - n + 1)
    rolled = np.zeros(count, np.uint64)
    for place in range(n):
        rolled += words[place : place + count] * _PLACE[place]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= n:
            values = np.sort(rolled[start : end - n + 1])
            keep = np.ones(len(values), bool)
            np.not_equal(values[1:], values[:-1], out=keep[1:])
            sets.append(values[keep])
        elif end > start:
            short = words[start:end] * _PLACE[: end - start]
            sets.append(mix(short.sum(dtype=np.uint64, keepdims=True) + _PLACE[end - start + n]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
