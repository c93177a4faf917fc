"""Words of whole Arrow text columns as numpy arrays of spans and 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on every text of a chunk at once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_LONG_SPAN = 512


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a column (eight spare zeros at the end) and the texts' offsets; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    data = np.zeros(last - first + 8, np.uint8)
    if last > first:
        data[:-8] = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    return (LOWER[data] if lower else data), (offsets - first if len(texts) else np.zeros(1, np.int64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``data[start:end]``; ``data`` has eight spare bytes at its end."""
    size = end - start
    at = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    h = mix((at[start] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    more, done = np.flatnonzero((size > 8) & (size <= _LONG_SPAN)), 8
    while len(more):
        rest = size[more] - done
        h[more] = mix(h[more] * np.uint64(31) + (at[start[more] + done] & _KEEP[np.minimum(rest, 8)]))
        more, done = more[rest > 8], done + 8
    for i in np.flatnonzero(size > _LONG_SPAN):
        h[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest(), "little")
    return h


@dataclass
class Words:
    """Words of a chunk of texts, in order: byte spans, the text each belongs to, hash; first word of each text."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts, lower)
    n = len(data) - 8
    space = SPACE[data[:n]]
    before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
    before[1:] = after[:n] = space
    before[offsets] = True
    start = np.flatnonzero(before[:n] & ~space)
    after = after[1:]
    after[offsets[offsets > 0] - 1] = True
    end = np.flatnonzero(after & ~space) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, doc, first, hash_spans(data, start, end))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one text."""
    n = max(0, len(words.start) - size + 1)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:]) if n else np.zeros(0, np.int64)
    h = np.full(len(at), size, np.uint64)
    for i in range(size):
        h = mix(h * np.uint64(31) + words.hash[at + i])
    return h, at


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out
