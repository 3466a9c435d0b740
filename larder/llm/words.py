"""Word and shingle hashes of whole Arrow text columns, computed with numpy on the UTF-8 bytes.

Words are maximal runs of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. All hashes are 64-bit and the same in every process, so hashes made on different executors can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 512
_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """n fixed pseudo-random 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 20)) * np.uint64(0x9E3779B97F4A7C15))


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODE = seeds(256)[_LOWER]
_PLACE = seeds(16, salt=1) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    grow = lambda b: np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]))
    return grow(_BASE), grow(inverse)


class Words(NamedTuple):
    """The words of several texts: one entry per word, plus where each text's words begin."""

    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # for text i, its words are first[i]:first[i + 1]
    text_start: np.ndarray  # for text i, its bytes are text_start[i]:text_start[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Sums s and factors f: (s[b] - s[a]) * f[a] identifies the bytes a to b; A-Z and a-z count as equal."""
        power, inverse = _powers(1 << max(20, int(len(self.data)).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[self.data] * power[: len(self.data)], out=sums[1:])
        return sums, inverse

    def hashes(self) -> np.ndarray:
        """One hash per word; A-Z and a-z count as equal."""
        sums, inverse = self.prefix_sums()
        return mix((sums[self.end] - sums[self.start]) * inverse[self.start])


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into consecutive pieces of at most max_bytes (but a longer text stays whole), with their offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = min(at + SLICE_TEXTS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1))
        yield at, texts[at:to]
        at = to


def split_words(texts: pa.Array) -> Words:
    """Find the words of a large_string column without nulls."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1][np.diff(bounds) > 0]
    starts[filled] |= inside[filled]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    ends[last] |= inside[last]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds), bounds)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `size` words; a shorter text is one run by itself."""
    n = len(hashes)
    total = np.full(max(n - size + 1, 0), np.uint64(size), np.uint64)
    for k in range(size):
        total += hashes[k : k + len(total)] * _PLACE[k]
    runs = mix(total)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            found.append(mix(np.uint64(b - a) + (hashes[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
