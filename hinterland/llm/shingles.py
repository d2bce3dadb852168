"""Word shingles of a text as 64-bit hashes, computed on whole arrays.

Words are what stands between ASCII blanks; A to Z count as lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLANK = np.zeros(256, dtype=bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: One random number per byte value, equal for the upper and lower case of A to Z.
BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODE[65:91] = BYTE_CODE[97:123]
BASE = 0x9E3779B97F4A7C15
MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> SHIFT)) * MULTIPLIER
    x = (x ^ (x >> SHIFT)) * MULTIPLIER
    return x ^ (x >> SHIFT)


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    powers = np.full(size, BASE, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word, in order."""
    raw = np.frombuffer((text or "").encode(), dtype=np.uint8)
    inside = ~BLANK[raw]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    length = np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
    if not len(length):
        return np.zeros(0, np.uint64)
    start = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(start, length)
    longest = 1 << int(length.max()).bit_length()
    return mix(np.add.reduceat(BYTE_CODE[raw[inside]] * _powers(longest)[place], start))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The text's distinct shingles of `width` words, sorted.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        joined = mix(joined + words[i : i + len(joined)])
    return np.unique(joined)
