"""Exact counters for phrases of numbered words: counting quotient filters.

A phrase of k words is a row of k 64-bit word ids. Its first id is replaced by an
invertible mixture of all of them, which spreads phrases evenly. The upper bits
of that number are the quotient: the sorted filter stores only how many phrases
each quotient has. The remaining bits and the other ids are stored in full, so
two phrases never share a counter and the ids can be read back. Sorted filters of
different shards merge into one.
"""

from __future__ import annotations

import struct

import numpy as np

from hinterland.llm.shingles import MULTIPLIER, SHIFT, mix

HEADER = struct.Struct("<BBBBBI")
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))

Filter = tuple[np.ndarray, np.ndarray]


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of `mix`."""
    x = (x ^ (x >> SHIFT)) * INVERSE
    x = (x ^ (x >> SHIFT)) * INVERSE
    return x ^ (x >> SHIFT)


def _tail(rows: np.ndarray) -> np.ndarray:
    """A number made of all ids but the first."""
    tail = np.full(len(rows), rows.shape[1], np.uint64)
    for column in range(rows.shape[1] - 1, 0, -1):
        tail = mix(tail + rows[:, column])
    return tail


def permute(rows: np.ndarray) -> np.ndarray:
    """Phrases (one row of word ids each) with their first id replaced by the mixture of all."""
    mixed = rows.copy()
    mixed[:, 0] = mix(rows[:, 0] + _tail(rows))
    return mixed


def restore(mixed: np.ndarray) -> np.ndarray:
    """The word ids of permuted phrases."""
    rows = mixed.copy()
    rows[:, 0] = _unmix(mixed[:, 0]) - _tail(mixed)
    return rows


def count_phrases(mixed: np.ndarray, counts: np.ndarray | None = None) -> Filter:
    """Distinct permuted phrases in ascending order, each with its total count."""
    if not len(mixed):
        return mixed, np.zeros(0, np.int64)
    order = np.argsort(mixed[:, 0], kind="stable")
    mixed = mixed[order]
    new = _differ(mixed)
    if np.any(new[1:] & (mixed[1:, 0] == mixed[:-1, 0])):
        # Different phrases with one mixture may alternate: order them by all ids.
        again = np.lexsort(mixed.T[::-1])
        mixed, order = mixed[again], order[again]
        new = _differ(mixed)
    first = np.flatnonzero(new)
    if counts is None:
        return mixed[first], np.diff(first, append=len(mixed))
    return mixed[first], np.add.reduceat(counts[order], first)


def _differ(mixed: np.ndarray) -> np.ndarray:
    new = np.ones(len(mixed), bool)
    new[1:] = (mixed[1:] != mixed[:-1]).any(axis=1)
    return new


def merge(filters: list[Filter]) -> Filter:
    """One filter with the counts of all."""
    return count_phrases(np.concatenate([f[0] for f in filters]), np.concatenate([f[1] for f in filters]))


def split(counted: Filter, part_bits: int) -> list[tuple[int, Filter]]:
    """The filter cut by the upper bits of the mixture; parts without phrases are left out."""
    mixed, counts = counted
    parts = _upper(mixed[:, 0], part_bits)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    return [
        (int(parts[a]), (mixed[a:b], counts[a:b])) for a, b in zip(starts, np.append(starts[1:], len(mixed)).tolist())
    ]


def _upper(numbers: np.ndarray, bits: int) -> np.ndarray:
    return (numbers >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(numbers), np.int64)


def pack(counted: Filter, part: int, part_bits: int) -> bytes:
    """One part of a filter in compact form; all its phrases share their upper `part_bits` bits."""
    mixed, counts = counted
    quotient_bits = max(len(mixed).bit_length() - 1, 1)
    quotients = _upper(mixed[:, 0] << np.uint64(part_bits), quotient_bits)
    sizes = np.bincount(quotients, minlength=1 << quotient_bits)
    width = (64 - part_bits - quotient_bits + 7) // 8
    low = mixed[:, 0] & np.uint64((1 << (64 - part_bits - quotient_bits)) - 1)
    stored = [_narrow(sizes), _narrow(counts)]
    header = HEADER.pack(
        mixed.shape[1], part_bits, quotient_bits, stored[0].itemsize, stored[1].itemsize, len(mixed)
    )
    remainder = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    rest = np.ascontiguousarray(mixed[:, 1:]).astype("<u8")
    return b"".join([header, part.to_bytes(8, "little"), *(s.tobytes() for s in (*stored, remainder, rest))])


def unpack(packed: bytes) -> Filter:
    """The filter that `pack` wrote."""
    words, part_bits, quotient_bits, size_bytes, count_bytes, length = HEADER.unpack_from(packed)
    part = int.from_bytes(packed[HEADER.size : HEADER.size + 8], "little")
    at = HEADER.size + 8

    def take(kind: str, number: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(packed, kind, number, at)
        at += found.nbytes
        return found

    sizes = take(f"<u{size_bytes}", 1 << quotient_bits).astype(np.int64)
    counts = take(f"<u{count_bytes}", length).astype(np.int64)
    low_bits = 64 - part_bits - quotient_bits
    width = (low_bits + 7) // 8
    remainder = np.zeros((length, 8), np.uint8)
    remainder[:, :width] = take("u1", length * width).reshape(length, width)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), sizes)
    shared = np.uint64(part << (64 - part_bits) if part_bits else 0)
    mixed = np.empty((length, words), np.uint64)
    mixed[:, 0] = shared | (quotients << np.uint64(low_bits)) | remainder.view("<u8").ravel()
    mixed[:, 1:] = take("<u8", length * (words - 1)).reshape(length, words - 1)
    return mixed, counts


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
