"""A word lexicon as a minimal acyclic automaton that can be memory-mapped.

Words share prefixes and suffixes. Every transition carries how many words come
before it in order, so a walk adds up to the word's rank, and the rank finds the
word's token ids in one flat table. The file holds plain arrays: a process maps
it and looks words up without loading it.
"""

from __future__ import annotations

import mmap
from array import array
from collections.abc import Iterable
from itertools import accumulate

HEADER_FIELDS = 7


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """The lexicon file for distinct (word, token ids) entries."""
    entries = sorted(entries)
    known: dict[tuple, int] = {}
    # The states of the last word that may still grow: [ends a word, labels, next states].
    open_states: list[list] = [[0, bytearray(), []]]

    def freeze(depth: int) -> None:
        while len(open_states) > depth:
            ends, labels, targets = open_states.pop()
            state = known.setdefault((ends, bytes(labels), tuple(targets)), len(known))
            if open_states:
                open_states[-1][2].append(state)

    last = b""
    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        freeze(shared + 1)
        for label in word[shared:]:
            open_states[-1][1].append(label)
            open_states.append([0, bytearray(), []])
        open_states[-1][0] = 1
        last = word
    freeze(0)

    words_from = array("I")  # words that can be completed from each state
    first, skipped, targets = array("I", [0]), array("I"), array("I")
    labels, ends = bytearray(), bytearray()
    for end, state_labels, state_targets in known:  # next states come before the states that use them
        before = end
        for target in state_targets:
            skipped.append(before)
            before += words_from[target]
        words_from.append(before)
        ends.append(end)
        labels += state_labels
        targets.extend(state_targets)
        first.append(len(labels))
    ids = array("I", (i for _, found in entries for i in found))
    id_start = array("I", accumulate((len(found) for _, found in entries), initial=0))
    parts = [first.tobytes(), skipped.tobytes(), targets.tobytes(), id_start.tobytes(), ids.tobytes()]
    header = array("Q", [*map(len, parts), len(labels), len(ends)])
    return b"".join([header.tobytes(), *parts, bytes(labels), bytes(ends)])


class Lexicon:
    """Looks words up in a memory-mapped lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        sizes = view[: 8 * HEADER_FIELDS].cast("Q")
        start = [*accumulate(sizes, initial=8 * HEADER_FIELDS)]
        self.first, self.skipped, self.targets, self.id_start, self.ids = (
            view[start[i] : start[i + 1]].cast("I") for i in range(5)
        )
        self.labels_at = start[5]
        self.ends = view[start[6] : start[7]]

    def find(self, word: bytes) -> bytes | None:
        """The word's token ids as unsigned 32-bit integers, or None if it is not in the lexicon."""
        state, rank = len(self.ends) - 1, 0
        for i in range(len(word)):
            lo, hi = self.first[state], self.first[state + 1]
            at = self.map.find(word[i : i + 1], self.labels_at + lo, self.labels_at + hi)
            if at < 0:
                return None
            at -= self.labels_at
            rank += self.skipped[at]
            state = self.targets[at]
        if not self.ends[state]:
            return None
        return self.ids[self.id_start[rank] : self.id_start[rank + 1]].tobytes()
