"""Suffix arrays in almost linear time, without recursion.

Suffixes are first put into groups with the same longest Lyndon prefix, then each
group is put in order by what follows that prefix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Where the suffixes of `text` start, smallest suffix first.

    The last symbol must be smaller than all others. An empty text has no suffixes.
    """
    if not text:
        return []
    head, before = _lyndon_groups(text)
    return _order_in_groups(head, before)


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Per suffix: the first rank of its group, and the nearest earlier suffix of a lower group (or -1)."""
    size = len(text)
    order = sorted(range(size), key=text.__getitem__)
    place, head, end = [0] * size, [0] * size, [0] * size
    first = 0
    for rank, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = rank
        place[i], head[i], end[first] = rank, first, rank + 1
    before = [-1] * size
    # Where to look for the nearest suffix at or before i whose group is still to come.
    nearest = list(range(size))
    top = size
    while top:
        low = head[order[top - 1]]
        group = order[low:top]
        for i in group:
            nearest[i] = i - 1
        copies: dict[int, int] = defaultdict(int)
        for i in group:
            j = i - 1
            while j >= 0 and nearest[j] != j:
                j = nearest[j]
            # Shorten the way for later searches.
            k = i
            while k >= 0 and nearest[k] != j and k != j:
                nearest[k], k = j, nearest[k]
            before[i] = j
            if j >= 0:
                copies[j] += 1
        # The prefix of every suffix found grows by the group's prefix, as often as it follows;
        # within their own group, suffixes with more copies are larger.
        by_copies = defaultdict(list)
        for j, n in copies.items():
            by_copies[n].append(j)
        for n in sorted(by_copies, reverse=True):
            old_end = {}
            for j in by_copies[n]:
                h = head[j]
                old_end.setdefault(h, end[h])
                last = end[h] - 1
                other, at = order[last], place[j]
                order[at], order[last] = other, j
                place[other], place[j] = at, last
                end[h] = last
            new_head = {h: end[h] for h in old_end}
            for j in by_copies[n]:
                head[j] = new_head[head[j]]
            for h, stop in old_end.items():
                end[new_head[h]] = stop
        top = low
    return head, before


def _order_in_groups(head: list[int], before: list[int]) -> list[int]:
    """Go through the suffixes in order; each one settles the next place of those that lead to it."""
    size = len(head)
    result, free, placed = [size - 1] * size, list(range(size)), [False] * size
    placed[-1] = True
    for rank in range(size):
        i = result[rank] - 1
        while i >= 0 and not placed[i]:
            result[free[head[i]]] = i
            free[head[i]] += 1
            placed[i] = True
            i = before[i]
    return result
