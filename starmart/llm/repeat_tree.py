"""Maximal repeats around an anchor, from an enhanced suffix array.

The variants are texts that share an anchor: what stands before it and what
stands after it.  Sorted by what follows, with the common-prefix lengths of
neighbours, they form a suffix array; a stack scan of those lengths visits
every common-prefix interval, innermost first.  Within an interval, variants
are compared by what precedes the anchor: neighbours whose shared left and
right parts are long enough belong to one repeat group, which ends where their
left extensions differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    x, y = np.frombuffer(a, np.uint8, size), np.frombuffer(b, np.uint8, size)
    return int((x != y).argmax())


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every common-prefix interval of a sorted list.

    ``shared[i]`` is the common-prefix length of items i and i + 1.
    """
    stack: list[tuple[int, int]] = []  # (length, first item), lengths ascending
    for k, length in enumerate([*shared, -1]):
        first = k
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, k
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _in_order(texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """The sorted order of ``texts``, and the common-prefix lengths of neighbours in it."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    return np.array(order), [common_prefix(texts[a], texts[b]) for a, b in zip(order, order[1:])]


def maximal_repeats(before: list[bytes], after: list[bytes], least: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """(variants, left, right) of every maximal repeat of ``least`` bytes or more across the anchor.

    The repeat has ``left`` bytes before the anchor and ``right`` after it, and
    ``variants`` are all that have it.  It is maximal: on neither side do all of
    them go on with the same byte.  Each interval of common right parts is scanned
    once more by common left parts; a set of variants that shares more on the
    right belongs to an interval further in.
    """
    order, right = _in_order(after)
    by_left, left = _in_order([x[::-1] for x in before])
    place, rank = np.argsort(order), np.argsort(by_left)
    ends = {depth: np.flatnonzero(np.array(right) == depth) for depth in set(right)}
    most, left = max(map(len, before)), np.array([*left, 0])
    for depth, first, last in prefix_intervals(right):
        if depth + most < least:
            continue
        ranks = np.sort(rank[order[first:last + 1]])
        shared = np.minimum.reduceat(left, ranks)[:-1]  # of neighbours in left order
        for reach, a, b in prefix_intervals(shared.tolist()):
            if reach + depth >= least:
                variants = by_left[ranks[a:b + 1]]
                low, high = place[variants].min(), place[variants].max()
                if np.searchsorted(ends[depth], low) < np.searchsorted(ends[depth], high):
                    yield variants, reach, depth


def repeat_groups(before: list[bytes], after: list[bytes], least: int
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Groups of variants that share at least ``least`` bytes across their anchor.

    Gives (variants, left reach, right reach): all occurrences of the repeat,
    and how far each shares its left side with another one of the group.
    """
    order = sorted(range(len(after)), key=after.__getitem__)
    right = [common_prefix(after[a], after[b]) for a, b in zip(order, order[1:])]
    turned = [x[::-1] for x in before]
    by_left = sorted(range(len(before)), key=turned.__getitem__)
    left = np.array([common_prefix(turned[a], turned[b]) for a, b in zip(by_left, by_left[1:])] + [0])
    rank = np.empty(len(before), np.int64)
    rank[by_left] = np.arange(len(before))
    most, order, by_left = max(map(len, before)), np.array(order), np.array(by_left)
    for depth, first, last in prefix_intervals(right):
        if depth + most < least:
            continue
        ranks = np.sort(rank[order[first:last + 1]])
        shared = np.minimum.reduceat(left, ranks)[:-1]  # of neighbours in left order
        joined = shared + depth >= least
        edges = np.flatnonzero(np.diff(joined, prepend=False, append=False))
        for start, end in zip(edges[::2], edges[1::2]):
            own = shared[start:end]
            yield (by_left[ranks[start:end + 1]],
                   np.maximum(np.append(own, 0), np.insert(own, 0, 0)), depth)
