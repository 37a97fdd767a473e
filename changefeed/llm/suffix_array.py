"""Suffix sorting by Lyndon grouping (Baier, 2016), linear in the text.

Suffixes are grouped by their longest Lyndon prefix.  Groups are settled from
the lexicographically largest down: when a group is settled, the suffix at
each member's previous-smaller pointer has its prefix extended by the group's,
so it moves to a new group just above its old one.  Once all groups stand, one
scan emits the order inside them: a suffix takes the next place of its group as
soon as its next smaller suffix has been placed.  No symbols are ever renamed.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an array of non-negative integers, in order; a prefix sorts before its extensions."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    place, group, size, smaller = _lyndon_groups(np.asarray(symbols))
    return np.array(_emit(n, group, smaller))


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """(place, group, size, smaller): a group is named by its first place in the final order."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    values = symbols[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    start = np.repeat(first, np.diff(np.r_[first, n]))
    group_of = np.empty(n, np.int64)
    group_of[order] = start
    place_of = np.empty(n, np.int64)
    place_of[order] = np.arange(n)
    at, place, group = order.tolist(), place_of.tolist(), group_of.tolist()
    size = np.bincount(first, np.diff(np.r_[first, n]), n).astype(np.int64).tolist()
    smaller = [-1] * n
    top = n
    while top > 0:
        g = group[at[top - 1]]
        members = sorted(at[g:top])
        times: dict[int, int] = {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= g:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                times[p] = times.get(p, 0) + 1
        if len(times) == 1:
            levels = [list(times)]
        else:
            by_times: dict[int, list[int]] = {}
            for p, k in times.items():
                by_times.setdefault(k, []).append(p)
            levels = [by_times[k] for k in sorted(by_times, reverse=True)]
        for level in levels:
            # Members that leave the same group move together to its upper end, which becomes a group.
            left: dict[int, int] = {}
            for p in level:
                old = group[p]
                size[old] -= 1
                end = old + size[old]
                here, other = place[p], at[end]
                at[here], at[end] = other, p
                place[other], place[p] = here, end
                left[old] = end
            for p in level:
                new = left[group[p]]
                group[p] = new
                size[new] += 1
        top = g
    return place, group, size, smaller


def _emit(n: int, group: list[int], smaller: list[int]) -> list[int]:
    order, done = [-1] * n, [False] * n
    free = list(range(n))
    s, i = n - 1, -1  # the empty suffix after the end is smaller than all
    while True:
        while s >= 0 and not done[s]:
            g = group[s]
            order[free[g]] = s
            free[g] += 1
            done[s] = True
            s = smaller[s]
        i += 1
        if i == n:
            return order
        s = order[i] - 1
