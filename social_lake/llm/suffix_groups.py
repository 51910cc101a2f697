"""Suffix arrays of many short texts at once, by linear grouping.

Suffixes are first grouped by their Lyndon prefix: groups are taken in
descending order, and the nearest smaller suffix before each member (found by
pointers that skip larger ones) moves to a new group behind its old one. Then
groups are taken in ascending order, and each is put in order by the ranks,
already known, of what follows its members' Lyndon prefix. Nothing is renamed
or sorted again. Every step handles one group of every bundle of texts, so the
work is done in numpy.
"""

from __future__ import annotations

import numpy as np


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def suffix_order(symbols: np.ndarray, bundle: np.ndarray) -> np.ndarray:
    """Positions of all suffixes, ordered within each bundle.

    ``symbols`` holds texts that each end in a 0 and have none elsewhere;
    ``bundle`` holds an ascending number for every position. Suffixes compare
    up to the end of their own text.
    """
    n = len(symbols)
    order = np.lexsort((symbols, bundle)).astype(np.int32)
    slot = np.empty(n, np.int32)
    slot[order] = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = (symbols[order][1:] != symbols[order][:-1]) | (bundle[order][1:] != bundle[order][:-1])
    first = np.flatnonzero(new)
    size = np.zeros(n + 1, np.int32)
    size[first] = np.diff(np.append(first, n))
    group = np.empty(n, np.int32)
    group[order] = np.repeat(first, size[first])
    before = np.arange(-1, n - 1, dtype=np.int32)
    end_of_text = symbols == 0

    # Descending: open[b] is the end of the groups of bundle b not yet taken; texts' ends stay in the lowest one.
    bundles = np.flatnonzero(np.append(True, bundle[1:] != bundle[:-1]))
    low = bundles + size[bundles]
    high = np.append(bundles[1:], n)
    moving = np.zeros(n, bool)
    taken = np.zeros(n, bool)
    while True:
        more = high > low
        low, high = low[more], high[more]
        if not len(high):
            break
        start = group[order[high - 1]]
        members = order[spread(start, high - start)]
        own = np.repeat(start, high - start)
        high = start
        behind = before[members]
        while True:
            larger = np.flatnonzero((behind >= 0) & ~end_of_text[behind] & (group[behind] >= own))
            if not len(larger):
                break
            behind[larger] = before[behind[larger]]
            before[members] = behind
        behind = behind[(behind >= 0)]
        behind = behind[~end_of_text[behind]]
        if not len(behind):
            continue
        moved, times = np.unique(behind, return_counts=True)
        old = group[moved]
        by = np.lexsort((times, old))
        moved, times, old = moved[by], times[by], old[by]
        runs = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        counts = np.diff(np.append(runs, len(old)))
        target = spread(old[runs] + size[old[runs]] - counts, counts)
        left = slot[moved]
        moving[moved], taken[target] = True, True
        displaced = order[target]
        displaced = displaced[~moving[displaced]]
        free = np.sort(left[~taken[left]])
        order[free], slot[displaced] = displaced, free
        order[target], slot[moved] = moved, target
        moving[moved], taken[target] = False, False
        size[old[runs]] -= counts
        parts = np.flatnonzero(np.append(True, (old[1:] != old[:-1]) | (times[1:] != times[:-1])))
        lengths = np.diff(np.append(parts, len(old)))
        size[target[parts]] = lengths
        group[moved] = np.repeat(target[parts], lengths)

    # What follows a Lyndon prefix starts at the next suffix of the same or a lower group.
    after = np.full(n, n, np.int32)
    source = np.flatnonzero(~np.append(True, end_of_text[:-1]))
    at = source - 1
    while len(source):
        larger = ~end_of_text[at] & (group[at] >= group[source])
        source, at = source[larger], at[larger]
        after[at] = source
        at = before[at]
        inside = at >= 0
        source, at = source[inside], at[inside]

    # Ascending: put the members of one group of every bundle in order.
    low, high = bundles + size[bundles], np.append(bundles[1:], n)
    placed = end_of_text.copy()
    while True:
        more = low < high
        low, high = low[more], high[more]
        if not len(low):
            return order
        sizes = size[low]
        members = order[spread(low, sizes)]
        free = low.copy()
        which = np.repeat(np.arange(len(low)), sizes)
        while len(members):
            ready = placed[after[members]]
            now, of = members[ready], which[ready]
            by = np.lexsort((slot[after[now]], of))
            now, of = now[by], of[by]
            counts = np.bincount(of, minlength=len(low))
            to = spread(free, counts)
            order[to], slot[now] = now, to
            placed[now] = True
            free = free + counts
            members, which = members[~ready], which[~ready]
        low = low + sizes
