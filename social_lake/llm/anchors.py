"""Places in a text that are chosen by content, so equal passages have equal places."""

from __future__ import annotations

import numpy as np

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


#: Powers for most texts, made once; longer texts make their own.
FIRST_POWERS = {base: powers(base, 1 << 16) for base in (BASE, INVERSE)}


def powers_for(base: int, n: int) -> np.ndarray:
    ready = FIRST_POWERS[base]
    return ready[:n] if n <= len(ready) else powers(base, n)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class RollingHash:
    """Hashes of all substrings of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers_for(BASE, len(data)), out=self.sums[1:])
        self.back = powers_for(INVERSE, len(data) + 1)

    def between(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` neighbours of ``x``, by doubling the reach."""
    reach = 1
    while reach * 2 <= width:
        x = best(x[:-reach], x[reach:])
        reach *= 2
    return best(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest hash of any ``width`` neighbours (all of them, if they tie)."""
    if len(hashes) < width:
        return np.zeros(0, int)
    least = sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width) == hashes)
