"""Links between similar sets, found with a tree of bitmap signatures."""

from __future__ import annotations

import numpy as np

_WORDS, _FAN = 16, 8
#: Node pairs opened at once; the others wait unopened, so each height of the tree
#: holds the children of so many pairs at most, about 8 MB.
_PAIRS = 8_000


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common values of two sorted arrays without repeats."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = overlap(a, b)
    return 100 * common >= percent * (len(a) + len(b) - common)


class _Level:
    """Nodes of one height: OR-combined bitmaps, size ranges, the most values of
    a set that share a bit with others, and the group if it is one for all."""

    def __init__(self, bits, least, most, extra, group):
        self.bits, self.least, self.most, self.extra, self.group = bits, least, most, extra, group

    def parents(self) -> "_Level":
        at = np.arange(0, len(self.least), _FAN)
        low, high = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return _Level(np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.least, at),
                      np.maximum.reduceat(self.most, at), np.maximum.reduceat(self.extra, at),
                      np.where(low == high, low, -1))

    def possible(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs can hold a similar pair that isn't in one group yet."""
        most = np.bitwise_count(self.bits[a] & self.bits[b]).sum(1, dtype=np.int64) + np.minimum(
            self.extra[a], self.extra[b])
        return ((100 + percent) * most >= percent * (self.least[a] + self.least[b])) & (
            100 * self.most[a] >= percent * self.least[b]) & (
            100 * self.most[b] >= percent * self.least[a]) & (
            (self.group[a] < 0) | (self.group[a] != self.group[b]))


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    bits = np.zeros((len(sets), _WORDS), np.uint64)
    for i, s in enumerate(sets):
        spot = (s >> np.uint64(20)).astype(np.int64) % (64 * _WORDS)
        np.bitwise_or.at(bits[i], spot >> 6, np.uint64(1) << (spot & 63).astype(np.uint64))
    return bits, np.array([len(s) for s in sets]) - np.bitwise_count(bits).sum(1, dtype=np.int64)


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all sets joined by chains of similar pairs.

    ``sets`` are sorted arrays without repeats; two are similar when their
    common values are ``percent`` of their union or more.  Neighbours in the
    order of the least value are tried first; a dual walk down the tree then
    finds the pairs between different groups.
    """
    n = len(sets)
    order = sorted(range(n), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    group, out = list(range(n)), []

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def try_pair(i: int, j: int) -> None:
        a, b = root(i), root(j)
        if a != b and similar(sets[i], sets[j], percent):
            group[max(a, b)] = min(a, b)
            out.append((order[i], order[j]))

    for i in range(n - 1):
        try_pair(i, i + 1)
    if len({root(i) for i in range(n)}) == 1:
        return out
    bits, extra = _signatures(sets)
    size = np.array([len(s) for s in sets])
    levels = [_Level(bits, size, size, extra, np.array([root(i) for i in range(n)]))]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].parents())
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        height, a, b = waiting.pop()
        if len(a) > _PAIRS:
            waiting.append((height, a[_PAIRS:], b[_PAIRS:]))
            a, b = a[:_PAIRS], b[:_PAIRS]
        keep = levels[height].possible(a, b, percent)
        a, b = a[keep], b[keep]
        if height == 0:
            for i, j in zip(a.tolist(), b.tolist()):
                try_pair(i, j)
            continue
        below = len(levels[height - 1].least)
        x = (a[:, None] * _FAN + np.repeat(np.arange(_FAN), _FAN)).ravel()
        y = (b[:, None] * _FAN + np.tile(np.arange(_FAN), _FAN)).ravel()
        real = (x < below) & (y < below) & ((x < y) if height == 1 else (x <= y))
        waiting.append((height - 1, x[real], y[real]))
    return out
