"""Gray-order hierarchical index over 64-bit fingerprints.

Sorted by Gray rank, neighbouring fingerprints differ in few bits.  Runs of
them become the nodes of a tree: a node keeps the bits that all below it share
(a mask and a pattern), so that what a run has in common is compared once.
Searching goes down pairs of nodes and adds up the differences in shared bits;
a pair is dropped with everything below it as soon as the sum is too large, or
when all below it is linked already.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 18


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Shared bits of the runs of codes at one level of the tree."""

    def __init__(self, all_ones: np.ndarray, all_zeros: np.ndarray):
        self.ones, self.zeros = all_ones, all_zeros

    @property
    def mask(self) -> np.ndarray:
        return self.ones | self.zeros

    def above(self) -> _Level:
        starts = np.arange(0, len(self.ones), FANOUT)
        return _Level(np.bitwise_and.reduceat(self.ones, starts),
                      np.bitwise_and.reduceat(self.zeros, starts))


def spanning_links(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all codes within ``most`` differing bits of each other.

    Returns two arrays of equal length: codes, and the smallest code of the
    group that each is connected to.  Codes without a partner are left out.
    """
    codes = np.unique(codes)
    codes = codes[np.argsort(gray_rank(codes))]
    n = len(codes)
    levels = [_Level(codes, ~codes)]
    while len(levels[-1].ones) > FANOUT:
        levels.append(levels[-1].above())
    group = np.arange(n)
    same = [group]                     # per level: the group of all below a node, or -1

    def merge(a: np.ndarray, b: np.ndarray) -> None:
        nonlocal group, same
        while len(a):
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            apart = low != high
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(group, high[apart], low[apart])
            while not np.array_equal(up := group[group], group):
                group = up
        same = [group]
        for _ in levels[1:]:
            starts = np.arange(0, len(same[-1]), FANOUT)
            low = np.minimum.reduceat(same[-1], starts)
            same.append(np.where(low == np.maximum.reduceat(same[-1], starts), low, -1))

    merge(group[:0], group[:0])
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top].ones))
    todo = [(top, a, b, np.zeros(len(a), np.uint8), np.zeros(len(a), np.uint64))]
    while todo:
        depth, a, b, apart, seen = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            cut = PAIRS_AT_ONCE
            todo.append((depth, a[cut:], b[cut:], apart[cut:], seen[cut:]))
            a, b, apart, seen = a[:cut], b[:cut], apart[:cut], seen[:cut]
        level = levels[depth]
        shared = level.mask[a] & level.mask[b]
        apart = apart + np.bitwise_count((level.ones[a] ^ level.ones[b]) & shared & ~seen)
        linked = (same[depth][a] == same[depth][b]) & (same[depth][a] >= 0)
        keep = (apart <= most) & ~linked
        a, b, apart, shared = a[keep], b[keep], apart[keep], shared[keep]
        if depth == 0:
            if len(a):
                merge(a, b)
            continue
        below = len(levels[depth - 1].ones)
        step = np.arange(FANOUT)
        x = np.broadcast_to(a[:, None, None] * FANOUT + step[:, None], (len(a), FANOUT, FANOUT))
        y = np.broadcast_to(b[:, None, None] * FANOUT + step, x.shape)
        used = (x < below) & (y < below) & (x <= y)
        pair = np.nonzero(used)[0]
        todo.append((depth - 1, x[used], y[used], apart[pair], shared[pair]))
    first = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(first, group, codes)
    sizes = np.bincount(group, minlength=n)
    partnered = sizes[group] > 1
    return codes[partnered], first[group][partnered]
