"""Suffix array by grouping suffixes on their Lyndon prefixes.

The longest Lyndon prefix of a suffix reaches to the next smaller suffix.
First, suffixes are grouped by that prefix: groups start as single symbols and
are taken in descending order.  Each member points to the previous suffix of a
smaller group, whose prefix then grows by the group's own prefix, once per
pointer, which moves it to a new group.  Then the groups are filled in
ascending order: within a group, suffixes stand in the order of what follows
their prefix, which is a smaller suffix and so already in place.  Nothing is
renamed or sorted again at a deeper level, and the time is in proportion to
the length of the text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    members: list[list[int]] = []
    group = [0] * n
    length = [1] * n                       # of the Lyndon prefix found so far
    places: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        places[symbol].append(i)
    for g, symbol in enumerate(sorted(places)):
        members.append(places[symbol])
        for i in places[symbol]:
            group[i] = g
    lower = [g - 1 for g in range(len(members))]
    upper = [*range(1, len(members)), -1] if members else []
    left = list(range(n + 1))              # at i + 1: i + 1 itself until suffix i is done

    g = len(members) - 1
    while g >= 0:
        own = members[g] = [i for i in members[g] if group[i] == g]
        for i in own:
            left[i + 1] = i
        pointed: list[int] = []
        for i in own:
            root = i
            while left[root] != root:
                root = left[root]
            while left[i] != root:
                left[i], i = root, left[i]
            if root:
                pointed.append(root - 1)
        if pointed:
            step = length[own[0]]
            moved = defaultdict(list)
            for j, times in Counter(pointed).items():
                moved[group[j], times].append(j)
                length[j] += times * step
            for h, times in sorted(moved, reverse=True):
                js = moved[h, times]
                # Directly above h, so below those that grew by more.
                new, above = len(members), upper[h]
                members.append(js)
                lower.append(h)
                upper.append(above)
                upper[h] = lower[above] = new
                for j in js:
                    group[j] = new
        bottom, g = g, lower[g]

    following: dict[int, list[int]] = defaultdict(list)
    for i in range(n):
        following[i + length[i]].append(i)
    free, total = [0] * len(members), 0
    g = bottom if n else -1
    while g >= 0:
        free[g] = total
        total += len(members[g])
        g = upper[g]
    order = [-1] * n
    for at in range(-1, n):
        for i in following.get(order[at] if at >= 0 else n, ()):
            h = group[i]
            order[free[h]] = i
            free[h] += 1
    return order
