"""Suffix sorting in two phases, by groups of Lyndon prefixes.

Every suffix starts with a longest Lyndon word. Suffixes with the same one form
a group, and the order of these words is the order of the groups. Within a
group the order follows from suffixes placed before: walking the finished part
of the array, each entry releases the suffixes whose Lyndon word ends where it
begins. No names are given out and nothing is sorted again.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Group of every suffix, length of each group's word, and the groups in descending order.

    Groups start as single symbols and are taken in descending order. Each member of the
    group at hand lengthens the word of the nearest suffix to its left that is in a smaller
    group; suffixes so lengthened leave for new groups just above their old ones.
    """
    start: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        start[symbol].append(i)
    members = [start[symbol] for symbol in sorted(start, reverse=True)]
    count = len(members)
    lengths, above, below = [1] * count, list(range(-1, count - 1)), list(range(1, count + 1))
    if count:
        below[-1] = -1
    group = [0] * len(text)
    for g, found in enumerate(members):
        for i in found:
            group[i] = g
    # Nearest suffix to the left that is in a smaller group, once a suffix is done; -1 for none.
    smaller, done = list(range(-1, len(text))), bytearray(len(text) + 1)
    at, order = 0 if count else -1, []
    while at >= 0:
        here = [i for i in members[at] if group[i] == at]
        for i in here:
            done[i] = 1
        longer: dict[int, int] = {}
        for i in here:
            found = smaller[i]
            while done[found]:
                found = smaller[found]
            smaller[i] = found
            longer[found] = longer.get(found, 0) + 1
        longer.pop(-1, None)
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in longer.items():
            moves.setdefault((times, group[i]), []).append(i)
        # A word that the same one follows more often is larger, so it is put in first.
        for times, old in sorted(moves, reverse=True):
            new, top, moved = len(members), above[old], moves[times, old]
            members.append(moved)
            lengths.append(lengths[old] + times * lengths[at])
            above.append(top)
            below.append(old)
            above[old] = below[top] = new
            for i in moved:
                group[i] = new
        if here:
            order.append(at)
        at = below[at]
    return group, lengths, order


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start of every suffix of ``text`` in lexicographic order."""
    n = len(text)
    group, lengths, descending = _lyndon_groups(text)
    # Suffixes whose word ends at j, the ones that placing j releases.
    waiting: list[list[int]] = [[] for _ in range(n + 1)]
    sizes = Counter(group)
    for i, g in enumerate(group):
        waiting[i + lengths[g]].append(i)
    free, place = {}, 0
    for g in reversed(descending):
        free[g], place = place, place + sizes[g]
    order = [0] * n
    for at in range(-1, n):
        for i in waiting[n if at < 0 else order[at]]:
            order[free[group[i]]] = i
            free[group[i]] += 1
    return order
