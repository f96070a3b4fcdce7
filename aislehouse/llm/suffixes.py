"""Suffix sorting in linear time by grouping.

Suffixes start in groups by first symbol.  Groups are then taken in descending
order.  Each suffix of a group points to the nearest one before it that is in a
lower group; that one's common prefix grows by the group's own, so it moves up,
ahead of the others of its group, and further the more pointers it got.  In the
end every group holds the suffixes that begin with one Lyndon word.  A single
ascending pass then emits each group's suffixes in their order, again along the
pointers.  No step renames symbols or recurses.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    The last symbol must be smaller than every other one.
    """
    n = len(text)
    if n < 2:
        return list(range(n))
    # A group is the range of ranks its suffixes will take; its first rank names it.
    by_symbol: dict[int, list[int]] = defaultdict(list)
    for at, symbol in enumerate(text):
        by_symbol[symbol].append(at)
    group, members, begins, first = [0] * n, {}, {}, 0
    for symbol in sorted(by_symbol):
        own = by_symbol[symbol]
        for at in own:
            group[at] = first
        members[first] = set(own)
        begins[first + len(own)] = first
        first += len(own)

    previous = [-1] * n
    end = n
    while end:
        rank = begins[end]
        pointers: Counter[int] = Counter()
        for at in sorted(members[rank]):
            before = at - 1
            while before >= 0 and group[before] >= rank:
                before = previous[before]
            previous[at] = before
            if before >= 0:
                pointers[before] += 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for at, count in pointers.items():
            moves[count, group[at]].append(at)
        for (_, old), moved in sorted(moves.items(), reverse=True):
            rest = members[old]
            if len(rest) == len(moved):
                continue
            top = old + len(rest)
            rest.difference_update(moved)
            new = old + len(rest)
            members[new] = set(moved)
            for at in moved:
                group[at] = new
            begins[top], begins[new] = new, old
        end = rank

    order, placed, free = [-1] * n, [False] * n, {}
    order[0], placed[n - 1] = n - 1, True
    for rank in range(n):
        at = order[rank] - 1
        while at >= 0 and not placed[at]:
            own = group[at]
            slot = free.get(own, own)
            order[slot], free[own], placed[at] = at, slot + 1, True
            at = previous[at]
    return order
