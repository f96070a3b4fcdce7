"""Simple tree matching: the best way to lay one element tree over another.

Roots are matched when their tags agree.  Below two matched elements, children
are matched in order, so that as many elements as possible are matched in all.
Children of one shape at the same end of both lists are matched at once; the
others go through dynamic programming over both lists.
"""

from __future__ import annotations

from collections.abc import Iterable


class Outline:
    """A tree as lists: for each element, in page order, its tag, its children, its shape and its size."""

    def __init__(self, elements: Iterable[tuple[int, str]]):
        """``elements`` are the depth and the tag of each, in page order; the first is the root."""
        self.tags: list[str] = []
        self.children: list[list[int]] = []
        above: list[int] = []
        for depth, tag in elements:
            del above[depth:]
            if above:
                self.children[above[-1]].append(len(self.tags))
            above.append(len(self.tags))
            self.tags.append(tag)
            self.children.append([])
        self.shapes, self.sizes = [0] * len(self.tags), [1] * len(self.tags)
        for i in range(len(self.tags) - 1, -1, -1):
            self.shapes[i] = hash((self.tags[i], *[self.shapes[c] for c in self.children[i]]))
            self.sizes[i] += sum(self.sizes[c] for c in self.children[i])


def _apart(a: Outline, i: int, b: Outline, j: int) -> tuple[int, list[int], list[int], int]:
    """How many first and last children of both have equal shapes, and the children between them."""
    left, right = a.children[i], b.children[j]
    first, most = 0, min(len(left), len(right))
    while first < most and a.shapes[left[first]] == b.shapes[right[first]]:
        first += 1
    last = 0
    while last < most - first and a.shapes[left[-1 - last]] == b.shapes[right[-1 - last]]:
        last += 1
    return first, left[first : len(left) - last], right[first : len(right) - last], last


def align(a: Outline, b: Outline) -> dict[int, int]:
    """For each matched element of ``a``, its partner in ``b``."""
    if not a.tags or not b.tags or a.tags[0] != b.tags[0]:
        return {}
    weights: dict[tuple[int, int], int] = {}
    tables: dict[tuple[int, int], list[list[int]]] = {}
    todo = [(0, 0)]
    while todo:
        i, j = todo[-1]
        if (i, j) in weights:
            todo.pop()
            continue
        if a.shapes[i] == b.shapes[j]:
            weights[i, j] = a.sizes[i]
            continue
        first, left, right, last = _apart(a, i, b, j)
        open_pairs = [(x, y) for x in left for y in right if a.tags[x] == b.tags[y] and (x, y) not in weights]
        if open_pairs:
            todo += open_pairs
            continue
        table = [[0] * (len(right) + 1)]
        for x in left:
            above, row = table[-1], [0]
            for at, y in enumerate(right):
                row.append(max(above[at + 1], row[at], above[at] + weights.get((x, y), 0)))
            table.append(row)
        tables[i, j] = table
        ends = a.children[i][:first] + (a.children[i][-last:] if last else [])
        weights[i, j] = 1 + table[-1][-1] + sum(a.sizes[c] for c in ends)

    partners: dict[int, int] = {}
    todo = [(0, 0)]
    while todo:
        i, j = todo.pop()
        partners[i] = j
        if (i, j) not in tables:
            todo += zip(a.children[i], b.children[j])
            continue
        first, left, right, last = _apart(a, i, b, j)
        todo += zip(a.children[i][:first], b.children[j][:first])
        if last:
            todo += zip(a.children[i][-last:], b.children[j][-last:])
        table, x, y = tables[i, j], len(left), len(right)
        while x and y:
            if table[x][y] == table[x - 1][y]:
                x -= 1
            elif table[x][y] == table[x][y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                todo.append((left[x], right[y]))
    return partners
