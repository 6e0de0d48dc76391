"""Signature trees: which sets in a group overlap enough, without comparing all pairs.

A set's signature is a bitmap with a bit for each token's hash.  A tree node holds
the OR of its sets' bitmaps, the range of their sizes and the most tokens that any
of them hides behind bits that other tokens have set.  Two sets under two nodes
can share no more tokens than the nodes' common bits and hidden tokens allow, so
a walk over pairs of nodes drops those where even that is too little.  It also
drops nodes whose sets are all connected already, as only components are wanted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS = 2048
FEW = 16


@dataclass
class Node:
    """Sets ``first`` to ``last`` (exclusive) in tree order."""

    first: int
    last: int
    bits: np.ndarray
    least: int
    most: int
    hidden: int
    parts: tuple[Node, ...] = ()


class SignatureTree:
    """Links among sets of hashes whose Jaccard similarity is at least ``percent``."""

    def __init__(self, sets: list[np.ndarray], known: np.ndarray, percent: int = 80) -> None:
        """``sets`` are sorted arrays without repeats, none empty; equal numbers in ``known`` mark connected ones."""
        # Similar sets mostly share their smallest hash, so this order brings them together.
        self.order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        self.part = np.unique(known, return_inverse=True)[1][self.order]
        self.percent = percent
        self.size = np.array([len(s) for s in self.sets])
        self.bits = np.zeros((len(sets), BITS // 64), np.uint64)
        for row, s in zip(self.bits, self.sets, strict=True):
            flat = np.zeros(BITS, np.uint8)
            flat[(s % np.uint64(BITS)).astype(int)] = 1
            row[:] = np.packbits(flat).view(np.uint64)
        self.hidden = self.size - np.bitwise_count(self.bits).sum(axis=1)
        self.links: list[tuple[int, int]] = []

    def _node(self, first: int, last: int) -> Node:
        rows = slice(first, last)
        whole = (np.bitwise_or.reduce(self.bits[rows]), self.size[rows].min(), self.size[rows].max(), self.hidden[rows].max())
        if last - first <= FEW:
            return Node(first, last, *whole)
        middle = (first + last) // 2
        return Node(first, last, *whole, (self._node(first, middle), self._node(middle, last)))

    def _enough(self, shared, sizes):
        """Whether ``shared`` tokens of two sets with ``sizes`` tokens in all make them similar."""
        return 100 * shared >= self.percent * (sizes - shared)

    def _apart(self, a: Node, b: Node) -> bool:
        """Whether no set of ``a`` can gain a link with one of ``b``."""
        if 100 * a.most < self.percent * b.least or 100 * b.most < self.percent * a.least:
            return True
        shared = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden)
        if not self._enough(min(shared, a.most, b.most), a.least + b.least):
            return True
        own, other = self.part[a.first : a.last], self.part[b.first : b.last]
        return bool((own == own[0]).all() and (other == own[0]).all())

    def _compare(self, a: Node, b: Node) -> None:
        """All pairs of two lowest nodes: by signatures first, then by their tokens."""
        common = np.bitwise_count(self.bits[a.first : a.last, None] & self.bits[None, b.first : b.last]).sum(axis=2)
        common = common + np.minimum(self.hidden[a.first : a.last, None], self.hidden[None, b.first : b.last])
        sizes = self.size[a.first : a.last, None] + self.size[None, b.first : b.last]
        for i, j in np.argwhere(self._enough(common, sizes)):
            i, j = a.first + i, b.first + j
            if i == j or self.part[i] == self.part[j]:
                continue
            x, y = self.sets[i], self.sets[j]
            shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            if self._enough(shared, len(x) + len(y)):
                self.links.append((self.order[i], self.order[j]))
                self.part[self.part == self.part[j]] = self.part[i]

    def find(self) -> list[tuple[int, int]]:
        """Links (by position in ``sets``) that connect all sets which similarity connects, none of them in vain."""
        root = self._node(0, len(self.sets))
        stack = [(root, root)]
        while stack:
            a, b = stack.pop()
            if self._apart(a, b):
                continue
            if a is b and a.parts:
                # Near ones first: what they connect need not be compared across.
                stack += [a.parts, (a.parts[1], a.parts[1]), (a.parts[0], a.parts[0])]
            elif a.parts and (not b.parts or a.last - a.first >= b.last - b.first):
                stack += [(part, b) for part in a.parts]
            elif b.parts:
                stack += [(a, part) for part in b.parts]
            else:
                self._compare(a, b)
        return self.links
