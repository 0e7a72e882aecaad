"""Pairs of similar sets inside one group, by a tree of bitmap signatures that is walked against itself.

The sets are ordered by size. A leaf holds a run of them, a node above it a run of leaves; both keep the OR
of their sets' bitmaps, the range of their sizes and the most tokens by which a set outnumbers its bits.
From these follows the largest overlap that a set under one node can have with a set under another; where
it is too small for the similarity asked, neither node is opened.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF, FAN = 32, 8
#: Most bytes of bitmaps in one tree; larger ones are made coarser, which only prunes less.
BITMAP_BYTES = 64 << 20


@dataclass
class _Node:
    first: int
    last: int
    bits: np.ndarray
    least: int
    most: int
    excess: int
    children: list[_Node] = field(default_factory=list)
    connected: bool = False


class SignatureTree:
    """Over sets given as sorted arrays of distinct 64-bit tokens, none empty."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.root = list(range(len(sets)))
        width = 1 << (4 * int(self.sizes[-1])).bit_length()
        while width > 512 and width // 8 * len(sets) > BITMAP_BYTES:
            width //= 2
        self.bits = np.zeros((len(sets), max(512, width) // 64), np.uint64)
        for row, tokens in zip(self.bits, self.sets):
            own = np.zeros(max(512, width), bool)
            own[tokens & np.uint64(max(512, width) - 1)] = True
            row[:] = np.packbits(own).view(np.uint64)
        self.excess = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        level = [self._node(i, min(i + LEAF, len(sets)), []) for i in range(0, len(sets), LEAF)]
        while len(level) > 1:
            runs = [level[i : i + FAN] for i in range(0, len(level), FAN)]
            level = [self._node(run[0].first, run[-1].last, run) for run in runs]
        self.top = level[0]

    def _node(self, first: int, last: int, children: list[_Node]) -> _Node:
        bits = np.bitwise_or.reduce([c.bits for c in children] if children else self.bits[first:last])
        return _Node(first, last, bits, int(self.sizes[first]), int(self.sizes[last - 1]), int(self.excess[first:last].max()), children)

    def _needed(self, one, other):
        """The least intersection of two sets of these sizes with ``100 * intersection >= percent * union``."""
        return -(-self.percent * (one + other) // (100 + self.percent))

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def _connected(self, node: _Node) -> bool:
        if not node.connected:
            root = self._find(node.first)
            node.connected = all(self._find(i) == root for i in range(node.first + 1, node.last))
        return node.connected

    def _apart(self, a: _Node, b: _Node) -> bool:
        """Whether no set under ``a`` can be similar to one under ``b``, whose sets are no smaller."""
        if 100 * a.most < self.percent * b.least:
            return True
        return int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.excess, b.excess) < self._needed(a.least, b.least)

    def _compare(self, a: _Node, b: _Node, found: list[tuple[int, int]]) -> None:
        for i in range(a.first, a.last):
            j = np.arange(max(b.first, i + 1), b.last)
            most = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(self.excess[i], self.excess[j])
            x = self.sets[i]
            for k in j[most >= self._needed(len(x), self.sizes[j])].tolist():
                if self._find(i) == self._find(k):
                    continue
                y = self.sets[k]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                if np.count_nonzero(y[at] == x) >= self._needed(len(x), len(y)):
                    found.append((self.order[i], self.order[k]))
                    self.root[self._find(i)] = self._find(k)

    def links(self) -> list[tuple[int, int]]:
        """Similar pairs, as places in the list of sets: enough of them to connect all that similar pairs
        connect, and none between sets that others connect already."""
        found: list[tuple[int, int]] = []
        todo = [(self.top, self.top)]
        while todo:
            a, b = todo.pop()
            if a is not b and self._apart(a, b):
                continue
            if self._connected(a) and self._connected(b) and self._find(a.first) == self._find(b.first):
                continue
            if not a.children and not b.children:
                self._compare(a, b, found)
            elif a is b:  # what is pushed last is looked at first: each child with itself
                todo += [(x, y) for i, x in enumerate(a.children) for y in a.children[i + 1 :]]
                todo += [(x, x) for x in a.children]
            else:
                todo += [(x, y) for x in a.children or [a] for y in b.children or [b]]
        return found
