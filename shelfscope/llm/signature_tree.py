"""Signature trees over sets, and a dual-tree traversal that finds similar pairs of sets.

A node stores the OR of its sets' token bitmaps and the range of their sizes. The overlap of two
nodes' bitmaps is an upper bound for any two sets below them, so whole subtree pairs can be pruned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np


@dataclass(slots=True)
class Node:
    """The signature of the sets in a subtree. `max_bits` is the largest bit count among them.

    `first` is the index of a representative set. `united` is true once all the sets are known to
    be in the same connected component.
    """

    bitmap: int
    min_size: int
    max_size: int
    max_bits: int
    first: int
    united: bool = True
    height: int = 0
    children: tuple[Node, ...] = ()

    @classmethod
    def above(cls, left: Node, right: Node) -> Node:
        return cls(
            bitmap=left.bitmap | right.bitmap,
            min_size=min(left.min_size, right.min_size),
            max_size=max(left.max_size, right.max_size),
            max_bits=max(left.max_bits, right.max_bits),
            first=left.first,
            united=False,
            height=max(left.height, right.height) + 1,
            children=(left, right),
        )


def make_leaves(
    offsets: np.ndarray, tokens: np.ndarray, sizes: Sequence[int]
) -> list[Node]:
    """Build one leaf per set. Each shared token gets its own bit, so leaf overlaps are exact.

    Frequent tokens get the high bits, so similar sets are adjacent when sorted by bitmap.
    """
    _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    n_bits = np.count_nonzero(counts > 1)
    bit_positions = np.argsort(np.argsort(-counts, kind="stable"))[inverse]
    leaves = []
    for set_id, (start, end) in enumerate(pairwise(offsets)):
        bits = np.zeros(n_bits + 1, bool)
        bits[np.minimum(bit_positions[start:end], n_bits)] = True
        bitmap = int.from_bytes(np.packbits(bits[:n_bits]).tobytes(), "big")
        leaves.append(
            Node(bitmap, sizes[set_id], sizes[set_id], bitmap.bit_count(), set_id)
        )
    return leaves


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree in which sets of similar size and content share subtrees."""
    level = sorted(leaves, key=lambda leaf: (leaf.min_size.bit_length(), -leaf.bitmap))
    while len(level) > 1:
        unpaired = level[-1:] if len(level) % 2 else []
        level = [*map(Node.above, level[::2], level[1::2]), *unpaired]
    return level[0]


class DualTraversal:
    """Finds the pairs of sets whose Jaccard similarity is at least `threshold`.

    `labels` gives each set's known connected component. With `spanning`, node pairs within one
    component are skipped, so n near-duplicates take about n comparisons and yield n - 1 edges.
    """

    def __init__(self, threshold: Fraction, labels: Sequence[int], spanning: bool):
        self._share, self._whole = threshold.as_integer_ratio()
        self._spanning = spanning
        roots: dict[int, int] = {}
        self._parents = [
            roots.setdefault(label, set_id) for set_id, label in enumerate(labels)
        ]
        self.n_compared = 0

    def component(self, set_id: int) -> int:
        """Return the set's union-find root, which is the lowest set index in its component."""
        parents = self._parents
        while parents[set_id] != set_id:
            parents[set_id] = parents[parents[set_id]]
            set_id = parents[set_id]
        return set_id

    def _connected(self, left: Node, right: Node) -> bool:
        if self.component(left.first) != self.component(right.first):
            return False
        for node in (left, right):
            node.united = node.united or self._connected(*node.children)
            if not node.united:
                return False
        return True

    def links(self, left: Node, right: Node) -> Iterator[tuple[int, int, int]]:
        """Yield both set indices and the overlap of each edge. Pass a tree twice to self-join."""
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            self.n_compared += 1
            smaller = min(left.max_size, right.max_size)
            larger = max(left.min_size, right.min_size)
            if smaller * self._whole < larger * self._share:
                continue
            overlap = min(
                (left.bitmap & right.bitmap).bit_count(), left.max_bits, right.max_bits
            )
            min_union = (
                max(left.min_size, overlap) + max(right.min_size, overlap) - overlap
            )
            if overlap * self._whole < min_union * self._share:
                continue
            if self._spanning and self._connected(left, right):
                continue
            if left is right:
                if left.children:
                    child_a, child_b = left.children
                    stack += [
                        (child_a, child_b),
                        (child_b, child_b),
                        (child_a, child_a),
                    ]
            elif left.height > right.height:
                stack += [(child, right) for child in reversed(left.children)]
            elif right.children:
                stack += [(left, child) for child in reversed(right.children)]
            else:
                low, high = sorted(
                    (self.component(left.first), self.component(right.first))
                )
                self._parents[high] = low
                yield left.first, right.first, overlap
