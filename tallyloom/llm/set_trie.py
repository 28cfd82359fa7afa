"""A prefix tree of ordered sets for batched set similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from math import inf

import numpy as np


class RankedSets:
    """Sets whose elements are ranks in a global ordering, stored as sorted arrays and bitmaps.

    Args:
        set_ids, ranks: The set index and rank of each element that may occur in multiple sets.
        sizes: The size of each set, including elements unique to that set.
    """

    def __init__(self, set_ids: np.ndarray, ranks: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self._width = int(ranks.max(initial=0)) + 1
        self._keys = np.sort(set_ids * self._width + ranks)
        self._offsets = np.searchsorted(
            self._keys, np.arange(len(sizes) + 1) * self._width
        )
        self._bitmaps = np.zeros((len(sizes), self._width // 64 + 1), np.uint64)
        np.bitwise_or.at(self._bitmaps, (set_ids, ranks // 64), _to_bit_masks(ranks))

    def elements(self, set_id: int) -> np.ndarray:
        """Return the ranks of one set in ascending order."""
        return (
            self._keys[self._offsets[set_id] : self._offsets[set_id + 1]] % self._width
        )

    def count_among(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count how many of `ranks` each given set contains. `ranks` must be sorted ascending."""
        first_word = ranks[0] // 64
        last_word = ranks[-1] // 64
        query_bitmap = np.zeros(last_word - first_word + 1, np.uint64)
        np.bitwise_or.at(query_bitmap, ranks // 64 - first_word, _to_bit_masks(ranks))
        intersection = self._bitmaps[set_ids, first_word : last_word + 1] & query_bitmap
        return np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)

    def count_after(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks greater than `rank` in each given set."""
        suffix_starts = np.searchsorted(
            self._keys, set_ids * self._width + rank, "right"
        )
        return self._offsets[set_ids + 1] - suffix_starts


def _to_bit_masks(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks % 64).astype(np.uint64)


@dataclass
class _Node:
    """A node for sets with a common prefix. Non-branching paths are compressed into one `edge`."""

    edge: np.ndarray
    most_ranks: int = 0
    least_size: float = inf
    children: dict[int, "_Node"] = field(default_factory=dict)
    ending_here: list[int] = field(default_factory=list)

    def child_for(self, ranks: np.ndarray) -> "_Node":
        """Return the child whose edge is a prefix of `ranks`, adding or splitting one if needed."""
        child = self.children.setdefault(ranks[0], _Node(ranks))
        prefix_length = min(len(child.edge), len(ranks))
        mismatches = np.flatnonzero(child.edge[:prefix_length] != ranks[:prefix_length])
        prefix_length = mismatches[0] if len(mismatches) else prefix_length
        if prefix_length < len(child.edge):
            split_node = _Node(
                ranks[:prefix_length], child.most_ranks, child.least_size
            )
            child.edge = child.edge[prefix_length:]
            split_node.children[child.edge[0]] = child
            self.children[ranks[0]] = split_node
        return self.children[ranks[0]]


class SetTrie:
    """A trie over the selected sets, in which sets with a common rank prefix share a path."""

    def __init__(self, sets: RankedSets, set_ids: np.ndarray):
        self._sets = sets
        self._root = _Node(np.empty(0, np.int64))
        for set_id in set_ids:
            ranks = sets.elements(set_id)
            node = self._root
            depth = 0
            while depth < len(ranks):
                node = node.child_for(ranks[depth:])
                depth += len(node.edge)
                node.most_ranks = max(node.most_ranks, len(ranks))
                node.least_size = min(node.least_size, sets.sizes[set_id])
            node.ending_here.append(set_id)

    def join(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids, each with the probes whose Jaccard similarity meets `threshold`.

        The overlap along a path is computed once for all sets below it. A probe is pruned from a
        subtree once the ranks remaining in the probe or the subtree cannot meet the threshold.
        """
        sets = self._sets

        def meets_threshold(
            overlap: np.ndarray, probes: np.ndarray, size: int
        ) -> np.ndarray:
            union_size = sets.sizes[probes] + size - overlap
            return overlap * threshold.denominator >= union_size * threshold.numerator

        stack = [(node, 0, probes, 0) for node in self._root.children.values()]
        while stack:
            node, depth, probes, overlap = stack.pop()
            depth += len(node.edge)
            overlap = overlap + sets.count_among(probes, node.edge)
            remaining = np.minimum(
                sets.count_after(probes, node.edge[-1]), node.most_ranks - depth
            )
            can_match = meets_threshold(overlap + remaining, probes, node.least_size)
            if can_match.any():
                probes, overlap = probes[can_match], overlap[can_match]
                for set_id in node.ending_here:
                    yield set_id, probes[
                        meets_threshold(overlap, probes, sets.sizes[set_id])
                    ]
                stack.extend(
                    (child, depth, probes, overlap) for child in node.children.values()
                )
