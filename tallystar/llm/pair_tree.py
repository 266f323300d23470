"""BPE merges driven by a segment tree over byte positions.

The current tokens of a piece form a linked list, indexed by the position of each token's first byte. The
leaf at that position holds the merge rank of the token and its successor, and every node holds the minimum
``(rank, position)`` in its subtree. The root is therefore the leftmost pair with the lowest rank. A merge
updates three leaves, so a piece of ``n`` bytes takes ``O(n log n)`` steps.

:func:`merge_pairs` processes one piece of any length, using about 30 bytes of memory per input byte.
:func:`merge_pairs_vectorized` applies the same merges to thousands of short pieces at once.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Mapping, Sequence

import numpy as np

# Sentinel rank for a pair of tokens that cannot be merged.
NO_RANK = (1 << 31) - 1


class PairTree:
    """A segment tree of merge ranks. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, ranks: Sequence[int]) -> None:
        self._leaves = len(ranks)
        self._nodes = array("q", [0]) * self._leaves
        self._nodes.extend(rank << 32 | position for position, rank in enumerate(ranks))
        for node in range(self._leaves - 1, 0, -1):
            self._nodes[node] = min(self._nodes[2 * node], self._nodes[2 * node + 1])

    def least(self) -> int | None:
        """Return the leftmost position with the lowest rank, or None if no pair can be merged."""
        rank, position = divmod(self._nodes[1], 1 << 32)
        return position if rank < NO_RANK else None

    def update(self, position: int, rank: int) -> None:
        """Set the rank at ``position`` and update its ancestors, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._leaves + position
        min_key = rank << 32 | position
        while node and nodes[node] != min_key:
            nodes[node] = min_key
            min_key = min(min_key, nodes[node ^ 1])
            node >>= 1


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids."""
    size = len(piece)
    tree = PairTree(
        [ranks.get(piece[start : start + 2], NO_RANK) for start in range(size - 1)]
        + [NO_RANK]
    )
    next_pos = array("i", range(1, size + 1))
    prev_pos = array("i", range(-1, size))
    while (start := tree.least()) is not None:
        next_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[next_start]
        prev_pos[end] = start
        tree.update(next_start, NO_RANK)
        if prev_start >= 0:
            tree.update(prev_start, ranks.get(piece[prev_start:end], NO_RANK))
        tree.update(
            start,
            ranks.get(piece[start : next_pos[end]], NO_RANK) if end < size else NO_RANK,
        )
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class PairForest:
    """One :class:`PairTree` per range between consecutive offsets, all stored in a single array."""

    def __init__(self, ranks: np.ndarray, offsets: np.ndarray) -> None:
        self._first = offsets[:-1]
        self._leaves = np.diff(offsets)
        tree_starts = np.repeat(self._first, self._leaves)
        leaf_counts = np.repeat(self._leaves, self._leaves)
        positions = np.arange(len(ranks))
        self._nodes = np.zeros(2 * len(ranks), np.int64)
        self._nodes[tree_starts + leaf_counts + positions] = ranks << 32 | positions
        internal_nodes = positions - tree_starts
        for depth in reversed(range(int(internal_nodes.max(initial=0)).bit_length())):
            at_depth = np.flatnonzero(internal_nodes >> depth == 1)
            left_child = 2 * at_depth
            self._nodes[tree_starts[at_depth] + at_depth] = np.minimum(
                self._nodes[left_child], self._nodes[left_child + 1]
            )

    def least(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``tree_ids`` that have a mergeable pair, and the leftmost lowest-rank position in each."""
        roots = self._nodes[2 * self._first[tree_ids] + 1]
        can_merge = roots >> 32 < NO_RANK
        return tree_ids[can_merge], roots[can_merge] & 0xFFFFFFFF

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set the rank at one position in each of the given trees and update its ancestors."""
        base = 2 * self._first[tree_ids]
        min_keys = ranks << 32 | positions
        node = self._leaves[tree_ids] + positions - self._first[tree_ids]
        # A tree that finishes before the others writes to its unused node 0.
        while node.any():
            self._nodes[base + node] = min_keys
            min_keys = np.minimum(min_keys, self._nodes[base + (node ^ 1)])
            node >>= 1


def merge_pairs_vectorized(
    tokens: np.ndarray,
    offsets: np.ndarray,
    get_pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge single-byte ``tokens`` within each offset range. Positions that do not start a token are set to -1."""
    tokens, positions = tokens.astype(np.int64), np.arange(len(tokens))
    next_pos, prev_pos = positions + 1, positions - 1
    ranks = get_pair_ranks(tokens, np.roll(tokens, -1))
    ranks[offsets[1:] - 1] = NO_RANK
    forest = PairForest(ranks, offsets)
    active_pieces, start = forest.least(np.arange(len(offsets) - 1))
    while len(active_pieces):
        next_start = next_pos[start]
        prev_start = prev_pos[start]
        end = next_pos[start] = next_pos[next_start]
        tokens[start], tokens[next_start], ranks[start] = ranks[start], -1, NO_RANK
        has_left = prev_start >= offsets[active_pieces]
        has_right = end < offsets[active_pieces + 1]
        prev_pos[end[has_right]] = start[has_right]
        ranks[start[has_right]] = get_pair_ranks(
            tokens[start[has_right]], tokens[end[has_right]]
        )
        ranks[prev_start[has_left]] = get_pair_ranks(
            tokens[prev_start[has_left]], tokens[start[has_left]]
        )
        forest.update(active_pieces, next_start, NO_RANK)
        forest.update(
            active_pieces[has_left], prev_start[has_left], ranks[prev_start[has_left]]
        )
        forest.update(active_pieces, start, ranks[start])
        active_pieces, start = forest.least(active_pieces)
    return tokens
