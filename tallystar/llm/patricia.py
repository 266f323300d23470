"""A compressed radix trie over byte strings that can spill whole subtrees to limit memory usage."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Memory overhead per stored key: its own node plus its share of an internal node.
ENTRY_BYTES = 400


class Entry(NamedTuple):
    """A byte string key, the smallest identifier inserted with it, and its occurrence count."""

    key: bytes
    owner: int
    copies: int


class _Node:
    """A trie node. ``label`` is the edge from the parent, and nonzero ``copies`` marks a terminal node."""

    __slots__ = ("label", "children", "owner", "copies", "weight", "spilled")

    def __init__(self, label: bytes, weight: int = 0) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.owner = 0
        self.copies = 0
        self.weight = weight
        self.spilled = False


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    length = min(len(label), len(key) - start)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, start
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.copies:
            yield Entry(key, node.owner, node.copies)
        stack.extend((child, key) for child in node.children.values())


class PatriciaTrie:
    """A trie that compares keys byte for byte, without hashing."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def weight(self) -> int:
        """An upper estimate of memory usage in bytes."""
        return self._root.weight

    def __iter__(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")

    def insert(self, key: bytes, doc_id: int, count: int = 1) -> bool:
        """Add ``count`` occurrences of ``key``. Return False and change nothing if its subtree was spilled."""
        node, depth, path = self._root, 0, [self._root]
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif child.spilled:
                return False
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                split_node = node.children[key[depth]] = _Node(
                    child.label[:prefix_length], child.weight
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
            path.append(node)
        if not node.copies:
            node.owner = doc_id
            for path_node in path:
                path_node.weight += len(key) + ENTRY_BYTES
        node.owner = min(node.owner, doc_id)
        node.copies += count
        return True

    def spill(self) -> Iterator[Entry] | None:
        """Permanently evict a large subtree and return its entries. The last remaining key is never evicted."""
        path = [self._root]
        while True:
            largest_child = max(
                path[-1].children.values(), key=lambda child: child.weight, default=None
            )
            if largest_child is None or not largest_child.weight:
                return None
            if largest_child.weight < self.weight:
                break
            path.append(largest_child)
        tombstone = path[-1].children[largest_child.label[0]] = _Node(
            largest_child.label[:1]
        )
        tombstone.spilled = True
        for path_node in path:
            path_node.weight -= largest_child.weight
        return _iter_entries(
            largest_child, b"".join(path_node.label for path_node in path)
        )
