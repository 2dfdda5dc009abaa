"""A compressed radix trie of byte strings that can spill whole subtrees to stay within a memory budget."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Memory overhead per string: a leaf, a branching node and their child dictionaries.
BYTES_PER_STRING = 600


class Terminal(NamedTuple):
    """A distinct string with its minimum row id and its row count."""

    key: bytes
    owner: int | None
    rows: int
    # False in a spilled subtree, since other rows with the same key may be counted in another terminal.
    complete: bool


class _Node:
    __slots__ = ("children", "label", "owner", "rows", "spilled", "weight")

    def __init__(self, label: bytes, weight: int, spilled: bool = False) -> None:
        self.label = label
        self.weight = weight
        self.spilled = spilled
        self.children: dict[int, _Node] = {}
        self.owner: int | None = None
        self.rows = 0

    def split(self, length: int) -> "_Node":
        """Move the first `length` bytes of the label into a new parent node and return it."""
        parent = _Node(self.label[:length], self.weight)
        self.label, self.weight = self.label[length:], self.weight - length
        parent.children[self.label[0]] = self
        return parent


class PatriciaTrie:
    """A trie of distinct byte strings that stores each shared prefix once."""

    def __init__(self) -> None:
        self._root = _Node(b"", 0)
        self._strings = 0

    def insert(self, key: bytes, row_id: int | None, row_count: int = 1) -> None:
        """Upsert `key`, adding `row_count` to its count and keeping the minimum row id. None sorts last."""
        path, depth = [self._root], 0
        while depth < len(key):
            children = path[-1].children
            child = children.get(key[depth])
            if child is None:
                child = _Node(key[depth:], len(key) - depth + BYTES_PER_STRING)
                for ancestor in path:
                    ancestor.weight += child.weight
            elif not key.startswith(child.label, depth):
                child = child.split(
                    _common_prefix_length(
                        child.label, key[depth : depth + len(child.label)]
                    )
                )
            children[key[depth]] = child
            path.append(child)
            depth += len(child.label)
        terminal = path[-1]
        if terminal.owner is None or (row_id is not None and row_id < terminal.owner):
            terminal.owner = row_id
        self._strings += not terminal.rows
        terminal.rows += row_count

    def spill(self, max_bytes: int) -> Iterator[Terminal]:
        """Evict large subtrees, yielding their terminals, until the trie fits in `max_bytes` or holds one string."""
        while self._root.weight > max_bytes and self._strings > 1:
            *ancestors, subtree = self._path_to_heavy_subtree()
            ancestors[-1].children[subtree.label[0]] = _Node(
                subtree.label[:1], 0, spilled=True
            )
            for ancestor in ancestors:
                ancestor.weight -= subtree.weight
            for terminal in _iter_terminals(
                subtree,
                b"".join(ancestor.label for ancestor in ancestors),
                complete=False,
            ):
                self._strings -= 1
                yield terminal

    def terminals(self) -> Iterator[Terminal]:
        """Iterate over the terminals still in memory."""
        return _iter_terminals(self._root, b"", complete=True)

    def _path_to_heavy_subtree(self) -> list[_Node]:
        """Follow the heaviest children down to the first subtree with at most half of the total weight."""
        path = [self._root]
        while 2 * path[-1].weight > self._root.weight:
            heaviest = max(
                path[-1].children.values(), key=lambda child: child.weight, default=None
            )
            if heaviest is None or not heaviest.weight:
                break
            path.append(heaviest)
        return path


def _iter_terminals(root: _Node, prefix: bytes, complete: bool) -> Iterator[Terminal]:
    stack = [(root, prefix, complete)]
    while stack:
        node, prefix, complete = stack.pop()
        key, complete = prefix + node.label, complete and not node.spilled
        if node.rows:
            yield Terminal(key, node.owner, node.rows, complete)
        stack.extend((child, key, complete) for child in node.children.values())


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else length
