"""An adaptive radix tree (Leis, Kemper and Neumann 2013): a byte-wise trie whose nodes resize as children are added.

Path compression collapses each chain of single-child nodes into the ``path`` of the node below it. One key may be a
prefix of another, so any node can hold a value.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class Node:
    """A tree node. ``path`` holds the bytes from the parent to this node, and its first byte is the node's label."""

    __slots__ = ("children", "path", "value")

    def __init__(
        self, path: bytes, value: Any = None, children: InnerNode | None = None
    ) -> None:
        self.path = path
        self.value = value
        self.children = children

    def below(self) -> list[Node]:
        """Return the children sorted by label."""
        return [] if self.children is None else list(self.children)

    def adopt(self, child: Node) -> None:
        """Add a child with a new label, growing to the next larger node type if the current one is full."""
        if self.children is None:
            self.children = Node4()
        elif self.children.size == self.children.capacity:
            old_children, self.children = (
                self.children,
                NODE_TYPES[NODE_TYPES.index(type(self.children)) + 1](),
            )
            for sibling in old_children:
                self.children.add(sibling)
        self.children.add(child)


class Node4:
    """Stores up to 4 children, with their labels in a parallel sorted array."""

    __slots__ = ("labels", "size", "slots")
    capacity = 4

    def __init__(self) -> None:
        self.labels, self.slots, self.size = (
            bytearray(self.capacity),
            [None] * self.capacity,
            0,
        )

    def __iter__(self) -> Iterator[Node]:
        return iter(self.slots[: self.size])

    def find(self, label: int) -> Node | None:
        index = self.labels.find(label, 0, self.size)
        return self.slots[index] if index >= 0 else None

    def add(self, child: Node) -> None:
        index = bisect_left(self.labels, child.path[0], 0, self.size)
        self.labels[index:] = child.path[:1] + self.labels[index:-1]
        self.slots[index:] = [child, *self.slots[index:-1]]
        self.size += 1


class Node16(Node4):
    """Stores up to 16 children, using the same layout as :class:`Node4`."""

    __slots__ = ()
    capacity = 16


class Node48:
    """Stores up to 48 children in insertion order. ``places`` maps all 256 labels to a 1-based slot, or 0 if absent."""

    __slots__ = ("places", "size", "slots")
    capacity = 48

    def __init__(self) -> None:
        self.places, self.slots, self.size = bytearray(256), [None] * self.capacity, 0

    def __iter__(self) -> Iterator[Node]:
        return (self.slots[slot - 1] for slot in self.places if slot)

    def find(self, label: int) -> Node | None:
        return self.slots[slot - 1] if (slot := self.places[label]) else None

    def add(self, child: Node) -> None:
        self.slots[self.size] = child
        self.size += 1
        self.places[child.path[0]] = self.size


class Node256:
    """Stores up to 256 children, indexed directly by label."""

    __slots__ = ("size", "slots")
    capacity = 256

    def __init__(self) -> None:
        self.slots, self.size = [None] * self.capacity, 0

    def __iter__(self) -> Iterator[Node]:
        return filter(None, self.slots)

    def find(self, label: int) -> Node | None:
        return self.slots[label]

    def add(self, child: Node) -> None:
        self.slots[child.path[0]] = child
        self.size += 1


NODE_TYPES = (Node4, Node16, Node48, Node256)
InnerNode = Node4 | Node48 | Node256


def insert(root: Node, key: bytes, value: Any) -> None:
    """Insert ``value`` under ``key`` in the tree at ``root``, whose path must be empty."""
    node, depth = root, 0
    while depth < len(key):
        child = node.children and node.children.find(key[depth])
        if child is None:
            node.adopt(child := Node(key[depth:]))
        elif not key.startswith(child.path, depth):
            prefix_length = common_prefix_length(
                child.path, key[depth : depth + len(child.path)]
            )
            suffix_node = Node(child.path[prefix_length:], child.value, child.children)
            child.path, child.value, child.children = (
                child.path[:prefix_length],
                None,
                None,
            )
            child.adopt(suffix_node)
        node, depth = child, depth + len(child.path)
    node.value = value


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two keys."""
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length], "big") ^ int.from_bytes(
        right[:min_length], "big"
    )
    return min_length - (diff_bits.bit_length() + 7) // 8
