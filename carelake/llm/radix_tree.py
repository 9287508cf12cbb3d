"""An adaptive radix tree over byte strings: nodes grow with their number of children, and lone paths are compressed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable

NOWHERE = -1


class Few:
    """Up to 4, then up to 16 children: their first bytes in order, and the children beside them."""

    __slots__ = ("room", "firsts", "below")

    def __init__(self, room: int = 4):
        self.room, self.firsts, self.below = room, bytearray(), []

    def find(self, first: int) -> Node | None:
        at = self.firsts.find(first)
        return None if at < 0 else self.below[at]

    def put(self, first: int, child: Node) -> Few | Some:
        """This layout, or a larger one, with ``child`` under its first byte."""
        at = bisect_left(self.firsts, first)
        if self.firsts[at : at + 1] == bytes([first]):
            self.below[at] = child
        elif len(self.below) < self.room:
            self.firsts.insert(at, first)
            self.below.insert(at, child)
        else:
            larger = Few(16) if self.room == 4 else Some()
            for known, node in zip(self.firsts, self.below, strict=True):
                larger.put(known, node)
            return larger.put(first, child)
        return self

    def children(self) -> Iterable[Node]:
        return self.below


class Some:
    """Up to 48 children: a table from first bytes to places among them."""

    __slots__ = ("places", "below")

    def __init__(self):
        self.places, self.below = bytearray(b"\xff" * 256), []

    def find(self, first: int) -> Node | None:
        at = self.places[first]
        return None if at == 255 else self.below[at]

    def put(self, first: int, child: Node) -> Some | Many:
        at = self.places[first]
        if at != 255:
            self.below[at] = child
        elif len(self.below) < 48:
            self.places[first] = len(self.below)
            self.below.append(child)
        else:
            larger = Many()
            for known, place in enumerate(self.places):
                if place != 255:
                    larger.put(known, self.below[place])
            return larger.put(first, child)
        return self

    def children(self) -> Iterable[Node]:
        return self.below


class Many:
    """Up to 256 children, each in the place of its first byte."""

    __slots__ = ("below",)

    def __init__(self):
        self.below = [None] * 256

    def find(self, first: int) -> Node | None:
        return self.below[first]

    def put(self, first: int, child: Node) -> Many:
        self.below[first] = child
        return self

    def children(self) -> Iterable[Node]:
        return (child for child in self.below if child)


class Node:
    """``path`` leads here from the parent. ``row`` names a string that runs through, ``ends`` the one that ends here."""

    __slots__ = ("path", "row", "ends", "layout")

    def __init__(self, path: bytes, row: int, ends: int = NOWHERE):
        self.path, self.row, self.ends, self.layout = path, row, ends, Few()


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` agree with ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    return next(k for k, byte in enumerate(path) if key[at + k : at + k + 1] != bytes([byte]))


class RadixTree:
    def __init__(self):
        self.root = Node(b"", NOWHERE)

    def insert(self, key: bytes, row: int) -> None:
        """Add a string under the number ``row``."""
        parent, node, at = None, self.root, 0
        while True:
            shared = _shared(node.path, key, at)
            if shared < len(node.path):
                fork = Node(node.path[:shared], node.row)
                node.path = node.path[shared:]
                fork.layout.put(node.path[0], node)
                parent.layout = parent.layout.put(fork.path[0], fork)
                node = fork
            at += shared
            if at == len(key):
                node.ends = row
                return
            parent, node = node, node.layout.find(key[at])
            if node is None:
                parent.layout = parent.layout.put(key[at], Node(key[at:], row, row))
                return
