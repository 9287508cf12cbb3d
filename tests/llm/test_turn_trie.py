"""The prefix trie of conversations against a plain count over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from carelake.llm import turn_trie
from carelake.llm.radix_tree import Few, Many, RadixTree, Some
from carelake.llm.turn_trie import build_turn_trie

KINDS = "conv_id long, turn int, role string, text string, depth long, name string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The expected nodes, from the members of every prefix."""
    members, children = defaultdict(set), defaultdict(set)
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(chat)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, set()
    for prefix in sorted(members, key=len, reverse=True):
        below, own = children[prefix], members[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = (len(own) - 1) * (len(prefix[-1][1].split()) if prefix else 0) + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(own) if len(chats[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.add((min(own), len(prefix), parent, len(own), len(below), leaves[prefix], saved[prefix], digest))
    return found


def trie_of(spark, chats) -> list[tuple]:
    rows = [(chat, k, role, text, k, "x") for chat, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows += [(chat, None, None, None, None, None) for chat in chats]
    random.Random(3).shuffle(rows)
    return [tuple(r) for r in build_turn_trie(spark.createDataFrame(rows, KINDS)).select(COLUMNS).collect()]


@pytest.mark.parametrize("tree_bytes", [turn_trie.TREE_BYTES, 300])
def test_every_prefix(spark, monkeypatch, tree_bytes):
    """Trees of a few strings each give the same nodes as large ones, also on a long shared path."""
    monkeypatch.setattr(turn_trie, "TREE_BYTES", tree_bytes)
    pick = random.Random(1)
    # Chat turns made up for this test.
    chats = {c: [("user", "w " * pick.randrange(3)) for _ in range(pick.randrange(6))] for c in range(-20, 300)}
    long = [("user", f"turn {k}") for k in range(70)]
    chats |= {1000 + c: long[: 70 - c % 9] + [("assistant", "end")] * (c % 2) for c in range(40)}
    chats |= {5000 + 700 * c: [("user", "copied often")] for c in range(30)}
    found = trie_of(spark, chats)
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(chats)


def test_odd_rows(spark):
    rows = [(None, 0, "user", "a"), (1, None, None, ""), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 5, "", None), (3, 1, None, None)]
    found = build_turn_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {tuple(r) for r in found.collect()} == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: []})
    assert build_turn_trie(spark.createDataFrame([], KINDS)).count() == 0


def test_layouts_grow():
    """A node takes the smallest layout that holds its children, and keeps them all."""
    tree, kinds = RadixTree(), []
    for first in range(255, -1, -1):
        tree.insert(bytes([first, 7, 7]), first)
        kinds.append((type(tree.root.layout), getattr(tree.root.layout, "room", None)))
    assert [kinds.index(k) for k in dict.fromkeys(kinds)] == [0, 4, 16, 48]
    assert list(dict.fromkeys(k for k, _ in kinds)) == [Few, Some, Many]
    assert sorted(child.ends for child in tree.root.layout.children()) == list(range(256))
    assert all(tree.root.layout.find(b).path == bytes([b, 7, 7]) for b in range(256))
