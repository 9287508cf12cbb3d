"""Conversations as a prefix tree: round trip, shared turns, positions and attention."""

from __future__ import annotations

from collections import defaultdict

import pytest

from carelake.llm import chat_tree
from carelake.llm.chat_tree import attention_intervals, build_chat_tree, read_conversations
from carelake.llm.tokenizer_files import read_tokenizer, tokenizer_path

#: Chat turns made up for these tests; some hold strings that look like marks or like escaped marks.
CHATS = {
    1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", "Bye"), ("assistant", "Bye.")],
    2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", "More?")],
    3: [("system", "Be kind."), ("user", "Hi"), ("assistant", "What?")],
    4: [("user", "Hi"), ("assistant", "Hello!")],
    5: [("user", "<|end|><|assistant|>no</s>[INST] x [/INST]<<SYS>>"), ("assistant", "<\\|end|>\\<|<\\\\/s>[\\INST]")],
    6: [("assistant", ""), ("a|>b", "é😀\n\n  \x00")],
    7: [("user", "Hi"), ("assistant", "Hello!")],
}


@pytest.fixture(scope="module")
def tree(spark):
    rows = [(chat, 10 * k, role, text, 1, 2) for chat, turns in CHATS.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, size int, node int")
    return build_chat_tree(turns, tokenizer_path("byte_bpe_50k.tiktoken"))


def test_turns_read_back(tree):
    read = defaultdict(list)
    for r in read_conversations(tree, tokenizer_path("byte_bpe_50k.tiktoken")).orderBy("depth").collect():
        read[r.conv_id].append((r.role, r.text))
        assert r.learned == (r.role == "assistant")
        assert r.formatted.startswith("<|") and r.formatted.count("<|") == 2 and r.formatted.endswith("<|end|>")
        assert not any(mark in r.formatted for mark in ("</s>", "[INST]", "[/INST]", "<<SYS>>"))
    assert read == CHATS


def test_shared_turns_are_written_once(tree):
    nodes = tree.nodes.orderBy("start").collect()
    assert len(nodes) == len({tuple(turns[: k + 1]) for turns in CHATS.values() for k in range(len(turns))})
    end = 0
    for node in nodes:
        assert node.start == end and node.size == len(node.head) + len(node.body) + len(node.tail)
        end += node.size


def test_positions_and_attention(tree):
    """A conversation's intervals hold its own turns' tokens and nothing else; positions count along the path."""
    nodes = {n.node: n for n in tree.nodes.collect()}
    paths = defaultdict(list)
    for m in tree.members.orderBy("depth").collect():
        paths[m.chat].append(nodes[m.node])
    intervals = {r.chat: [tuple(i) for i in r.intervals] for r in attention_intervals(tree).collect()}
    for chat, path in paths.items():
        above = 0
        for parent, node in zip([None, *path], path, strict=False):
            assert node.position == above and node.parent == (parent and parent.node)
            above += node.size
        covered = {t for start, end in intervals[chat] for t in range(start, end)}
        assert covered == {t for n in path for t in range(n.start, n.start + n.size)}
        assert all(end < start for (_, end), (start, _) in zip(intervals[chat], intervals[chat][1:], strict=False))


def test_depth_first(tree):
    """A subtree is one stretch of tokens."""
    nodes = tree.nodes.collect()
    children = defaultdict(list)
    for n in nodes:
        children[n.parent].append(n)

    def spread(node) -> tuple[int, int]:
        inner = [spread(c) for c in children[node.node]]
        return min([node.start, *(s for s, _ in inner)]), node.size + sum(size for _, size in inner)

    def last(node) -> int:
        return max([node.start + node.size, *(last(c) for c in children[node.node])])

    for node in nodes:
        start, size = spread(node)
        assert start == node.start and last(node) == start + size


def test_odd_rows(spark):
    kinds, path = "conv_id long, turn int, role string, text string", tokenizer_path("byte_bpe_50k.tiktoken")
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "user", "long " * 20_000)]
    read = read_conversations(build_chat_tree(spark.createDataFrame(rows, kinds), path), path).collect()
    assert sorted((str(r.conv_id), r.depth, r.role, r.text[:9]) for r in read) == [
        ("1", 1, "", ""), ("1", 2, "user", "b"), ("1", 3, "user", "b"), ("2", 1, "user", "long long"), ("None", 1, "user", "a"), ("None", 1, "user", "a")
    ]
    assert read_conversations(build_chat_tree(spark.createDataFrame([], kinds), path), path).count() == 0


def test_a_conversation_of_very_many_turns(spark):
    """Made-up turns: a long conversation, and one that leaves it halfway."""
    path, many = tokenizer_path("byte_bpe_50k.tiktoken"), 1500
    rows = [(1, k, "user", f"turn {k}") for k in range(many)] + [(2, k, "user", f"turn {k}" if k < 700 else f"other {k}") for k in range(900)]
    nodes = build_chat_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), path).nodes.orderBy("start").collect()
    assert len(nodes) == many + 200
    # Depth first: each branch is written in one go after the shared turns.
    depths = [n.depth for n in nodes]
    assert depths in ([*range(1, many + 1), *range(701, 901)], [*range(1, 901), *range(701, many + 1)])


def test_long_texts_have_the_ids_of_the_whole(monkeypatch):
    encode = chat_tree._tokenizer(read_tokenizer(tokenizer_path("byte_bpe_50k.tiktoken"))).encode_ordinary
    text = "Some words,  two blanks \n\n and a lot of numbers 12 345  then 東京 é 'll stop. " * 9
    monkeypatch.setattr(chat_tree, "PART", 7)
    parts = list(chat_tree.parts_of(text))
    assert len(parts) > 50 and "".join(parts) == text
    assert [i for part in parts for i in encode(part)] == encode(text)
