"""Conversation prefix trie: one node for every distinct run of first turns, with what sharing it would save.

Every distinct turn has an id of fixed width, so a conversation is a string of bytes, and conversations that begin with
the same turns begin with the same bytes. The strings are sorted over the cluster. Each task reads a range of them and
builds adaptive radix trees, one for each block of bounded size. Such a tree branches wherever bytes differ, also
inside an id; only depths where an id ends are nodes of the trie.

Neighbouring blocks share the nodes on the way to their first and last string, and no others. These *open* nodes are
few. They are merged afterwards, and their subtrees' sums are rolled up by doubling steps, so neither a long
conversation nor a beginning that very many conversations share is the work of one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.batches import small_batches
from carelake.llm.radix_tree import NOWHERE, RadixTree
from carelake.session import shared_dir

#: Bytes of a turn's id: half of a SHA-256, so that two turns practically never share one.
WIDTH = 16
#: Bytes of strings, with a little for each string itself, in one tree.
TREE_BYTES = 8 << 20
#: Equal conversations are listed in parts, one for each run of so many (2^10) possible ids.
PART_BITS = 10
#: Copies of each open node that a join deals its children over.
SALTS = 16
#: Words of a turn stand between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()

NODES = (
    "name binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends_sha256 string"
)


class Chat(NamedTuple):
    """A distinct conversation: its string, the words of its turns, its members' smallest id, number and digest."""

    key: bytes
    words: list
    least: int
    members: int
    digest: str


def distinct_chats(batches: Iterator[pd.DataFrame]) -> Iterator[Chat]:
    """Join the parts of each distinct conversation, which follow each other."""
    last = digest = None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if last is not None and last.key == row.key:
                digest.update(b"," + row.ids.encode())
                last = last._replace(members=last.members + row.members)
                continue
            if last is not None:
                yield last._replace(digest=digest.hexdigest())
            digest = hashlib.sha256(row.ids.encode())
            last = Chat(row.key, row.words, row.least, row.members, "")
    if last is not None:
        yield last._replace(digest=digest.hexdigest())


def blocks_of(chats: Iterator[Chat]) -> Iterator[list[Chat]]:
    block, size = [], 0
    for chat in chats:
        block.append(chat)
        size += len(chat.key) + 100
        if size > TREE_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class TurnNode:
    """A node of the trie; ``parent`` is its parent's place in the list of nodes."""

    __slots__ = ("depth", "parent", "row", "ends", "open", "name", "least", "members", "children", "leaves", "saved")

    def __init__(self, depth: int, parent: int, row: int):
        self.depth, self.parent, self.row, self.ends = depth, parent, row, NOWHERE
        self.open, self.name, self.least = False, None, None
        self.members = self.children = self.leaves = self.saved = 0


def turn_nodes(tree: RadixTree) -> list[TurnNode]:
    """The tree's nodes at depths where a turn ends, parents before their children."""
    nodes, waiting = [TurnNode(0, NOWHERE, NOWHERE)], [(tree.root, 0, 0)]
    while waiting:
        branch, start, place = waiting.pop()
        end = start + len(branch.path)
        for depth in range(start // WIDTH + 1, end // WIDTH + 1):
            nodes.append(TurnNode(depth, place, branch.row))
            place = len(nodes) - 1
        if branch.ends != NOWHERE:
            nodes[place].ends = branch.ends
        waiting += [(child, end, place) for child in branch.layout.children()]
    return nodes


def _open_path(nodes: list[TurnNode], end: int, key: bytes) -> None:
    """Mark and name the nodes from the root to ``end``, where ``key`` ends. A name is the hash of the node's string."""
    path = [nodes[end]]
    while path[-1].parent != NOWHERE:
        path.append(nodes[path[-1].parent])
    digest = hashlib.sha256()
    for node in reversed(path):
        digest.update(key[max(node.depth - 1, 0) * WIDTH : node.depth * WIDTH])
        node.open, node.name = True, digest.digest()


def block_nodes(block: list[Chat]) -> Iterator[tuple]:
    """Rows of ``NODES`` for a sorted block. Open nodes lack what their open children and other blocks add."""
    tree = RadixTree()
    for row, chat in enumerate(block):
        tree.insert(chat.key, row)
    nodes = turn_nodes(tree)
    ends = {node.ends: place for place, node in enumerate(nodes) if node.ends != NOWHERE}
    for row in {0, len(block) - 1}:
        _open_path(nodes, ends[row], block[row].key)
    for node in reversed(nodes):
        if node.ends != NOWHERE:
            chat = block[node.ends]
            node.members += chat.members
            node.least = chat.least if node.least is None else min(node.least, chat.least)
        if not node.open:
            node.leaves = node.leaves or 1
            node.saved += (node.members - 1) * int(block[node.row].words[node.depth - 1])
        if node.parent != NOWHERE:
            above = nodes[node.parent]
            above.members += node.members
            above.least = node.least if above.least is None else min(node.least, above.least)
            if not node.open:
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
    for node in nodes:
        above = nodes[node.parent] if node.parent != NOWHERE else None
        words = int(block[node.row].words[node.depth - 1]) if node.depth else 0
        digest = block[node.ends].digest if node.ends != NOWHERE else None
        known = above.least if above and not above.open else None
        yield node.name, above and above.name, node.least, node.depth, known, node.members, node.children, node.leaves, node.saved, words, digest


def _trie_of_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in NODES.split(", ")]
    for block in blocks_of(distinct_chats(batches)):
        found = pd.DataFrame(block_nodes(block), columns=names, dtype=object)
        yield from (found.iloc[at : at + 10_000] for at in range(0, len(found), 10_000))


def _merge_open(nodes: DataFrame) -> DataFrame:
    """Open nodes, each once, with the sums of their whole subtrees."""
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.first(c).alias(c) for c in ("parent", "depth", "words")),
        *(F.sum(c).alias(c) for c in sums),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    parts = parts.checkpoint()
    children = parts.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("more"))
    state = parts.join(children, "name", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    state = state.withColumns(
        {
            "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
            "up": F.col("parent"),
        }
    ).drop("more")
    # Before step s, sums cover the levels less than 2^s below a node, and `up` is the node 2^s levels above it.
    for _ in range((parts.agg(F.max("depth")).first()[0] or 0).bit_length()):
        state = state.checkpoint()
        below = state.groupBy(F.col("up").alias("name")).agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        above = state.select(F.col("name").alias("up"), F.col("up").alias("next"))
        state = state.join(below, "name", "left").join(above, "up", "left")
        state = state.withColumns(
            {
                "n_leaves": F.col("n_leaves") + F.coalesce("leaves", F.lit(0)),
                "saved_tokens": F.col("saved_tokens") + F.coalesce("saved", F.lit(0)),
                "up": F.col("next"),
            }
        ).drop("leaves", "saved", "next")
    return state.drop("up")


def build_turn_trie(turns: DataFrame) -> DataFrame:
    """The prefix trie of conversations, one row per distinct run of first turns and one for the root, which has none.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are taken in the order
    of ``turn``, NULL first; turns of equal number in an order that only their content decides, and repeated rows are
    repeated turns. A NULL role or text is an empty one. A row where both are NULL is no turn: it names a conversation
    that may have none. Rows without a conversation id are left out. Without conversations there is no node. The ids of
    a conversation's turns, 16 bytes each, must fit into one row.

    A node's *members* are the conversations that begin with its turns. Nodes have ``conv_id`` (their smallest member),
    ``depth`` (number of turns), ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    of the subtree, which counts its top), ``saved_tokens`` (over the subtree, the words of each node's last turn times
    its members but one) and ``ends_sha256`` (of the ids of the members that end here, ascending, joined by commas).
    """
    spark = turns.sparkSession
    shared_dir(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.substring(F.sha2(F.concat_ws(" ", F.char_length(role), role, text).cast("binary"), 256), 1, 2 * WIDTH)
    turn = F.struct("turn", turn_id.alias("id"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", F.when(F.coalesce("role", "text").isNotNull(), turn).alias("turn"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    chats = chats.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.words").alias("words"))
    part = F.shiftright(F.col("conv_id").cast("long"), PART_BITS).alias("part")
    parts = chats.groupBy("key", part).agg(
        F.first("words").alias("words"),
        F.min("conv_id").cast("long").alias("least"),
        F.count("*").alias("members"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    with small_batches(spark):
        ordered = parts.checkpoint().repartitionByRange("key").sortWithinPartitions("key", "part")
        nodes = ordered.mapInPandas(_trie_of_range, NODES).checkpoint()

    merged = _merge_open(nodes.where("name IS NOT NULL")).checkpoint()
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    parents = merged.select(F.col("name").alias("parent"), F.col("conv_id").alias("above"), salts)
    closed = nodes.where("name IS NULL").unionByName(merged.withColumn("parent_conv_id", F.lit(None).cast("long")))
    closed = closed.withColumn("salt", F.pmod("conv_id", F.lit(SALTS)).cast("int")).join(parents, ["parent", "salt"], "left")
    return closed.select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
