"""Conversations as a prefix tree of formatted, tokenised turns.

Conversations that begin with the same turns share those turns' nodes. A node's tokens are written once. Nodes are
laid out depth first, so a tree is one stretch of tokens: ``start`` is a node's place in it. ``position`` counts the
tokens from the root down to the node, which is the position id of its first token. A token may attend to earlier
tokens of its own node and to its ancestors; a conversation's attention intervals are the stretches that its nodes
cover. So training on the tree gives each conversation the same context as training on it alone.

A turn is formatted as a role mark, the text and an end mark. Strings in a text that could be read as marks are made
harmless by a backslash after their first character; reading takes it out again.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding

from carelake.llm.token_counts import PIECES
from carelake.llm.tokenizer_files import read_tokenizer
from carelake.session import shared_dir

END = "<|end|>"
#: Strings with a meaning for common chat models: the marks used here begin with the first of them.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A first character, backslashes, and the rest of a control string.
MARKED = "([<\\[])(\\\\*)(?=" + "|".join(sorted({re.escape(c[1:]) for c in CONTROLS})) + ")"
HIDDEN = MARKED.replace("(\\\\*)", "\\\\(\\\\*)")
#: Characters of a text from which on it is encoded in parts.
PART = 100_000
#: A lone blank between words: the vocabulary always begins a new piece there.
BORDER = re.compile(r"(?<=\S) (?=\S)")


class ChatTree(NamedTuple):
    """``nodes``: one row per distinct run of first turns. ``members``: one row per turn of a conversation, with its node."""

    nodes: DataFrame
    members: DataFrame


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKED, "$1\\\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, HIDDEN, "$1$2")


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Encoding:
    """Encoder for a vocabulary given as lines of base64 text and rank. It has no special strings."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, vocabulary.splitlines())}
    return Encoding("chats", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def parts_of(text: str) -> Iterator[str]:
    """A long text in parts that are encoded to the same ids as the whole."""
    start = 0
    while border := BORDER.search(text, start + PART):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def tokens_of(text: Column, vocabulary) -> Column:
    """Token ids of a text column, which may hold any string. Very long texts are encoded in parts."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = _tokenizer(vocabulary.value).encode_ordinary
        for batch in batches:
            yield pd.Series([np.array(list(chain.from_iterable(map(ids_of, parts_of(text)))), np.int32) for text in batch], dtype=object)

    return F.pandas_udf(encode, "array<int>")(text)


def text_of(tokens: Column, vocabulary) -> Column:
    """Text of token ids."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = _tokenizer(vocabulary.value).decode_bytes
        for batch in batches:
            yield pd.Series([bytes_of(ids.tolist()).decode("utf-8") for ids in batch], dtype=object)

    return F.pandas_udf(decode, "string")(tokens)


def build_chat_tree(turns: DataFrame, tokenizer: str) -> ChatTree:
    """Merge conversations into a prefix tree.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns are taken in the order
    of ``turn``, NULL first, then by role and text; repeated rows are repeated turns. A NULL role or text is an empty
    one. Rows without a conversation id belong together nowhere: each is a conversation of one turn.
    ``tokenizer`` is the path of a byte-level BPE vocabulary in tiktoken's format.

    Nodes have ``node``, ``parent``, ``tree``, ``depth``, ``role``, ``start`` (place in the corpus), ``position``, the
    token ids ``head``, ``body`` and ``tail``, and ``learned``: whether ``body`` counts in the loss (assistant turns).
    Members have ``conv_id``, ``chat`` (the conversation, also without an id), ``depth`` and ``node``.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    vocabulary = spark.sparkContext.broadcast(read_tokenizer(tokenizer))
    lone = F.concat(F.lit("row "), F.monotonically_increasing_id())
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("conv_id").cast("string"), lone).alias("chat"),
        "turn",
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    ).checkpoint()
    conversation = Window.partitionBy("chat").orderBy("turn", "role", "text")
    ordered = rows.withColumn("depth", F.row_number().over(conversation))
    # Two hashes of each turn with its depth; their running exclusive-or names the run of turns up to here.
    hashes = F.xxhash64("depth", "role", "text"), F.xxhash64("text", "role", "depth", F.lit("second"))
    ordered = ordered.withColumns({"h1": hashes[0], "h2": hashes[1]})
    so_far = Window.partitionBy("chat").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    name = F.format_string("%016x%016x", F.bit_xor("h1").over(so_far), F.bit_xor("h2").over(so_far))
    named = ordered.withColumn("node", name)
    step = Window.partitionBy("chat").orderBy("depth")
    members = named.withColumn("parent", F.lag("node").over(step)).drop("h1", "h2").checkpoint()

    nodes = members.groupBy("node").agg(*(F.first(c).alias(c) for c in ("parent", "depth", "role", "text")))
    parts = {
        "head": F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>")),
        "body": escape(F.col("text")),
        "tail": F.lit(END),
    }
    nodes = nodes.select("node", "parent", "depth", "role", *(tokens_of(part, vocabulary).alias(k) for k, part in parts.items()))
    nodes = nodes.withColumn("size", F.size("head") + F.size("body") + F.size("tail")).checkpoint()
    return ChatTree(_lay_out(nodes, members), members.select("conv_id", "chat", "depth", "node"))


def _lay_out(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Give every node its place in the depth-first order and its position below the root."""
    # A conversation's path, written as its nodes' names, sorts in depth-first order; a node stands with the first
    # path that holds it. Names are shortened, as they only order siblings. Paths are sorted once and then replaced by
    # their rank, so that a long conversation's turns do not each carry its path. Equal paths may lie in several tasks.
    names = F.array_sort(F.collect_list(F.struct("depth", F.substring("node", 1, 12).alias("name"))))
    paths = members.groupBy("chat").agg(names.alias("path"))
    paths = paths.select("chat", F.array_join("path.name", "").alias("path"), F.col("path")[0]["name"].alias("tree"))
    paths = paths.repartitionByRange("path", "chat").sortWithinPartitions("path", "chat")
    ranks = paths.select("chat", "tree", F.monotonically_increasing_id().alias("rank")).checkpoint()
    sizes = members.join(nodes.select("node", "size"), "node")
    above = Window.partitionBy("chat").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("position", F.coalesce(F.sum("size").over(above), F.lit(0)))
    first = placed.join(ranks, "chat").groupBy("node").agg(F.min("rank").alias("rank"), F.first("position").alias("position"), F.first("tree").alias("tree"))
    keys = nodes.select("node", "depth", "size").join(first, "node")
    # Running sum over all nodes: ranges of the order are summed apart, and their totals (one row each) in one task.
    ranged = keys.repartitionByRange("rank", "depth").withColumn("piece", F.spark_partition_id()).checkpoint()
    before = F.sum("total").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = ranged.groupBy("piece").agg(F.sum("size").alias("total")).select("piece", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("piece").orderBy("rank", "depth").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.withColumn("inside", F.coalesce(inside, F.lit(0))).join(pieces, "piece")
    starts = starts.select("node", "tree", "position", (F.col("before") + F.col("inside")).alias("start"))
    return nodes.join(starts, "node").withColumn("learned", F.col("role") == "assistant")


def attention_intervals(tree: ChatTree) -> DataFrame:
    """Per conversation, the stretches ``[start, end)`` of tokens on its path, in order, neighbours joined."""
    spans = tree.members.join(tree.nodes.select("node", "start", "size"), "node")
    path = Window.partitionBy("chat").orderBy("depth")
    apart = F.coalesce(F.col("start") != F.lag(F.col("start") + F.col("size")).over(path), F.lit(True)).cast("int")
    runs = spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(path))
    runs = runs.groupBy("chat", "run").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("size")).alias("end"))
    return runs.groupBy("chat").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("intervals"))


def read_conversations(tree: ChatTree, tokenizer: str) -> DataFrame:
    """Turns read back from the tree's tokens: ``conv_id``, ``depth``, ``role``, ``text``, ``learned`` and ``formatted``."""
    vocabulary = tree.nodes.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    read = tree.nodes.select("node", "learned", *(text_of(F.col(k), vocabulary).alias(k) for k in ("head", "body", "tail")))
    role = F.expr("substring(head, 3, char_length(head) - 4)")
    turns = read.select("node", "learned", unescape(role).alias("role"), unescape(F.col("body")).alias("text"), F.concat("head", "body", "tail").alias("formatted"))
    return tree.members.join(turns, "node")
