"""Balanced shards of whole groups: contiguous ranges of ordered groups, the largest range as small as possible.

Documents with equal texts form one group, which is never split. Groups are ordered by the digest of their text.
A shard capacity is feasible if filling shard after shard, each up to the capacity, takes no more than the given
number of shards; binary search finds the smallest such capacity, and the shards are cut there. A cut is a digest,
so every row finds its own shard by comparing digests: no join, and no group is too large.

The search needs the running size of the groups near the cuts only. Groups are summed by the first digits of their
digest; blocks that could hold a cut are summed again by more digits until every cut is known exactly. The driver
sees a bounded number of block sums, whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import shared_dir

#: Hex digits of the first blocks (4096 of them) and of every further split.
FIRST_DIGITS, MORE_DIGITS = 3, 2


class Block(NamedTuple):
    """Groups whose digests begin with ``prefix``: their total size and number."""

    prefix: str
    size: int
    groups: int


def _fill(ends: list[int], blocks: list[Block], capacity: int, shards: int, hopeful: bool) -> tuple[bool, list[tuple[int, int]]]:
    """Fill shards up to ``capacity``; whether all fit, and for each cut its block and position.

    Where a cut falls inside a block of several groups, ``hopeful`` takes the furthest position that could be a
    group's end, and otherwise the cut goes before the block. So a hopeful failure proves that the capacity is too
    small, and a careful success that it suffices.
    """
    at, cuts = 0, []
    for _ in range(shards):
        if at + capacity >= ends[-1]:
            return True, cuts
        k = bisect_right(ends, at + capacity)
        before = ends[k - 1] if k else 0
        at = at + capacity if hopeful and blocks[k].groups > 1 else max(before, at)
        cuts.append((k, at))
    return False, cuts


def _smallest(ends: list[int], blocks: list[Block], shards: int, hopeful: bool) -> int:
    low, high = max(1, -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, blocks, middle, shards, hopeful)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def find_cuts(groups: DataFrame, shards: int) -> list[str]:
    """Digest prefixes at which shards 1, 2, ... begin. ``groups`` holds ``digest`` and ``size``, one row per group."""

    def sums(rows: DataFrame, digits: int) -> list[Block]:
        prefix = F.substring("digest", 1, digits).alias("prefix")
        return [Block(*row) for row in rows.groupBy(prefix).agg(F.sum("size"), F.count("*")).collect()]

    blocks = sorted(sums(groups, FIRST_DIGITS))
    while blocks:
        ends = list(accumulate(block.size for block in blocks))
        least, enough = _smallest(ends, blocks, shards, True), _smallest(ends, blocks, shards, False)
        # Every cut lies between its careful place at the least capacity and its hopeful one at the sufficient one.
        careful, hopeful = _fill(ends, blocks, least, shards, False)[1], _fill(ends, blocks, enough, shards, True)[1]
        unclear = set()
        for n, (first, _) in enumerate(careful):
            last = hopeful[n][0] if n < len(hopeful) else len(blocks) - 1
            unclear.update(k for k in range(first, last + 1) if blocks[k].groups > 1)
        if not unclear:
            return [blocks[k].prefix for k, _ in _fill(ends, blocks, enough, shards, False)[1]]
        split = [blocks[k].prefix for k in unclear]
        blocks = [block for k, block in enumerate(blocks) if k not in unclear]
        for digits in {len(prefix) for prefix in split}:
            inside = F.substring("digest", 1, digits).isin([prefix for prefix in split if len(prefix) == digits])
            blocks += sums(groups.where(inside), digits + MORE_DIGITS)
        blocks.sort()
    return []


def _slots(rows: DataFrame, shard: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``, in pieces that stay small for any shard."""
    # checkpoint() stores which piece a row belongs to, so later jobs and lost executors see the same pieces.
    stored = rows.withColumn("_piece", F.spark_partition_id()).checkpoint()
    before = F.sum("_rows").over(Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = stored.groupBy(shard, "_piece").agg(F.count("*").alias("_rows"))
    pieces = pieces.select(shard, "_piece", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(shard, "_piece").orderBy("doc_id", "text_crc32"))
    numbered = stored.withColumn("_place", place).join(pieces, [shard, "_piece"])
    return numbered.withColumn("slot", F.col("_before") + F.col("_place") - 1).drop("_piece", "_place", "_before")


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its ``shard`` (0 to ``shards`` - 1) and ``slot`` in it, sizes near equal.

    ``size`` is the text's UTF-8 bytes plus 1, so empty texts weigh something; a NULL text counts as an empty one. A
    group larger than an equal share fills a shard alone, and late shards may then stay empty. Rows with NULL or repeated ids get slots like any other.
    Other columns are not read. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("digest"),
    ).checkpoint()
    cuts = find_cuts(rows.groupBy("digest").agg(F.sum("size").alias("size")).checkpoint(), shards)
    begun = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("digest"))) if cuts else F.lit(0)
    placed = rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), begun.cast("int").alias("shard"))
    return _slots(placed, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_document_table(spark: SparkSession, source: str) -> DataFrame:
    """All documents in sixteen shards of near equal size."""
    return shard_documents(spark.read.parquet(f"{source}/documents.parquet"))
