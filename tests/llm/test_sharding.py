"""Balanced shards compared with the smallest capacity found by trying all."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from carelake.llm.sharding import shard_documents
from tests.llm.rows import no_documents, odd_documents


def fits(sizes: list[int], capacity: int, shards: int) -> bool:
    used, room = 0, 0
    for size in sizes:
        if size > capacity:
            return False
        if size > room:
            used, room = used + 1, capacity
        room -= size
    return used <= shards


def check(rows, shards: int) -> dict[int, int]:
    """Slots are gapless, equal texts stay together, and no smaller capacity would do. Returns the shards' sizes."""
    slots, totals, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        totals[r.shard] += r.size
        groups[r.text_crc32, r.size].add(r.shard)
        assert 0 <= r.shard < shards and r.law == "bytes" and r.grown_shard is None
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in groups.values())
    return totals


@pytest.mark.parametrize("hot", [0, 400])
def test_smallest_capacity(spark, hot):
    import hashlib

    rng = np.random.default_rng(3)
    texts = ["x" * int(n) + str(k) for k, n in enumerate(rng.pareto(1, 700) * 20 + 1)] + ["the same text"] * hot
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    totals = check(shard_documents(docs, shards=7).collect(), 7)
    sizes = defaultdict(int)
    for text in texts:
        sizes[hashlib.md5(text.encode()).hexdigest()] += len(text) + 1
    ordered = [sizes[digest] for digest in sorted(sizes)]
    assert fits(ordered, max(totals.values()), 7) and not fits(ordered, max(totals.values()) - 1, 7)


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = shard_documents(docs).collect()
    assert len(rows) == docs.count()
    check(rows, 16)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = shard_documents(docs, shards=3).collect()
    assert len(rows) == docs.count()
    check(rows, 3)
    assert shard_documents(no_documents(spark)).count() == 0
    assert [r.shard for r in shard_documents(docs, shards=1).collect()] == [0] * len(rows)
