"""The best documents of each item against scores worked out for every pair."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from carelake.llm import lexical_search
from carelake.llm.lexical_search import search_benchmark_items, search_items
from tests.llm.rows import no_documents, odd_documents, read_pandas

TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ITEMS = "item_id long, text string, score long, key string"


def terms(text) -> list[str]:
    return TERM.findall((text or "").translate(SMALL))


def every_score(docs, items, k: int = 10) -> list[tuple]:
    bags = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    total = sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            mark = 25 + 75 * bag.total() * len(bags) // total
            worth = {t: floor(1000 * log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * n // (1000 * n + 8 * mark)) for t, n in bag.items()}
            scores.append((-sum(worth.get(t, 0) for t in terms(text)), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    docs, items = (read_pandas(source, t) for t in ("documents", "benchmark"))
    expected = every_score(zip(docs["doc_id"], docs["text"], strict=True), zip(items["item_id"], items["text"], strict=True))
    assert sorted(tuple(r) for r in search_benchmark_items(spark, source).collect()) == expected


def test_classes_with_many_members(spark, monkeypatch):
    """Equal bags in other orders and with other words beside them; blocks of one item; few scores at a time."""
    monkeypatch.setattr(lexical_search, "CELLS", 7)
    docs = [(i, ["red fox runs", "runs fox, RED!", "red fox naps", "fox", "blue sky é"][i * i % 5]) for i in range(90, 0, -1)]
    items = [(1, "Red fox"), (2, "FOX fox runs"), (3, "é?"), (4, "unknown"), (5, None), (6, "")]
    found = search_items(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(items, "item_id long, text string"), block_bytes=9)
    assert sorted(tuple(r) for r in found.collect()) == every_score(docs, items)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(1, "one two", 5, "x"), (1, "another text", 5, "x"), (None, "w17 word", None, None), (2, None, None, None)]
    items = spark.createDataFrame(rows, ITEMS)
    expected = every_score([(r.doc_id, r.text) for r in docs.collect() if r.doc_id is not None], [(i or -1, t) for i, t, *_ in rows])
    found = search_items(docs, items).collect()
    assert sorted((r.item_id or -1, *r[1:]) for r in found) == expected
    assert search_items(no_documents(spark), items).count() == 0
    assert search_items(docs, items.where("false")).count() == 0
