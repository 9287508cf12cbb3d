"""Near duplicates compared with all pairs of shingle sets."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import near_duplicates
from carelake.llm.near_duplicates import find_near_duplicates, keep_one_of_each
from carelake.llm.shingles import Bits, mix
from carelake.operators.components import connected_components
from tests.llm.rows import no_documents, odd_documents, read_pandas


def shingles(text: str | None, words: int) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def smallest_linked(nodes, edges) -> dict:
    """Smallest node of each node's component, by repeated relabelling."""
    label = {node: node for node in nodes}

    def root(node):
        while label[node] != node:
            node = label[node]
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        label[max(a, b)] = min(a, b)
    return {node: root(node) for node in nodes}


def by_all_pairs(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(text, words) for i, text in texts.items()}
    holders, links = defaultdict(list), []
    for i, own in sorted(sets.items()):
        shared = Counter(j for s in own for j in holders[s])
        links += [(i, j) for j, n in shared.items() if 100 * n >= percent * (len(own) + len(sets[j]) - n)]
        for s in own:
            holders[s].append(i)
    first = smallest_linked(sets, links)
    return {i: (len(sets[i]), first[i]) for i in sets}


def found(docs, **options) -> dict[int, tuple[int, int]]:
    rows = find_near_duplicates(docs, **options).collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_documents_as_by_all_pairs(spark, sf001, words, percent):
    table = read_pandas(sf001, "documents")
    expected = by_all_pairs(dict(zip(table["doc_id"].tolist(), table["text"], strict=True)), words, percent)
    assert sum(i != first for i, (_, first) in expected.items()) > 10
    assert found(spark.read.parquet(f"{sf001}/documents.parquet"), words=words, percent=percent) == expected


def test_chain_of_edits(spark, monkeypatch):
    """Each text differs from the one before by few words: ends of the chain are linked only through the others."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = np.random.default_rng(5)
    words, texts = [f"w{k}" for k in range(400)], {}
    for i in range(60):
        texts[i] = " ".join(words)
        words[int(rng.integers(400))] = f"x{i}"
    texts |= {100 + i: " ".join(f"lone{i}x{k}" for k in range(50)) for i in range(5)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(docs, words=3, percent=85) == by_all_pairs(texts, 3, 85)


def test_odd_rows(spark):
    rows = find_near_duplicates(odd_documents(spark), words=3, percent=85).collect()
    assert len(rows) == odd_documents(spark).count()
    by_id = {r.doc_id: r for r in rows if r.doc_id not in (None, 3)}
    for empty in (0, 1, 2):
        assert (by_id[empty].n_shingles, by_id[empty].component_id, by_id[empty].kept) == (0, empty, True)
    # The row without an id repeats document 4, which therefore stays instead of it.
    unnamed = [r for r in rows if r.doc_id is None]
    assert sorted((r.n_shingles, r.component_id, r.kept) for r in unnamed if r.n_shingles) == [(1, 4, False)]
    assert find_near_duplicates(no_documents(spark)).count() == 0


def test_one_of_each_stays(spark):
    docs = odd_documents(spark)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted([*range(15), 3])
    assert [r.text for r in rows if r.doc_id is None] == [None]
    assert {r["_text_hash"] for r in rows} <= {1, None}
    assert keep_one_of_each(no_documents(spark)).count() == 0


def test_components_of_random_graphs(spark):
    rng = np.random.default_rng(1)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(1000, 1060)]
    graph = spark.createDataFrame(edges, "a long, b long")
    expected = smallest_linked({n for e in edges for n in e}, edges)
    assert {r.node: r.component for r in connected_components(graph).collect()} == {n: c for n, c in expected.items() if n != c}


def test_the_driver_collects_only_pieces_of_a_bitmap(spark, monkeypatch):
    """A set of many keys costs the driver no more memory than one of few."""
    keys = spark.range(50_000).select(F.xxhash64("id").alias("key")).union(spark.createDataFrame([(0,), (-1,)], "key long"))
    members = np.array([row.key for row in keys.collect()], np.int64).view(np.uint64)
    counts, collect = [], type(keys).collect
    monkeypatch.setattr(type(keys), "collect", lambda self: counts.append(len(rows := collect(self))) or rows)
    monkeypatch.setattr(type(keys), "toLocalIterator", lambda self, prefetchPartitions=False: iter(self.collect()))
    held = Bits(keys, "key")
    assert sum(counts) <= 256
    assert held.has(members).all() and held.has(mix(members + np.uint64(1))).mean() < 0.01
