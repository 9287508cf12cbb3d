"""Benchmark items in documents, compared with the shingle sets of all pairs."""

from __future__ import annotations

import re

from carelake.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.rows import no_documents, odd_documents, read_pandas


def shingles(text: str | None) -> set:
    found = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_documents_as_by_all_pairs(spark, sf001):
    docs, items = read_pandas(sf001, "documents"), read_pandas(sf001, "benchmark")
    sets = {item: s for item, text in zip(items["item_id"], items["text"], strict=True) if (s := shingles(text))}
    expected = {}
    for doc, text in zip(docs["doc_id"], docs["text"], strict=True):
        own = shingles(text)
        expected |= {(doc, item): len(own & s) for item, s in sets.items() if len(own & s) >= 0.8 * len(s)}
    assert expected
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark")]
    assert {(r.doc_id, r.item_id): r.shared for r in find_benchmark_items(*tables).collect()} == expected
    kept = {r.doc_id for r in drop_contaminated(*tables).select("doc_id").collect()}
    assert kept == set(docs["doc_id"]) - {doc for doc, _ in expected}


def test_short_item_inside_a_long_text(spark):
    """The same made-up item at the start, at the end, reworded in part, and absent."""
    item = " ".join(f"item{k}" for k in range(30))
    filler = " ".join(f"filler{k}" for k in range(20_000))
    changed = item.replace("item0 ", "other ").replace(" item29", " other")
    half = " ".join(f"item{k}" for k in range(15))
    texts = [f"{item} {filler}", f"{filler} {item.upper()}!", f"{filler} {changed}, {filler}", f"{half} {filler}", filler]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, "lone words"), (3, None), (None, "")], "item_id long, text string")
    found = find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.shared) for r in found) == [(0, 26), (0, 26), (1, 26), (1, 26), (2, 24), (2, 24)]


def test_neighbouring_texts_that_hold_the_same_item(spark):
    """Made-up pairs of texts that are nothing but an item, placed so that most search windows span both."""
    items = [" ".join(f"item{k}x{n}" for n in range(37)) for k in range(60)]
    fillers = [" ".join(f"filler{k}x{n}" for n in range(182 if k else 192)) for k in range(60)]
    texts = [text for filler, item in zip(fillers, items, strict=True) for text in (filler, item, item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k // 3) for k in range(len(texts)) if k % 3]


def test_items_and_documents_that_share_an_opening_phrase(spark):
    """Made-up items: all begin alike, some are hardly more than that. Documents hold the phrase and one item's rest."""
    phrase = " ".join(f"phrase{k}" for k in range(20))
    items = [f"{phrase} " + " ".join(f"rest{n}x{k}" for k in range(3 if n % 10 == 0 else 25)) for n in range(60)]
    texts = [f"before all {items[n]} and after" if n % 2 else f"{phrase} own{n} and nothing else" for n in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    sets = [shingles(item) for item in items]
    expected = {(n, k): len(own & s) for n, own in enumerate(map(shingles, texts)) for k, s in enumerate(sets) if len(own & s) >= 0.8 * len(s)}
    assert {(r.doc_id, r.item_id): r.shared for r in found} == expected and len(expected) > 300


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "one two"), (None, "w5 w6 w7 w8 w9 w10 w11"), (3, None), (4, "")], "item_id long, text string")
    found = find_benchmark_items(docs, items)
    # Document 4 is there once, its copy without an id as well.
    assert sorted((str(r.doc_id), str(r.item_id)) for r in found.collect()) == [("14", "None"), ("4", "1"), ("None", "1")]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    for nothing in (no_documents(spark), docs):
        assert find_benchmark_items(nothing, items.limit(0)).count() == 0
        assert drop_contaminated(nothing, items.limit(0)).count() == nothing.count()
    assert find_benchmark_items(no_documents(spark), items).count() == 0
