"""Ranked lexical search: the documents that best match each item of a benchmark by their weighted common terms.

An item can only see its own terms in a document. So documents are reduced to a *bag*: how often they hold each term of
the items' vocabulary, and a mark for their length. Documents with equal bags and marks get the same score for every
item. They form one class, found by a hash and verified on the bags themselves, which is scored once. Only the members
of the best classes are looked up again, in ascending order of their ids.

Items are searched in blocks of bounded size, each with one pass over the documents, so the index that tasks hold
doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import small_batches
from carelake.llm.ranking import best_of_each
from carelake.session import shared_dir

#: What each byte of a text becomes: letters, digits and everything outside ASCII stay, capitals A-Z become small, the rest are blanks.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Text of the items searched in one pass.
BLOCK_BYTES = 4 << 20
#: Scores held in memory at a time: classes times items.
CELLS = 4_000_000


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text: the longest runs of letters and digits, where all characters beyond ASCII count as letters."""
    return bytes(text or b"").translate(FOLD).split()


class ItemIndex:
    """Which items hold each term, and how often. Terms have numbers from 0."""

    def __init__(self, texts: list[bytes | None]):
        bags = [Counter(terms_of(text)) for text in texts]
        self.numbers = {term: k for k, term in enumerate(dict.fromkeys(term for bag in bags for term in bag))}
        self.size = len(texts)
        held: list[list[tuple[int, int]]] = [[] for _ in self.numbers]
        for item, bag in enumerate(bags):
            for term, count in bag.items():
                held[self.numbers[term]].append((item, count))
        self.held = [np.array(pairs, np.int64).T for pairs in held]


def _lists(values: list, ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def _read_bags(index):
    """Each document's number of terms and its bag: the items' terms in it, by number, with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = index.value.numbers.get
        for batch in batches:
            lengths, terms, counts, ends = [], [], [], [0]
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                found = terms_of(text)
                bag = Counter(map(number_of, found))
                bag.pop(None, None)
                order = sorted(bag)
                lengths.append(len(found))
                terms += order
                counts += map(bag.get, order)
                ends.append(len(terms))
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), _lists(terms, ends), _lists(counts, ends)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return read


def _scores(part: pa.RecordBatch, index: ItemIndex, weights: np.ndarray) -> np.ndarray:
    """Score of every item (row) for every class (column) of ``part``."""
    scores = np.zeros((index.size, len(part)), np.int64)
    terms, counts = part["terms"], part["counts"].flatten().to_numpy().astype(np.int64)
    of = np.repeat(np.arange(len(part)), terms.value_lengths().to_numpy())
    marks, terms = part["m"].to_numpy()[of], terms.flatten().to_numpy()
    worth = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * marks))
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(np.diff(terms[order], prepend=-1))
    for places in np.split(order, starts[1:]) if len(order) else []:
        items, repeats = index.held[terms[places[0]]]
        scores[items[:, None], of[places]] += repeats[:, None] * worth[places]
    return scores


def _best_classes(index, weights: np.ndarray, k: int):
    """The ``k`` best classes of each item among those of a partition; equal scores go to the smaller first document."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = None, max(1, CELLS // index.value.size)
        for batch in batches:
            for part in (batch.slice(at, rows) for at in range(0, len(batch), rows)):
                scores = _scores(part, index.value, weights)
                least = np.partition(scores, -k, axis=1)[:, -k, None] if len(part) > k else 0
                items, classes = np.nonzero((scores >= least) & (scores > 0))
                named = part.select(["first", "key"]).take(pa.array(classes))
                found = pa.table([pa.array(items), pa.array(scores[items, classes]), *named.columns], ["item", "score", "first", "key"])
                best = found if best is None else pa.concat_tables([best, found])
                best = best.take(pa.array(best_of_each(*(best[c].to_numpy() for c in ("item", "score", "first")), k)))
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return search


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    spark = docs.sparkSession
    index = ItemIndex([item.text for item in items])
    shared = spark.sparkContext.broadcast(index)
    with small_batches(spark):
        bags = docs.mapInArrow(_read_bags(shared), "doc_id long, n long, terms array<int>, counts array<int>").checkpoint()
    total = bags.where("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(index.numbers))
    for term, documents in bags.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = documents
    weights = np.floor(1000 * np.log((2 * total.documents + 2) / (2 * holders + 1))).astype(np.int64)

    mark = F.expr(f"25 + (75 * n * {total.documents}L) div {total.terms or 1}L")
    marked = bags.where("size(terms) > 0").select("doc_id", "terms", "counts", mark.alias("m"))
    marked = marked.withColumn("key", F.xxhash64("terms", "counts", "m"))
    same = ["key", "terms", "counts", "m"]
    classes = marked.groupBy(*same).agg(F.min("doc_id").alias("first"))
    found = classes.mapInArrow(_best_classes(shared, weights, k), "item long, score long, first long, key long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank").checkpoint()

    # At most k classes for each item of the block, so their keys fit every task.
    members = marked.join(F.broadcast(best.select("key").distinct()), "key", "left_semi")
    members = members.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))).where(F.col("place") <= k)
    members = members.groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("docs"))
    members = members.select("key", F.col("docs")[0].alias("first"), "docs")
    ranked = best.join(members, ["key", "first"]).select("item", "score", F.explode("docs").alias("doc_id"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each item's ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are not read. A term
    counts more the fewer documents hold it, and less the longer a document is. All figures but a term's weight are
    whole numbers, so scores are the same on every machine. Documents without a common term are not listed, and equal
    scores go to the smaller ``doc_id``.

    A NULL or empty text has no terms: such an item finds nothing, and such a document counts nowhere. Documents without
    an id are left out. Rows that repeat an id are documents or items of their own. Without documents or items the
    result is empty.
    """
    shared_dir(docs.sparkSession)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    read = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("at")).checkpoint()
    blocks = ceil((read.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    parts = [_search_block(docs, read.where(F.col("at") % blocks == b).collect(), k) for b in range(blocks)]
    return reduce(DataFrame.union, parts or [docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")])


def search_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """The ten documents of a folder's ``documents`` that best match each item of its ``benchmark``."""
    return search_items(*(spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "benchmark")))
