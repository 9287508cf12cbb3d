"""Find benchmark items inside documents: containment search with MinHash, made exact by counting shingles.

A short item is a tiny part of a long document, so their MinHash values hardly ever agree. Items are therefore
partitioned by size, and for each size class a document is searched in overlapping windows of about that size: any
passage as long as an item lies whole in one of them. The least value of a window under some hash function equals
the item's with a probability of at least their similarity, about a fifth or more; with ``HASHES`` functions a
contained item is missed less than once in a thousand times. A document and an item that agree are confirmed if the
document holds enough of the item's shingles.

Many items may begin with one phrase that many documents hold too. So the two are not paired by just any agreement: a
document that holds enough of an item must hold one of its rarest shingles, and only these bring them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import small_batches
from carelake.llm.shingles import LARGEST, MULTIPLIERS, OFFSETS, Bits, mix, shingle_hashes, signed, text_or_empty
from carelake.session import shared_dir

HASHES = 40
#: Words are runs of letters and digits in lower case; bytes from 128 on belong to letters.
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


def _shingles(texts: pd.Series, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return shingle_hashes((text.lower().encode("utf-8") for text in texts), IN_WORD, words)


def _keys(values: np.ndarray, function: int, size_class: int) -> np.ndarray:
    return mix(values ^ np.array([function * 64 + size_class + 1], np.uint64) * MULTIPLIERS[200])


def _item_hashes(words: int):
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, hashes, ends in _shingles(batch, words):
                for own in np.split(hashes, ends[:-1]):
                    own = np.unique(own[own != LARGEST])
                    size = int(len(own) - 1).bit_length() if len(own) else 0
                    least = [((own ^ OFFSETS[j]) * MULTIPLIERS[j]).min(keepdims=True) for j in range(HASHES)] if len(own) else []
                    keys = [int(signed(_keys(value, j, size))[0]) for j, value in enumerate(least)]
                    rows.append((size, signed(own).tolist(), keys))
            yield pd.DataFrame(rows, columns=["size_class", "shingles", "keys"])

    return F.pandas_udf(compute, "size_class int, shingles array<long>, keys array<long>")


def _search(words: int, classes: list[int], sent):
    """Per text, the keys of windows that agree with some item and the shingles that items hold; NULL without a key."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys, shingles = sent.value
        smallest, largest = min(classes), max(classes)
        for batch in batches:
            found: list[tuple] = [(None, None)] * len(batch)
            for first, hashes, ends in _shingles(batch, words):
                n = len(hashes)
                padded = np.full(-(-n // (1 << largest)) << largest, LARGEST)
                gone = np.flatnonzero(hashes == LARGEST)
                hits: dict[int, set[int]] = {}
                for j in range(HASHES):
                    np.multiply(hashes ^ OFFSETS[j], MULTIPLIERS[j], out=padded[:n])
                    padded[gone] = LARGEST
                    least = padded.reshape(-1, 1 << smallest).min(1)
                    for size in range(smallest, largest + 1):
                        if size > smallest:
                            least = least.reshape(-1, 2).min(1)
                        if size not in classes:
                            continue
                        windows = np.minimum(least, np.append(least[1:], LARGEST))
                        own = _keys(windows, j, size)
                        for k in np.flatnonzero(keys.has(own) & (windows != LARGEST)):
                            # A window may reach into the next texts: all that hold the least value may hold the item.
                            begin = int(k) << size
                            places = begin + np.flatnonzero(padded[begin : begin + (2 << size)] == windows[k])
                            for text in set(np.searchsorted(ends, places, side="right").tolist()):
                                hits.setdefault(text, set()).add(int(signed(own[k : k + 1])[0]))
                for text, agreed in hits.items():
                    held = np.unique(hashes[ends[text - 1] if text else 0 : ends[text]])
                    found[first + text] = sorted(agreed), signed(held[shingles.has(held)]).tolist()
            yield pd.DataFrame(found, columns=["keys", "shingles"], dtype=object)

    return F.pandas_udf(search, "keys array<long>, shingles array<long>")


def _rarest(item_shingles: DataFrame, containment: float) -> DataFrame:
    """``item``, ``shingle``: the item's shingles that fewest items hold, so many that a document which holds the given
    share of the item holds one of them."""
    held = item_shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    ordered = item_shingles.join(held, "shingle").groupBy("item").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
    # A hair is taken off, so that rounding never makes the needed number too large.
    needed = F.greatest(F.ceil(F.size("s") * F.lit(containment) - 1e-6).cast("int"), F.lit(1))
    return ordered.select("item", F.explode(F.slice("s.shingle", F.lit(1), F.size("s") - needed + 1)).alias("shingle"))


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, words: int = 5, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and ``containment``.

    A document contains an item if it holds at least the given share of the item's distinct shingles of ``words``
    words, anywhere in its whole text; case and punctuation do not count. An item of fewer words is one shingle and is
    found only in a document of just these words. NULL and empty texts contain nothing and are contained in nothing.
    Repeated items and documents are each compared; of the tables only ids and texts are read. ``text_hash`` (xxhash64
    of the text) tells apart documents that share an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    items = benchmark.select("item_id", F.monotonically_increasing_id().alias("item"), _item_hashes(words)(text_or_empty(benchmark["text"])).alias("h"))
    items = items.select("item_id", "item", "h.*").where(F.size("shingles") > 0).checkpoint()
    classes = sorted(row[0] for row in items.select("size_class").distinct().collect())
    result = "doc_id", "item_id", "shared", "item_shingles", "containment", "text_hash"
    if not classes:
        kinds = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, shared long, item_shingles int, containment double, text_hash long"
        return spark.createDataFrame([], f"doc_id {docs.schema[id_col].dataType.simpleString()}, {kinds}")
    item_keys = items.select("item", F.explode("keys").alias("key"))
    item_shingles = items.select("item", F.explode("shingles").alias("shingle"))
    sent = spark.sparkContext.broadcast((Bits(item_keys, "key"), Bits(item_shingles, "shingle")))

    place = docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash")
    searched = docs.select(*place, _search(words, classes, sent)(text_or_empty(docs[text_col])).alias("found"))
    hits = searched.where("found.keys IS NOT NULL").select("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), "found.*")
    with small_batches(spark):
        hits = hits.checkpoint()
    pairs = hits.select("row", F.explode("shingles").alias("shingle")).join(_rarest(item_shingles, containment), "shingle").select("row", "item").distinct()
    wanted = items.select("item", "item_id", F.col("keys").alias("item_keys"), F.col("shingles").alias("item_set"))
    agreed = pairs.join(wanted, "item").join(hits, "row").where(F.arrays_overlap("keys", "item_keys"))
    shared = F.size(F.array_intersect("shingles", "item_set")).cast("long")
    confirmed = agreed.select("doc_id", "text_hash", "item_id", shared.alias("shared"), F.size("item_set").alias("item_shingles"))
    confirmed = confirmed.withColumn("containment", F.col("shared") / F.col("item_shingles"))
    return confirmed.where(F.col("containment") >= containment).select(*result)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay. Options as above."""
    found = find_benchmark_items(docs, benchmark, id_col=id_col, text_col=text_col, **options)
    leaks = found.select(F.col("doc_id").alias("_leak_id"), F.col("text_hash").alias("_leak_hash")).distinct()
    same = docs[id_col].eqNullSafe(leaks["_leak_id"]) & (F.xxhash64(docs[text_col]) == leaks["_leak_hash"])
    return docs.join(leaks, same, "left_anti")


def find_leaked_items(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items contained in the documents table."""
    return find_benchmark_items(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))
