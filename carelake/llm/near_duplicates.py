"""Near-duplicate documents: MinHash with tensored banding, then exact comparison of the candidates' shingle sets.

Documents are compared as sets of shingles (runs of words); equal sets are one *class* from the start. A class has two
small collections of MinHash pairs. Every pair of one collection combined with every pair of the other is a table key,
so m + m pairs give m * m tables. Two classes that share a key become candidates.

Candidates are not compared all with all. All classes of a bucket are compared with one *pivot*, exactly, and keep
only their difference from it. Two classes differ by the difference of their differences, so those that the pivot does
not link are settled inside the pivot's group from these short lists, in blocks of bounded size. Links that the pivot
already implies are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import small_batches
from carelake.llm.shingles import LARGEST, MULTIPLIERS, OFFSETS, Bits, mix, shingle_hashes, signed, text_or_empty
from carelake.operators.components import connected_components
from carelake.session import shared_dir

#: Words are whatever stands between ASCII white space.
IN_WORD = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
#: Share of links at the very threshold that no table may find.
MISSED = 1e-4
#: Whole texts that a Python worker gets at a time.
TEXTS = 250
#: Tasks that the classes met by one frequent class are dealt over.
SALTS = 16
#: Classes in one block of a pivot's group.
BLOCK = 512


def _sets(texts: pd.Series, words: int) -> Iterator[list[np.ndarray]]:
    """Distinct shingles of each text, some texts at a time. Only A-Z are lower-cased."""
    for _, hashes, ends in shingle_hashes((text.encode("utf-8").lower() for text in texts), IN_WORD, words):
        sets = [np.unique(own) for own in np.split(hashes, ends[:-1])]
        yield [own[:-1] if len(own) and own[-1] == LARGEST else own for own in sets]


def _class_of(shingles: np.ndarray) -> int:
    """One number for a set of shingles, the same in any order."""
    return int(signed(mix(np.add.reduce(mix(shingles ^ OFFSETS[250]), keepdims=True) ^ mix(np.bitwise_xor.reduce(shingles, keepdims=True))))[0])


def _signatures(words: int, pairs: int):
    """Per text: number of shingles, class, and two collections of ``pairs`` combined MinHash pairs."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, classes, tables = [], [], []
            for sets in _sets(batch, words):
                own = np.array([len(s) for s in sets])
                full = np.flatnonzero(own)
                table = np.zeros((len(sets), 2 * pairs), np.uint64)
                if len(full):
                    values, starts = np.concatenate(sets), np.cumsum(own[full]) - own[full]
                    least = [np.minimum.reduceat((values ^ OFFSETS[j]) * MULTIPLIERS[j], starts) for j in range(4 * pairs)]
                    for j in range(2 * pairs):
                        table[full, j] = mix(mix(least[2 * j]) + least[2 * j + 1])
                sizes.append(own)
                tables.append(signed(table))
                classes += [_class_of(s) if len(s) else 0 for s in sets]
            found = np.concatenate(tables) if tables else np.zeros((0, 2 * pairs), np.int64)
            columns = {"n": np.concatenate(sizes) if sizes else [], "class": classes}
            yield pd.DataFrame(columns | {"first": list(found[:, :pairs]), "second": list(found[:, pairs:])})

    return F.pandas_udf(compute, "n long, class long, first array<long>, second array<long>")


def _chosen_sets(words: int, sent):
    """Shingles of texts whose class is wanted, the first time a task meets the class; otherwise NULL."""

    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for sets in _sets(batch, words):
                classes = np.array([_class_of(s) if len(s) else 0 for s in sets], np.int64)
                wanted = sent.value.has(classes.view(np.uint64))
                for own, number, want in zip(sets, classes.tolist(), wanted, strict=True):
                    fresh = want and len(own) and number not in seen
                    rows.append((number, signed(own) if fresh else None))
                    if fresh:
                        seen.add(number)
            yield pd.DataFrame(rows, columns=["class", "shingles"])

    return F.pandas_udf(compute, "class long, shingles array<long>")


def _compare_block(percent: int):
    """Link the classes of a block by their differences from the pivot; returns edges that connect the linked ones."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        classes, sizes = block["class"].to_numpy(), block["n"].to_numpy()
        lengths = np.array([len(d) for d in block["difference"]])
        rows = np.repeat(np.arange(len(block)), lengths)
        values, columns, counts = np.unique(np.concatenate(list(block["difference"])), return_inverse=True, return_counts=True)
        shared = np.zeros((len(block), len(block)), np.float32)
        # Only shingles in several differences matter; they are multiplied some thousand at a time.
        numbers = np.cumsum(counts > 1) - 1
        several = (counts > 1)[columns]
        rows, columns = rows[several], numbers[columns[several]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        for at in range(0, int((counts > 1).sum()), 4096):
            first, last = np.searchsorted(columns, [at, at + 4096])
            part = np.zeros((len(block), 4096), np.float32)
            part[rows[first:last], columns[first:last] - at] = 1
            shared += part @ part.T
        apart = lengths[:, None] + lengths[None, :] - 2 * shared.astype(np.int64)
        linked = (100 - percent) * (sizes[:, None] + sizes[None, :]) >= (100 + percent) * apart
        np.fill_diagonal(linked, True)
        labels = np.arange(len(block))
        while True:
            lower = np.where(linked, labels[None, :], len(block)).min(1)
            lower = np.minimum(lower, lower[lower])
            if (lower == labels).all():
                break
            labels = lower
        joined = labels != np.arange(len(block))
        return pd.DataFrame({"a": classes[joined], "b": classes[labels[joined]]})

    return compare


def _pivots(classes: DataFrame) -> DataFrame:
    """``class`` and ``pivot``: every two classes that share a table key have a pivot in common."""
    keys = F.flatten(
        F.transform("first", lambda a, i: F.transform("second", lambda b, j: F.xxhash64(i, j, a, b)))
    )
    tables = classes.select("class", F.explode(keys).alias("key"))
    buckets = tables.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    lows = tables.join(buckets.select("key", "low"), "key").select("class", "low").distinct().checkpoint()
    # The lowest class met by a bucket's lowest one serves several buckets, so groups are compared once.
    lowest = lows.groupBy("class").agg(F.min("low").alias("pivot")).withColumnRenamed("class", "low")
    lowest = lowest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return lows.withColumn("salt", F.pmod("class", F.lit(SALTS)).cast("int")).join(lowest, ["low", "salt"]).select("class", "pivot").distinct()


def _link_classes(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` between similar classes, enough to connect all that similarity connects."""
    pairs = _pivots(classes).where("class != pivot").checkpoint()
    wanted = pairs.select("class").union(pairs.select("pivot"))
    sent = docs.sparkSession.sparkContext.broadcast(Bits(wanted, "class"))
    sets = docs.select(_chosen_sets(words, sent)(text_or_empty(docs["text"])).alias("s")).select("s.*")
    with small_batches(docs.sparkSession, TEXTS):
        sets = sets.where("shingles IS NOT NULL").dropDuplicates(["class"]).checkpoint()

    pivots = sets.select(F.col("class").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    met = pairs.join(sets, "class").join(pivots, "pivot")
    difference = F.concat(F.array_except("shingles", "pivot_shingles"), F.array_except("pivot_shingles", "shingles"))
    met = met.select("pivot", "class", F.size("shingles").alias("n"), F.size("pivot_shingles").alias("pivot_n"), difference.alias("difference"))
    linked = (100 - percent) * (F.col("n") + F.col("pivot_n")) >= (100 + percent) * F.size("difference")
    met = met.withColumn("linked", linked).checkpoint()

    groups = met.groupBy("pivot").agg(F.count_if("linked").alias("with_links"), F.count_if(~F.col("linked")).alias("without"))
    groups = groups.where("without > 0 AND with_links + without > 1")
    groups = groups.select("pivot", F.ceil(F.col("without") / BLOCK).cast("int").alias("outer"), F.ceil(F.col("with_links") / BLOCK).cast("int").alias("inner"))
    # Blocks pair the parts of the unlinked classes with one another and with the parts of the linked ones.
    part = F.when(F.col("linked"), F.pmod(F.xxhash64("class"), F.greatest("inner", F.lit(1)))).otherwise(F.pmod(F.xxhash64("class"), "outer")).cast("int")
    blocks = F.expr(
        """CASE WHEN linked THEN transform(sequence(0, outer - 1), o -> struct(o AS outer, -1 - part AS other))
        ELSE concat(transform(sequence(0, outer - 1), o -> struct(least(o, part) AS outer, greatest(o, part) AS other)),
                    transform(filter(sequence(0, inner), i -> i < inner), i -> struct(part AS outer, -1 - i AS other))) END"""
    )
    dealt = met.join(groups, "pivot").withColumn("part", part).select("pivot", "class", "n", "difference", F.explode(blocks).alias("block"))
    inside = dealt.groupBy("pivot", "block").applyInPandas(_compare_block(percent), "a long, b long")
    return met.where("linked").select(F.col("class").alias("a"), F.col("pivot").alias("b")).union(inside)


def _group(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): shingles, a hash of the text, and ``own`` and ``smallest``, the places
    of the row and of its component's first row in the order of ids (NULL last) and text hashes."""
    shared_dir(docs.sparkSession)
    # The fewest pairs that leave less than MISSED of the links at the threshold without a common key.
    pairs = ceil(log(MISSED / 2) / log(1 - (percent / 100) ** 2)) if percent < 100 else 1
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    signed_docs = docs.select(place.alias("own"), _signatures(words, pairs)(text_or_empty(F.col("text"))).alias("s"))
    with small_batches(docs.sparkSession, TEXTS):
        found = signed_docs.select("own", "s.*").checkpoint()
    classes = found.where("n > 0").select("class", "first", "second").dropDuplicates(["class"])
    components = connected_components(_link_classes(docs, classes, words, percent))
    # The first row of every class, then of every component.
    firsts = found.where("n > 0").groupBy("class").agg(F.min("own").alias("class_first"))
    member = firsts.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = member.groupBy("component").agg(F.min("class_first").alias("smallest"))
    labels = member.join(smallest, "component").select("class", "smallest")
    rows = found.select("own", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("class")).alias("class"))
    return rows.join(labels, "class", "left").withColumn("smallest", F.coalesce("smallest", "own")).drop("class")


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets of distinct shingles share at least ``percent`` percent of their union.
    ``component_id`` is the smallest id that links lead to, the document's own included, and ``kept`` marks the document
    that has it. A text of fewer than ``words`` words is one shingle; one without words, or NULL, has none and is linked
    with nothing. Rows that repeat both id and text are one document. A row with a NULL id is kept only if its component
    has no id at all. Classes are told apart by 64-bit hashes of their sets. Other columns are not read.
    """
    read = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    kept = (F.col("own") == F.col("smallest")).alias("kept")
    return _group(read, words, percent).select("own.doc_id", "n_shingles", F.col("smallest.doc_id").alias("component_id"), kept)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest id; all columns stay."""
    read = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    stay = _group(read, words, percent).where(F.col("own") == F.col("smallest")).select(F.col("own.doc_id").alias("_stay_id"), F.col("own.text_hash").alias("_stay_hash")).distinct()
    same = docs[id_col].eqNullSafe(stay["_stay_id"]) & (F.xxhash64(docs[text_col]) == stay["_stay_hash"])
    return docs.join(stay, same, "left_semi").dropDuplicates([id_col, text_col])


def find_document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Near copies among all documents: three-word shingles, of which 85 percent must be shared."""
    return find_near_duplicates(spark.read.parquet(f"{source}/documents.parquet"), words=3, percent=85)
