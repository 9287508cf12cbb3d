"""Exact search for the vectors with the largest inner products, by norm-bucketed retrieval.

An inner product is the cosine of two vectors times their lengths. Candidates are grouped by length into buckets, the
longest first. Once a query has ``k`` results, the worst of them sets the least cosine that a vector of the next bucket
must reach, given the bucket's greatest length. That local threshold picks the way to prune:

* above 1: no vector of the bucket can qualify, and the query skips it;
* high: *coordinate* pruning. A vector at a small angle to the query lies close to it in every coordinate, so only
  vectors whose values in the query's largest coordinates fall into narrow ranges are left;
* low: *length* pruning. Only vectors long enough for any angle are left.

What is left is verified by its exact product. Queries and candidates meet in groups of bounded size.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.ranking import best_of_each
from carelake.session import shared_dir

#: Vectors of near equal length that share one local threshold.
BUCKET = 2048
#: Most queries and most candidates that meet in one task at a time.
QUERIES, CANDIDATES = 4096, 65_536
#: Groups of candidates that a small table is still dealt into, so that all cores have work.
LEAST_GROUPS = 24
#: Local threshold from which on coordinates prune better than lengths.
NARROW = 0.8
#: Coordinates looked at: those where the query is largest.
FOCUS = 5
#: Allowance for rounding in lengths and angles. Products themselves are exact.
SLACK = 1e-6


def whole_vectors(table: pa.Table, width: int, steps: int) -> np.ndarray:
    """Vectors in whole numbers of ``1 / steps``, rounded down. Missing last components are 0."""
    lists = table["vector"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    vectors = np.zeros((len(lists), width))
    vectors[np.arange(width) < sizes[:, None]] = np.floor(lists.flatten().to_numpy().astype(np.float64) * steps)
    return vectors


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact; those beyond 64 bits become the nearest number within."""
    if not a.size or not b.size or np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _near_in_focus(query: np.ndarray, threshold: float, directions: np.ndarray) -> np.ndarray:
    """Places of the directions that can have a cosine of ``threshold`` with ``query``, judged by its largest coordinates."""
    focus = np.argsort(-np.abs(query))[:FOCUS]
    angles, widest = np.arccos(np.clip(query[focus], -1, 1)), np.arccos(min(threshold, 1.0))
    low, high = np.cos(np.minimum(angles + widest, np.pi)) - SLACK, np.cos(np.maximum(angles - widest, 0)) + SLACK
    near = np.arange(len(directions))
    for coordinate, least, most in zip(focus, low, high, strict=True):
        values = directions[near, coordinate]
        near = near[(values >= least) & (values <= most)]
    return near


class _Search:
    """Queries with their best results so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.directions = vectors / np.maximum(self.lengths, 1)[:, None]
        self.query = self.score = self.name = np.zeros(0, np.int64)

    def thresholds(self) -> np.ndarray:
        """Each query's least score that can still enter its results; nothing is too low while they are not full."""
        worst = np.full(len(self.ids), np.inf)
        np.minimum.at(worst, self.query, self.score)
        return np.where(np.bincount(self.query, minlength=len(self.ids)) == self.k, worst, -np.inf)

    def add(self, queries: np.ndarray, names: np.ndarray, scores: np.ndarray, least: np.ndarray) -> None:
        """Take in a table of scores, one row for each of ``queries``."""
        worst = np.iinfo(np.int64).min
        scores[self.ids[queries][:, None] == names] = worst
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        rows, columns = np.nonzero((scores >= least[:, None]) & (scores > worst))
        query = np.concatenate([self.query, queries[rows]])
        score = np.concatenate([self.score, scores[rows, columns]])
        name = np.concatenate([self.name, names[columns]])
        best = best_of_each(query, score, name, self.k)
        self.query, self.score, self.name = query[best], score[best], name[best]

    def visit(self, names: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Search a bucket, whose vectors are ordered from the longest to the shortest."""
        least = self.thresholds()
        needed = np.where(least > 0, least / np.maximum(self.lengths, 1), 0) * (1 - SLACK)
        local = needed / max(lengths[0], 1)
        directions = vectors / np.maximum(lengths, 1)[:, None]
        for q in np.flatnonzero((local >= NARROW) & (local <= 1)):
            near = _near_in_focus(self.directions[q], local[q], directions)
            if len(near):
                self.add(np.array([q]), names[near], products(self.vectors[q : q + 1], vectors[near]), least[q : q + 1])
        by_length = np.flatnonzero(local < NARROW)
        if len(by_length):
            long = np.searchsorted(-lengths, -needed[by_length].min(), side="right")
            self.add(by_length, names[:long], products(self.vectors[by_length], vectors[:long]), least[by_length])


def _search_group(k: int, steps: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        width = max([t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (queries, candidates)])
        names, vectors = candidates["vec_id"].to_numpy(), whole_vectors(candidates, width, steps)
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        state = _Search(queries["vec_id"].to_numpy(), whole_vectors(queries, width, steps), k)
        for start in range(0, len(order), BUCKET):
            bucket = order[start : start + BUCKET]
            state.visit(names[bucket], vectors[bucket], lengths[bucket])
        return pa.table({"query_id": state.ids[state.query], "vec_id": state.name, "score": state.score})

    return search


def search_products(vectors: DataFrame, is_query: Column, k: int = 10, steps: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers; other columns are not read. ``is_query`` is a
    condition on these columns. Components are taken in whole numbers of ``1 / steps``, rounded down, so that scores
    are exact whole numbers. Equal scores go to the smaller ``vec_id``.

    Rows without an id or a vector, and vectors with a NULL or non-finite component, take no part. A shorter vector
    ends in zeros. Rows that repeat an id are vectors of their own, but none is compared with a query of its id; as
    queries, their results are ranked together. Without queries the result is empty.
    """
    shared_dir(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col("vec_id").cast("long"), "vector").where(F.col("vec_id").isNotNull() & finite)
    rows, asked = valid.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(1, ceil(asked / QUERIES))
    groups = max(ceil(rows / CANDIDATES), min(LEAST_GROUPS, ceil(rows / BUCKET)), 1)

    def dealt(frame: DataFrame, block: Column, group: Column) -> DataFrame:
        return frame.withColumn("block", block).withColumn("group", group).groupBy("block", "group")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    met = dealt(valid.where(is_query), one_of(blocks), every(groups)).cogroup(dealt(valid, every(blocks), one_of(groups)))
    found = met.applyInArrow(_search_group(k, steps), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embedding_table(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest vectors of every hundredth of a folder's ``embeddings``, by inner product."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return search_products(vectors, F.col("vec_id") % 100 == 0)
