"""The largest inner products against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import vector_search
from carelake.llm.vector_search import search_embedding_table, search_products
from tests.llm.rows import read_pandas

KINDS = "vec_id long, vector array<double>, score long, block int"


def all_products(ids, vectors, asked, k: int = 10) -> set[tuple]:
    whole = [[int(np.floor(1024 * x)) for x in v] for v in vectors]
    found = set()
    for i, q in zip(ids, whole, strict=True):
        if asked(i):
            scores = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), j) for j, v in zip(ids, whole, strict=True) if j != i)
            found |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings(spark, data_root, folder):
    table = read_pandas(f"{data_root}/{folder}", "embeddings").dropna(subset=["embedding"])
    table = table[[bool(np.isfinite(v.astype(float)).all()) for v in table["embedding"]]]
    expected = all_products(table["vec_id"].tolist(), [v.tolist() for v in table["embedding"]], lambda i: i % 100 == 0)
    assert {tuple(r) for r in search_embedding_table(spark, f"{data_root}/{folder}").collect()} == expected


def test_every_way_to_prune(spark, monkeypatch):
    """Vectors of very different lengths, near copies and equal ones, in many small buckets and groups."""
    monkeypatch.setattr(vector_search, "BUCKET", 20)
    monkeypatch.setattr(vector_search, "CANDIDATES", 150)
    monkeypatch.setattr(vector_search, "QUERIES", 15)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(500, 12)) * random.exponential(2, size=(500, 1)) ** 2
    vectors[100:250] = vectors[7] + random.normal(size=(150, 12)) / 100
    vectors[250:330] = vectors[7]
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)]
    found = search_products(spark.createDataFrame(rows, KINDS).repartition(3), F.col("vec_id") % 9 == 0, k=4)
    assert {tuple(r) for r in found.collect()} == all_products(range(500), vectors.tolist(), lambda i: i % 9 == 0, 4)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, None), (4, [None, 1.0]), (5, [nan]), (6, [inf, 1.0]), (None, [1.0]), (7, [-1e9, 1e10]), (8, [0.0, -1e-9])]
    found = search_products(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") >= 0)
    kept = {i: v for i, v in rows if i in (0, 1, 2, 7, 8)}
    assert {tuple(r) for r in found.collect()} == {
        (i, r, j, min(s, 2**63 - 1)) for i, r, j, s in all_products(list(kept), list(kept.values()), lambda i: True)
    }
    assert search_products(spark.createDataFrame([], KINDS), F.col("vec_id") >= 0).count() == 0
    twice = spark.createDataFrame([(1, [1.0]), (1, [2.0]), (2, [3.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in search_products(twice, F.col("vec_id") == 2, steps=1).collect()] == [(2, 1, 1, 6), (2, 2, 1, 3)]
