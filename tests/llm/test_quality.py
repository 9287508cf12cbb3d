"""The quality classifier on labels that it has not seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.llm import quality
from carelake.llm.quality import keep_good, score_documents, train_quality_model
from tests.llm.rows import no_documents, odd_documents, read_pandas


def test_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    rows = score_documents(docs, labels).toPandas().merge(read_pandas(sf001, "labels"), on="doc_id")
    held = rows[rows["held_out"] & rows["quality"].isin([0, 1])]
    assert len(held) > 30
    assert (held["predicted"] == held["quality"]).mean() > 0.85
    good, bad = held[held["quality"] == 1]["score"], held[held["quality"] == 0]["score"]
    assert (good.to_numpy()[:, None] > bad.to_numpy()[None, :]).mean() > 0.9


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (5, 0), (0, 1), (1, 0), (None, 1), (6, None), (7, 5), (4, 1)]])
def test_few_labels_and_odd_rows(spark, labels):
    known, docs = spark.createDataFrame(labels, "doc_id long, quality int"), odd_documents(spark)
    rows = score_documents(docs, known).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out is not None for r in rows)
    assert keep_good(docs, known).columns == docs.columns
    assert keep_good(docs, known, threshold=0).count() == docs.count()
    assert score_documents(no_documents(spark), known).count() == keep_good(no_documents(spark), known).count() == 0


def test_labels_beyond_the_text_do_not_matter(spark, sf0001):
    """The score of a text is the same under another id, language and source."""
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    copies = docs.withColumns({"doc_id": F.col("doc_id") + 10**9, "lang": F.lit("xx"), "source": F.lit("y")})
    scores = {r.doc_id: r.score for r in score_documents(docs.unionByName(copies), labels).collect()}
    assert all(scores[i + 10**9] == scores[i] for i in scores if i < 10**9)


@pytest.mark.parametrize("sample", [100, 12_000])
def test_copies_of_a_labelled_text_count_once(spark, sf001, sample):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    labels, docs = labels.where("quality IN (0, 1)").select("doc_id", "quality"), docs.select("doc_id", "text")
    poor = docs.join(labels.where("quality = 0"), "doc_id").orderBy("text").limit(1).drop("doc_id")
    copies = spark.range(10**9, 10**9 + labels.count() // 2).withColumnRenamed("id", "doc_id").crossJoin(poor)
    more = docs.unionByName(copies.drop("quality")), labels.unionByName(copies.drop("text"))
    assert train_quality_model(*more, sample) == train_quality_model(docs, labels, sample)


def test_the_sample_is_bounded_by_size(spark, monkeypatch):
    """Texts of over a hundredth of the bound are not learned from; the rest is thinned."""
    rows = [(i, f"{'good' if i % 2 else 'poor'} text {i} " * 5) for i in range(400)] + [(1000, "long " * 1000), (1001, "very long " * 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    assert train_quality_model(docs.where("doc_id >= 1000"), labels, sample_bytes=100_000).good == b""
    seen, build = [], quality._dictionary
    monkeypatch.setattr(quality, "_dictionary", lambda texts: seen.append(len(texts)) or build(texts))
    for size in (10**9, 12_000):
        train_quality_model(docs, labels, sample_bytes=size)
    assert sum(seen[:2]) > 250 and 0 < sum(seen[2:]) < 130


def test_texts_are_not_collected_all_at_once(spark, sf0001, monkeypatch):
    """They reach the driver one partition after the other; only counts are collected."""
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    counts, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: counts.append(len(rows := collect(self))) or rows)
    assert train_quality_model(docs, labels).good
    assert max(counts, default=0) <= 1
