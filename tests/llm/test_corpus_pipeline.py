"""The whole pipeline: every stage's decision takes effect."""

from __future__ import annotations

import shutil

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS


def test_stages_keep_the_columns_and_drop_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema
        left = kept.count()
        assert total / 2 < left < total, name


def test_last_stage_encodes_what_is_left(spark, sf0001):
    encoded = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "n_tokens", "ids", "decoded_sha256"} <= set(encoded.columns)
    assert 0 < encoded.count() < spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert encoded.where("octet_length(ids) != 4 * n_tokens").count() == 0


def test_odd_and_empty_documents(spark, sf0001, scratch_dir):
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    table = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(i, text) for i, text in enumerate([*ODD_TEXTS, *ODD_TEXTS])], "doc_id long, text string")
    table.limit(0).unionByName(odd, allowMissingColumns=True).write.parquet(f"{scratch_dir}/documents.parquet")
    # Three of the texts have no words: they are linked with nothing, so their copies may stay.
    assert 0 < corpus_pipeline.run(spark, scratch_dir).count() <= len(ODD_TEXTS) + 3
