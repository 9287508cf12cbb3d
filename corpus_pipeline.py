"""From raw documents to training tokens: drop poor texts, near copies and benchmark leaks, then encode what is left.

Each stage takes the documents that the stage before it kept, as written to Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.batches import small_batches
from carelake.llm.decontamination import drop_contaminated
from carelake.llm.near_duplicates import keep_one_of_each
from carelake.llm.quality import keep_good
from carelake.llm.token_automaton import encode_documents
from carelake.llm.tokenizer_files import tokenizer_path
from carelake.session import shared_dir


def in_small_batches(spark: SparkSession, result: DataFrame) -> DataFrame:
    """Compute a stage now, a thousand texts at a time, so that very long ones do not meet in one batch."""
    shared_dir(spark)
    with small_batches(spark):
        return result.checkpoint()


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return in_small_batches(spark, keep_good(docs, spark.read.parquet(f"{source}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{source}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of every document, with a digest of the text decoded from them."""
    return in_small_batches(spark, encode_documents(docs, tokenizer_path("word_bpe_49k.json"), ("ids", "decoded_sha256")))


STAGES = [
    ("quality", drop_poor_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents table. What each stage keeps is written to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
