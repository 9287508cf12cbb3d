"""Made-up documents with odd texts and ids, and with extra columns named like those the operators use inside."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, class long, n int, size long, digest string, _text_hash long, score double"

#: Texts made up for these tests: control characters, special strings, rare letters and endless repetition.
ODD_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "One two",
    "Hello, WORLD! It's 2024; don't   stop.\n\n  Indented\ttext   here　.",
    "a\x1cb\x1dc\x1ed\x1fe \x85 f\x0bg\x0ch",
    "<|endoftext|> <|startoftext|>x<|endoftext|><|endoftex",
    "ΟΔΟΣ Σ ΣΑΣ İstanbul ǅ ﬁ ½ Ⅷ é ́x ß ẞ",
    "😀😀👨‍👩‍👧 東京は日本の首都です。 العربية हिन्दी ไทย",
    "'s 't're 'LL I'Ve ''s x's",
    "​zero‍width﻿ � \x00 nul",
    "ab" * 3000,
    "word " * 4000,
    " ".join(f"w{i}" for i in range(9000)),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Every odd text, with NULL and repeated ids, repeated rows and NULLs in the extra columns."""
    rows = [(i, text, i, None, None, "x", 1, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "One two", None, 1, 2, None, None, 0.5), (None, None, *[None] * 6), rows[5], rows[5], (3, "another text", *[None] * 6)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def read_pandas(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
