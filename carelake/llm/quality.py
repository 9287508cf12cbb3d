"""A quality classifier from compression: text is good if it compresses better with what good texts share.

Two zstandard dictionaries are trained, one on good and one on bad labelled texts. A text is compressed with each,
piece by piece so that the dictionaries matter for long texts too. The difference of the two sizes, divided by their
sum, is calibrated to a probability by a logistic regression on labelled texts the dictionaries have not seen. It
also gets the size relative to the text, since endless repetition compresses equally well with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text compressed at a time, and the largest dictionary.
PIECE, DICTIONARY = 2048, 112 << 10


class QualityModel(NamedTuple):
    """Trained dictionaries and the weights of the calibration (constant, difference, log of relative size)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    if dictionary:
        shared.precompute_compress(level=1)
    plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return zstandard.ZstdCompressor(level=1, dict_data=shared if dictionary else None, **plain)


def _pieces(text: bytes | memoryview) -> list[bytes | memoryview]:
    return [text[at : at + PIECE] for at in range(0, len(text), PIECE)]


class ArrowTexts:
    """The UTF-8 bytes of an Arrow column's texts, one at a time and not copied; NULL is empty."""

    def __init__(self, column: pa.Array):
        self.column = column

    def __len__(self) -> int:
        return len(self.column)

    def __iter__(self) -> Iterator[memoryview]:
        for text in self.column:
            yield memoryview(text.as_buffer() if text.is_valid else b"")


def _measure(texts: list[bytes] | ArrowTexts, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: 1, the normalised difference of the compressed sizes, and the log of their mean per byte of text."""
    found = np.zeros((len(texts), 3))
    with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
    for k, text in enumerate(texts):
        if pieces := _pieces(text):
            a, b = sum(len(with_good(p)) for p in pieces), sum(len(with_bad(p)) for p in pieces)
            found[k] = 1, (b - a) / (a + b), np.log((a + b) / 2 / sum(map(len, pieces)))
        else:
            found[k, 0] = 1
    return found


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [piece for text in texts for piece in _pieces(text) if len(piece) > 16]
    try:
        return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, pieces)) // 10), pieces).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few texts for a trained dictionary: their own bytes serve
        return b"".join(pieces)[:DICTIONARY]


def _calibrate(x: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a slight pull towards 0 so that separable texts have an answer."""
    centre, spread = x[:, 1:].mean(0), x[:, 1:].std(0) + 1e-9
    z = np.column_stack([x[:, 0], (x[:, 1:] - centre) / spread])
    weights, pull = np.zeros(3), np.diag([1e-6, 1e-2, 1e-2]) * len(z) / 10
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z + pull + 1e-9 * np.eye(3)
        weights = weights - np.linalg.solve(curve, z.T @ (p - labels) + pull @ weights)
    slopes = weights[1:] / spread
    return float(weights[0] - slopes @ centre), float(slopes[0]), float(slopes[1])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: int = 12_000, sample_bytes: int = 200 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Learn from the texts that ``labels`` calls good (``quality`` 1) or bad (0) by their ``doc_id``.

    Copies of a text with the same label count once, so that a common text weighs no more than a rare one. At most
    ``sample`` texts are used, chosen by their hash; they are the only ones the driver sees. Where they would have more
    than about ``sample_bytes`` in all, fewer are chosen, and none of over a hundredth of that. Every third one
    calibrates and the others make the dictionaries. Without labels of both kinds every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col("quality").cast("int"))
    text = F.coalesce(docs[text_col], F.lit(""))
    # Hashed before the join, so that counting moves no texts and thinning comes first.
    hashed = docs.select(docs[id_col].alias("_id"), text.alias("text"), F.xxhash64(text).alias("hash"), F.xxhash64(text, F.lit("sample")).alias("draw"))
    size = F.octet_length("text")
    usable = hashed.withColumn("size", size).where(F.col("size") <= sample_bytes // 100).join(known, F.col("_id") == F.col("_labelled"))
    total, total_bytes = usable.select("hash", "quality", "size").distinct().agg(F.count("*"), F.sum("size")).first()
    # Texts are thinned by hash before the exact cut, so only about the wanted number is compared and sorted.
    share = F.pmod("draw", F.lit(1_000_000)) < int(min(1e6, 2e6 * sample / max(total, 1), 1e6 * sample_bytes / max(total_bytes or 0, 1)))
    thinned = usable.where(share).select("hash", F.col("text").cast("binary"), "quality").distinct()
    # They arrive one partition after the other, and only those of the sample stay in memory.
    chosen = nsmallest(sample, ((number, bytes(text), label) for number, text, label in thinned.toLocalIterator()))
    texts, labels = [text for _, text, _ in chosen], np.array([label for _, _, label in chosen], dtype=float)
    if len(set(labels)) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    # A text with both labels is there twice, in neighbouring rows, which stay on the same side.
    fold = np.cumsum([text != before for text, before in zip(texts, [None, *texts], strict=False)]) % 3 == 1
    if len(set(labels[fold])) < 2 or len(set(labels[~fold])) < 2:
        fold = np.ones(len(texts), bool)
        learn = fold
    else:
        learn = ~fold
    good, bad = (_dictionary([t for t, q, use in zip(texts, labels, learn, strict=True) if use and q == k]) for k in (1, 0))
    held = [t for t, use in zip(texts, fold, strict=True) if use]
    return QualityModel(good, bad, _calibrate(_measure(held, good, bad), labels[fold]))


def quality_score(model: QualityModel, text: Column, spark: SparkSession) -> Column:
    """Probability that a text is good, from its whole length. NULL and empty texts get the score of no evidence."""
    sent = spark.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        good, bad, weights = sent.value
        for batch in batches:
            values = _measure(ArrowTexts(batch), good, bad) @ np.array(weights)
            yield pa.array(1 / (1 + np.exp(-np.clip(values, -30, 30))))

    return F.arrow_udf(score, "double")(text)


def score_documents(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` holds ``doc_id`` and ``quality``. A fifth of the ids, by their crc32, is held out: its labels are never
    learned from, so they can measure the classifier. Only the text is an input of the score. Rows with a NULL id are
    scored and not learned from. Other columns are not read.
    """
    read = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    known = labels.select("doc_id", "quality").where(~held_out)
    model = train_quality_model(read, known)
    scored = read.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text"), docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that score below ``threshold``; all columns stay. Learned from the labelled rows."""
    model = train_quality_model(docs, labels, id_col=id_col, text_col=text_col)
    return docs.where(quality_score(model, docs[text_col], docs.sparkSession) >= threshold)


def score_document_table(spark: SparkSession, source: str) -> DataFrame:
    """Quality of every document, learned from the labels table."""
    return score_documents(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/labels.parquet"))
