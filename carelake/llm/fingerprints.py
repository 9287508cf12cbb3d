"""Fingerprints of documents as multisets of paragraphs: a homomorphic hash.

Every paragraph is hashed to a vector of ``LANES`` values, each +1 or -1, and a document's fingerprint is the sum of
its paragraphs' vectors modulo 2^32. No text that Spark can hold has enough paragraphs to exceed that. The order of
paragraphs does not matter, and adding or subtracting a paragraph's vector inserts or deletes it without reading the
rest of the document. The cosine of two fingerprints estimates how much the documents share, with an error of about
1 / sqrt(LANES).
"""

from __future__ import annotations

import base64
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 256
#: Characters that decide together whether a paragraph is cut after them, and the odd factors that hash them.
WINDOW = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393, 2869860233, 3624381081, 2146121005], np.uint32)
#: Of so many places one is a cut, on average.
SPACING = 64


def paragraphs(text: str | None) -> list[str]:
    """Lines with their line ends, cut further where the characters just before decide so. Joined they are the text.

    An edit inside a very long line therefore changes only the part around it, wherever the rest moves to.
    """
    if not text:
        return []
    ends = np.cumsum([len(line) for line in text.splitlines(keepends=True)])
    letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
    places = max(0, len(letters) - len(WINDOW) + 1)
    sums = np.zeros(places, np.uint32)
    for k, factor in enumerate(WINDOW):
        sums += letters[k : k + places] * factor
    sums ^= sums >> np.uint32(15)
    firsts = np.flatnonzero((sums * WINDOW[0]) >> np.uint32(8) < (1 << 24) // SPACING)
    # No cut depends on the line before.
    cuts = firsts[np.searchsorted(ends, firsts, "right") == np.searchsorted(ends, firsts + len(WINDOW) - 1, "right")] + len(WINDOW)
    borders = np.union1d(ends, cuts).tolist()
    return [text[start:end] for start, end in zip([0, *borders], borders, strict=False)]


def vector(parts: list[str]) -> np.ndarray:
    """Sum of the hashed vectors of some paragraphs, modulo 2^32."""
    if not parts:
        return np.zeros(LANES, np.uint32)
    digests = b"".join([blake2b(part.encode("utf-8"), digest_size=LANES // 8).digest() for part in parts])
    ones = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(len(parts), -1), axis=1).sum(0, dtype=np.int64)
    return (2 * ones - len(parts)).astype(np.uint32)


def to_text(values: np.ndarray) -> str:
    return base64.b64encode(values.astype("<u4").tobytes()).decode("ascii")


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def insert(fingerprint: str, text: str) -> str:
    """Fingerprint after the paragraphs of ``text`` have been added."""
    return to_text(from_text(fingerprint) + vector(paragraphs(text)))


def delete(fingerprint: str, text: str) -> str:
    """Fingerprint after the paragraphs of ``text`` have been taken out."""
    return to_text(from_text(fingerprint) - vector(paragraphs(text)))


def fingerprint_text(text: str | None) -> str:
    return to_text(vector(paragraphs(text)))


def likeness_of(a: str | None, b: str | None) -> float:
    """Share of paragraphs in common, from 0 to 1; 1 for equal fingerprints, also those of two empty documents."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    x, y = (from_text(f).view(np.int32).astype(float) for f in (a, b))
    size = float(np.sqrt((x @ x) * (y @ y)))
    return min(1.0, max(0.0, float(x @ y) / size)) if size else 0.0


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column. NULL counts as an empty text, whose fingerprint is all zeros."""

    # Spark evaluates several such columns in one Python worker; one text at a time becomes a Python string.
    def compute(batch: pa.Array) -> pa.Array:
        return pa.array([fingerprint_text(value.as_py()) for value in batch], pa.string())

    return F.arrow_udf(compute, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common paragraphs of two fingerprint columns; 0 if either is NULL."""

    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x, y) for x, y in zip(left, right, strict=True)], dtype=float)

    compare.__annotations__ = {"left": pd.Series, "right": pd.Series, "return": pd.Series}
    return F.pandas_udf(compare, "double")(a, b)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``fingerprint``. Equal texts have equal fingerprints.

    NULL texts count as empty; NULL and repeated ids are kept; other columns are not read.
    """
    return docs.select(docs[id_col].alias("doc_id"), fingerprint(docs[text_col]).alias("fingerprint"))
