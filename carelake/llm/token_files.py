"""Corpora as compressed files of token ids: written in the order of document ids, read back in parallel.

Documents are dealt into ranges of ids, and each task encodes its range. It closes a segment of coded ids
(``range_coding``) after about ``SEGMENT_IDS`` ids, so that memory does not grow with the range. The files are
Parquet, one row per segment: ``part`` and ``segment`` (their order is that of the documents), ``doc_ids``,
``lengths`` and ``coded``. Any store that Spark writes to can hold them.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import small_batches
from carelake.llm.tokenizer_files import read_tokenizer, to_letters, tokenizer_path
from carelake.session import shared_dir

SEGMENT_IDS = 1 << 21
SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, coded binary"
#: Control characters that Python's ``split`` takes for white space and the vocabulary does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Words remembered by a Python worker; beyond it the memory starts afresh.
REMEMBERED = 700_000
#: Their characters, beyond which it also starts afresh: text without blanks has few words, but long ones.
REMEMBERED_CHARS = 10_000_000


class WordEncoder(dict):
    """Encodes texts with the tokenizers library, each different word once.

    The vocabulary drops white space and never joins words across it, so the ids of a text are those of its words.
    The dictionary numbers the words; ``starts`` and ``ids`` hold the ids of word k from starts[k] to starts[k + 1].
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.stems: dict[str, bytes] = {}
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.chars = 0
        if len(self.stems) > 2 * REMEMBERED:
            self.stems.clear()
        self.ids, self.starts = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        self.chars += len(word)
        return number

    def _ids_of(self, piece: str) -> bytes:
        """Ids of a piece without white space. Plain lower-case letters go straight to the vocabulary's model."""
        if piece.isalpha() and piece == piece.lower() and is_normalized("NFC", piece):
            ids = [token.id for token in self.library.model.tokenize("".join(to_letters(piece)))]
        else:
            ids = self.library.encode(piece, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _learn(self) -> None:
        """Encode the new words. Letters with ASCII punctuation after them are two pieces, each encoded once."""
        stems, ids, starts = self.stems, self.ids, self.starts
        for word in self.new:
            stem = word.rstrip(string.punctuation)
            if stem.isalpha() and "Σ" not in stem and (lower := stem.lower()).isalpha():
                parts = (lower, word[len(stem) :]) if len(stem) < len(word) else (lower,)
            else:
                parts = (word,)
            for part in parts:
                found = stems.get(part)
                if found is None:
                    found = self._ids_of(part)
                    if len(part) < 100:
                        stems[part] = found
                ids.frombytes(found)
            starts.append(len(ids))
        self.new = []

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, ``end_id`` after each text, and the number of ids of each text."""
        if len(self) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.reset()
        numbers, words = array("q"), []
        closing = len(numbers)
        for text in texts:
            text = text or ""
            # A text with an odd control character is encoded in one piece.
            found = [text] if any(s in text for s in SEPARATORS) else text.split()
            numbers.extend(map(self.__getitem__, found))
            numbers.append(-1)
            words.append(len(found) + 1)
        self._learn()
        starts, known = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        chosen = np.frombuffer(numbers, np.int64) if len(numbers) > closing else np.zeros(0, np.int64)
        sizes = np.where(chosen < 0, 1, starts[chosen + 1] - starts[chosen])
        ends = np.cumsum(sizes)
        places = np.repeat(starts[chosen] - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)
        marks = (ends - 1)[chosen < 0]
        places[marks] = 0
        ids = known[places] if len(known) else np.zeros(len(places), np.uint32)
        ids[marks] = end_id
        lengths = np.diff(marks, prepend=-1)
        del starts, known
        return ids, lengths


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find its words."""
    return WordEncoder(vocabulary)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of every text to ``path``, a new folder, in ascending order of document ids.

    ``tokenizer`` is the path of a word-level BPE vocabulary for the tokenizers library. A NULL text is written like
    an empty one, as ``end_id`` alone. NULL ids come first; rows with equal ids are all written, in a fixed order.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from carelake.llm.range_coding import encode_segment

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = encoder(vocabulary.value)
        part, segment = TaskContext.get().partitionId(), 0
        ids, lengths, doc_ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            row = {
                "part": [part],
                "segment": [segment],
                "n_ids": [held],
                "doc_ids": [doc_ids],
                "lengths": [np.concatenate(lengths)],
                "coded": [encode_segment(np.concatenate(ids))],
            }
            return pa.RecordBatch.from_pydict(row, schema=schema)

        schema = pa.schema(
            [
                ("part", pa.int32()),
                ("segment", pa.int32()),
                ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())),
                ("coded", pa.binary()),
            ]
        )
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found, sizes = words.encode(some.column("text").to_pylist(), end_id)
                ids.append(found)
                lengths.append(sizes)
                doc_ids += some.column("doc_id").to_pylist()
                held += len(found)
                if held >= SEGMENT_IDS:
                    yield close()
                    segment, ids, lengths, doc_ids, held = segment + 1, [], [], [], 0
        if doc_ids:
            yield close()

    tie = F.xxhash64(docs[text_col])
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), tie.alias("tie"), docs[text_col].alias("text"))
    dealt = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    with small_batches(docs.sparkSession):
        dealt.select("doc_id", "text").mapInArrow(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the unsigned crc32 of the ids as little-endian unsigned 32-bit integers. Empty files give no rows.
    """
    segments = spark.read.parquet(path)
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, so the last window stays small however many documents there are.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        segments.select("part", "segment", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0)).alias("in_part"))
        .join(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")), "part")
        .select("part", "segment", (F.col("before") + F.col("in_part")).alias("first"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from carelake.llm.range_coding import Segment

        for batch in batches:
            for k in range(batch.num_rows):
                ids = Segment(batch.column("coded")[k].as_py()).decode()
                lengths = batch.column("lengths")[k].values.to_numpy()
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n : end]) for end, n in zip(ends, lengths, strict=True)]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column("part")[k], n),
                        pa.repeat(batch.column("segment")[k], n),
                        batch.column("doc_ids")[k].values,
                        pa.array(ends - lengths, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"],
                )

    fields = "part int, segment int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    read = segments.select("part", "segment", "doc_ids", "lengths", "coded").mapInArrow(decode, fields)
    start = (F.col("first") + F.col("offset")).alias("start")
    return read.join(starts, ["part", "segment"]).select("doc_id", start, "n_tokens", "ids_crc32")


def encode_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Write the documents table as token files in the shared folder and list what the files hold."""
    path = f"{shared_dir(spark)}/token_files/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{source}/documents.parquet"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path)
