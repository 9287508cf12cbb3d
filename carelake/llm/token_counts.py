"""Token counts of texts under a byte-level BPE vocabulary, without producing the tokens.

A piece of text starts as one symbol per byte. Merging always joins the adjacent pair of the lowest rank, found
with a heap over a linked list of symbols, so a piece of n bytes takes O(n log n) steps however long it is. Each
merge removes one symbol: the count is the number of bytes less the number of merges, and no ids are looked up.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from carelake.llm.tokenizer_files import parse_vocabulary, read_tokenizer, to_letters, tokenizer_path

#: How byte-level BPE cuts text into pieces that are merged on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space other than the blank and the line feed.
RARE_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
#: Words remembered by a Python worker; beyond it the memory starts afresh.
REMEMBERED = 600_000
#: Longer words are counted each time instead of being remembered.
LONGEST_REMEMBERED = 100


#: The tokenizers library's own way to cut text into pieces.
LIBRARY_PIECES = pre_tokenizers.ByteLevel(add_prefix_space=False)


class LateLetterError(ValueError):
    """A word holds a letter or digit that is newer than the tokenizers library's version of Unicode."""


@lru_cache(maxsize=1)
def late_letters() -> regex.Pattern:
    """Finds the letters and digits that the tokenizers library does not take for such. Unicode has none from U+40000 on."""
    letters = "".join(regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x40000)]))))
    late = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]"), "removed").pre_tokenize_str(letters)
    return regex.compile("[" + "".join(f"{run[0]}-{run[-1]}" for run, _ in late) + "]" if late else r"(?!)")


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges."""
    n = len(symbols)
    if n < 2:
        return n
    symbols = symbols.copy()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [
        (rank, i, symbols[i], symbols[i + 1])
        for i in range(n - 1)
        if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None
    ]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        # A pair is stale once either side has been merged into something else.
        if j >= n or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (rank, i, symbols[i], symbols[k]))
        if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (rank, h, symbols[h], symbols[i]))
    return n - merges


class WordCounts(dict):
    """Tokens of each word seen so far, with ``lead`` put before it."""

    def __init__(self, ranks: dict[tuple[str, str], int], lead: str):
        super().__init__()
        self.ranks, self.lead = ranks, lead

    def __missing__(self, word: str) -> int:
        if not word.isascii() and late_letters().search(word):
            raise LateLetterError(word)
        count = sum(merged_length(to_letters(piece), self.ranks) for piece in PIECES.findall(self.lead + word))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count


class TokenCounter:
    """Counts the tokens of whole texts; a special string of the vocabulary counts as one token."""

    def __init__(self, vocabulary: str):
        parsed = parse_vocabulary(vocabulary)
        ranks = {pair: rank for rank, pair in enumerate(parsed.merges)}
        self.special = regex.compile("|".join(map(regex.escape, sorted(parsed.special, key=len, reverse=True))) or r"(?!)")
        self.special_strings = list(parsed.special)
        self.spaced, self.plain = WordCounts(ranks, " "), WordCounts(ranks, "")

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special_strings):
            return len(self.special.findall(text)) + sum(map(self._count, self.special.split(text)))
        return self._count(text)

    def _count(self, text: str) -> int:
        try:
            return self._count_words(text)
        except LateLetterError:
            return sum(merged_length(list(piece), self.plain.ranks) for piece, _ in LIBRARY_PIECES.pre_tokenize_str(text))

    def _count_words(self, text: str) -> int:
        lone_spaces = not (
            "  " in text or "\n\n" in text or " \n" in text or "\n " in text or any(s in text for s in RARE_SPACES)
        )
        if lone_spaces:
            # A lone blank always belongs to the word after it, so words can be counted one by one.
            first, *rest = text.split(" ")
            return (self.plain[first] if first else 0) + sum(map(self.spaced.__getitem__, rest))
        return sum(map(self.plain.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    """One counter per Python worker, so that later tasks find its words."""
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary. A NULL text counts as an empty one, with 0 tokens.
    Rows with NULL or repeated ids are counted like any other; other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(vocabulary.value)
        for batch in texts:
            yield batch.map(tokens.count).astype("int64")

    text = F.coalesce(docs[text_col], F.lit(""))
    counted = docs.select(
        docs[id_col].alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.pandas_udf(count, "long")(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Token counts of the whole documents table, against a context of 1024 tokens."""
    return count_tokens(spark.read.parquet(f"{source}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
