"""Hashes of words and of runs of words (shingles), for many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text hashed at a time; a longer word is hashed whole.
SLICE = 1 << 18
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
#: Odd multipliers and offsets of the hash functions, in a fixed order.
MULTIPLIERS = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
LARGEST = np.uint64(2**64 - 1)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of UTF-8 bytes; ``in_word`` tells for each of 256 bytes if words hold it."""
    inside, hashes, firsts, at = in_word[data], [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and inside[end]:  # no word is cut
            gap = np.flatnonzero(~inside[end : end + SLICE])
            end = end + int(gap[0]) if len(gap) else min(end + SLICE, len(data))
        own = np.concatenate([[False], inside[at:end], [False]])
        edges = np.flatnonzero(own[1:] != own[:-1])
        starts, stops = edges[::2], edges[1::2]
        powers, inverse = _powers_of_base(end - at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data[at:end]] * powers)])
        if len(starts):
            hashes.append(mix((sums[stops] - sums[starts]) * inverse[starts]))
            firsts.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(firsts)


def _groups(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about SLICE bytes together; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > SLICE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def shingle_hashes(texts: Iterable[bytes], in_word: np.ndarray, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingles of texts, some texts at a time: number of the first text, hashes in order, and where each text ends.

    A hash belongs to every word; where fewer than ``words`` words follow in the same text it is LARGEST. A text of
    fewer than ``words`` words has one shingle, its whole sequence.
    """
    first = 0
    for group in _groups(texts):
        hashes, places = word_hashes(np.frombuffer(b"\n".join(group), np.uint8), in_word)
        ends = np.searchsorted(places, np.cumsum([len(text) + 1 for text in group]))
        total = np.zeros(len(hashes), np.uint64)
        for k in range(words):
            if len(hashes) > k:
                total[: len(hashes) - k] += hashes[k:] * MULTIPLIERS[k]
        total = mix(total)
        starts = np.concatenate([[0], ends[:-1]])
        for k in range(1, words):  # the last words of each text begin no full shingle
            total[np.maximum(ends - k, starts)[ends > starts]] = LARGEST
        for start, end in zip(starts, ends, strict=True):
            if 0 < end - start < words:
                total[start:end] = LARGEST
                total[start] = mix(np.add.reduce(hashes[start:end] * MULTIPLIERS[10 : 10 + end - start], keepdims=True))[0]
        yield first, total, ends
        first += len(group)


class Bits:
    """A set of 64-bit keys as a bitmap of fixed size: members are always found, others rarely.

    Tasks put it together from pieces, so the driver collects no more than the bitmap, however many keys there are. With
    very many keys it lets more rows through to the exact join that follows it.
    """

    SIZE = 23

    def __init__(self, keys: DataFrame, column: str):
        mask = (1 << self.SIZE) - 1
        places = F.explode(F.array(F.col(column).bitwiseAND(mask), F.shiftright(column, self.SIZE).bitwiseAND(mask)))
        # Spark numbers bits from 1 on, and the pieces that hold them too.
        bit = F.col("place") + 1
        places = keys.select(places.alias("place")).distinct().groupBy(F.bitmap_bucket_number(bit).alias("piece"))
        self.bits = np.zeros((1 << self.SIZE) // 8, np.uint8)
        for piece, bits in places.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).collect():
            self.bits[(piece - 1) * len(bits) : piece * len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        mask, seven, three = np.uint64((1 << self.SIZE) - 1), np.uint64(7), np.uint64(3)
        found = np.ones(len(keys), bool)
        for place in (keys & mask, (keys >> np.uint64(self.SIZE)) & mask):
            found &= (self.bits[place >> three] >> (place & seven).astype(np.uint8)) & 1 == 1
        return found


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return values.view(np.int64)


def text_or_empty(column: Column) -> Column:
    return F.coalesce(column, F.lit(""))
