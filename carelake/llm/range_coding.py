"""Static range asymmetric numeral system for token ids.

A *segment* holds the ids of some documents. Its frequency table, counted over these very ids, is shared by the
segment's blocks. A block is coded on its own: its ids are dealt to ``LANES`` interleaved coders that numpy advances
together. The block's directory entry is a checkpoint (first id, number of ids, offset of its words, checksum), and
its words begin with the coders' states, so blocks can be decoded in any order, in parallel, or one alone.

Layout, little-endian: magic, ids, blocks and symbols (4 x uint32); the symbols and their shares of 2^20 (uint32
each); per block ids, words, crc32 of the words and crc32 of the ids (4 x uint32); then the blocks' words (uint32).
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31534E54
LANES = 1024
BLOCK_IDS = 1 << 18
#: Shares are parts of 2^SCALE, so a vocabulary may have up to a million symbols.
SCALE = 20
#: States stay at or above this bound between steps; they give off or take 32 bits at a time.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Whole shares of 2^SCALE in proportion to the counts, at least 1 each."""
    total = 1 << SCALE
    if len(counts) > total:
        raise ValueError(f"{len(counts)} different ids; at most {total} fit a segment")
    shares = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
    order = np.argsort(-shares, kind="stable")
    over = int(shares.sum()) - total
    if over < 0:
        shares[order[0]] -= over
    for i in order:  # the largest shares pay for those raised to 1
        if over <= 0:
            break
        paid = min(over, int(shares[i]) // 2)
        shares[i] -= paid
        over -= paid
    return shares


def _encode_block(symbols: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> np.ndarray:
    states = np.full(LANES, LOW, np.uint64)
    scale, bound = np.uint64(SCALE), np.uint64(63 - SCALE)
    words = []
    for at in range((len(symbols) - 1) // LANES * LANES, -1, -LANES):
        step = symbols[at : at + LANES]
        share, x = shares[step], states[: len(step)]
        full = x >= share << bound
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        quotient = x // share
        states[: len(step)] = (quotient << scale) + (x - quotient * share) + starts[step]
    return np.concatenate([states.view(np.uint32), *reversed(words)])


def _decode_block(words: np.ndarray, n: int, shares: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> np.ndarray:
    states = words[: 2 * LANES].view(np.uint64).copy()
    scale, mask = np.uint64(SCALE), np.uint64((1 << SCALE) - 1)
    out, at = np.empty(n, np.int64), 2 * LANES
    for first in range(0, n, LANES):
        x = states[: min(LANES, n - first)]
        slot = x & mask
        step = slots[slot]
        x = shares[step] * (x >> scale) + slot - starts[step]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[at : at + len(low)]
        at += len(low)
        states[: len(x)] = x
        out[first : first + len(x)] = step
    return out


def encode_segment(ids: np.ndarray) -> bytes:
    """Coded form of an array of unsigned 32-bit ids."""
    ids = np.ascontiguousarray(ids, np.uint32)
    counts = np.bincount(ids) if len(ids) and ids.max() < 1 << 24 else None
    if counts is None:
        symbols, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    else:
        symbols = np.flatnonzero(counts)
        numbers = np.zeros(len(counts), np.int64)
        numbers[symbols] = np.arange(len(symbols))
        places, counts = numbers[ids], counts[symbols]
    blocks = []
    shares = _shares(counts) if len(ids) else np.zeros(0, np.int64)
    starts = (np.cumsum(shares) - shares).astype(np.uint64)
    for at in range(0, len(ids), BLOCK_IDS):
        words = _encode_block(places[at : at + BLOCK_IDS], shares.astype(np.uint64), starts)
        own = ids[at : at + BLOCK_IDS]
        blocks.append((len(own), len(words), zlib.crc32(words), zlib.crc32(own), words))
    head = np.array([MAGIC, len(ids), len(blocks), len(symbols)], np.uint32)
    directory = np.array([b[:4] for b in blocks], np.uint32)
    parts = [head, symbols.astype(np.uint32), shares.astype(np.uint32), directory, *(b[4] for b in blocks)]
    return b"".join(part.tobytes() for part in parts)


class Segment:
    """A coded segment; ``decode`` reads all its blocks, or only those asked for."""

    def __init__(self, coded: bytes):
        words = np.frombuffer(coded, np.uint32)
        magic, self.n_ids, blocks, symbols = map(int, words[:4])
        if magic != MAGIC:
            raise ValueError("not a segment of coded token ids")
        self.symbols = words[4 : 4 + symbols]
        shares = words[4 + symbols : 4 + 2 * symbols].astype(np.int64)
        self.shares, self.starts = shares.astype(np.uint64), (np.cumsum(shares) - shares).astype(np.uint64)
        self.slots = np.repeat(np.arange(symbols), shares)
        at = 4 + 2 * symbols + 4 * blocks
        self.directory = words[at - 4 * blocks : at].reshape(blocks, 4).astype(np.int64)
        ends = at + np.cumsum(self.directory[:, 1])
        self.words = [words[end - n : end] for end, n in zip(ends, self.directory[:, 1], strict=True)]

    def decode(self, blocks: range | None = None) -> np.ndarray:
        """Ids of the blocks, in order. A damaged block raises ValueError."""
        found = []
        for k in range(len(self.words)) if blocks is None else blocks:
            n, _, words_crc, ids_crc = map(int, self.directory[k])
            if zlib.crc32(self.words[k]) != words_crc:
                raise ValueError(f"block {k} is damaged")
            ids = self.symbols[_decode_block(self.words[k], n, self.shares, self.starts, self.slots)]
            if zlib.crc32(ids) != ids_crc:
                raise ValueError(f"block {k} does not decode to its ids")
            found.append(ids)
        return np.concatenate(found) if found else np.zeros(0, np.uint32)
