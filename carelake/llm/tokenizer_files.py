"""Vocabulary files of byte-level BPE tokenizers: where they lie and what they hold."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from typing import NamedTuple


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Text of a vocabulary file, read once on the driver and sent to the tasks (its size is that of the vocabulary)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Vocabulary(NamedTuple):
    """Token ids, merges in rank order, the suffix of word ends and the special strings with their ids."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    special: dict[str, int]


@lru_cache(maxsize=4)
def parse_vocabulary(text: str) -> Vocabulary:
    spec = json.loads(text)
    model = spec["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    return Vocabulary(model["vocab"], merges, model.get("end_of_word_suffix") or "", special)


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def to_letters(piece: str) -> list[str]:
    letters = byte_letters()
    return [letters[b] for b in piece.encode("utf-8")]
