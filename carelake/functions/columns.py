"""Column names: case-insensitive lookup and snake_case conversion."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def resolve(df: DataFrame, name: str) -> str | None:
    """The stored spelling of ``name`` in ``df``, matched case-insensitively, or None."""
    if name in df.columns:
        return name
    lowered = name.lower()
    for stored in df.columns:
        if stored.lower() == lowered:
            return stored
    return None


def col_ci(df: DataFrame, name: str) -> Column:
    """A column of ``df`` by case-insensitive name; raises when it is absent."""
    stored = resolve(df, name)
    if stored is None:
        raise KeyError(f"column {name!r} not found among {df.columns}")
    return df[stored]


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def has_column(df: DataFrame, name: str) -> bool:
    return resolve(df, name) is not None


def snake_case(name: str) -> str:
    """Convert one column name to snake_case.

    Runs of white space or hyphens become ``_``; a capitalised word gets a ``_``
    before it, and so does a capital that follows a lower-case letter or digit.
    Runs of capitals stay together and no ``_`` is doubled: ``HTTPCode`` gives
    ``http_code``, ``birthDate`` gives ``birth_date``, ``First Name`` gives
    ``first_name`` and ``PATIENTID`` stays ``patientid``.
    """
    text = "_".join(re.split(r"[\s\-]+", name))
    starts = [0, *(at for at in range(1, len(text)) if _begins_word(text, at)), len(text)]
    return "_".join(text[start:end] for start, end in zip(starts, starts[1:], strict=False)).lower()


def _begins_word(text: str, at: int) -> bool:
    """Whether a capital begins a word inside ``text``: after a small letter or digit, or before a small letter."""
    if text[at] not in ascii_uppercase or text[at - 1] == "_":
        return False
    return text[at - 1] in ascii_lowercase + digits or text[at + 1 : at + 2] in [*ascii_lowercase]


def snake_case_mapping(columns: list[str]) -> dict[str, str | None]:
    """Map each name to its snake_case form; names that collide map to None."""
    targets = {c: snake_case(c) for c in columns}
    seen: dict[str, int] = {}
    for t in targets.values():
        seen[t] = seen.get(t, 0) + 1
    if any(n > 1 for n in seen.values()):
        return {c: None for c in columns}
    return targets


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to snake_case; two names mapping to one is an error."""
    mapping = snake_case_mapping(df.columns)
    if any(v is None for v in mapping.values()):
        clashes = sorted({snake_case(c) for c in df.columns if [snake_case(x) for x in df.columns].count(snake_case(c)) > 1})
        raise ValueError(f"snake_case names collide: {clashes}")
    return df.toDF(*[mapping[c] for c in df.columns])


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)
