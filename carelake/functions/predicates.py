"""Predicates used by quality rules and cleaning filters.

A rule holds when its predicate is true; NULL counts as a violation, which is
why the nullable rules spell out their ``IS NULL OR`` guard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(c: Column) -> Column:
    return c.isNotNull()


def non_negative(c: Column) -> Column:
    """NULL or at least zero."""
    return c.isNull() | (c >= 0)


def not_after(c: Column, bound: Column, allow_null: bool = False) -> Column:
    """``c <= bound``; with ``allow_null`` a NULL value also holds."""
    check = c <= bound
    return (c.isNull() | check) if allow_null else check


def ordered_pair(start: Column, stop: Column) -> Column:
    """An open interval (NULL stop) or one that does not end before it starts."""
    return stop.isNull() | (start <= stop)


def in_set(c: Column, values: Iterable) -> Column:
    """Exact, case-sensitive membership; NULL is not a member."""
    return c.isin(list(values))


def violated(predicate: Column) -> Column:
    """True when a predicate is false or NULL."""
    return ~F.coalesce(predicate, F.lit(False))


def all_not_null(cols: Iterable[Column]) -> Column:
    out = None
    for c in cols:
        out = c.isNotNull() if out is None else (out & c.isNotNull())
    return F.lit(True) if out is None else out
