"""Scalar helpers: safe casts, run clocks, day arithmetic and ages."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def safe_cast(c: Column, data_type: str, strict: bool = False) -> Column:
    """Cast; a value that does not convert becomes NULL unless ``strict``."""
    return c.cast(data_type) if strict else c.try_cast(data_type)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def age_years_rounded(end: Column, start: Column) -> Column:
    """Days between two dates over 365.25, rounded half away from zero: ``decimal(13,0)``."""
    return F.round(F.datediff(end, start) / F.lit(Decimal("365.25")), 0)


def age_years_exact(end: Column, start: Column) -> Column:
    """Days between two dates over 365.25 as a double, unrounded."""
    return F.datediff(end, start).cast("double") / F.lit(365.25)


@dataclass(frozen=True)
class Clock:
    """One instant for a whole run, so every table and rule sees the same "now"."""

    now: dt.datetime

    @staticmethod
    def at(as_of: dt.datetime | None = None) -> "Clock":
        if as_of is None:
            as_of = dt.datetime.now(dt.timezone.utc)
        elif as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        return Clock(as_of.astimezone(dt.timezone.utc))

    @property
    def today(self) -> dt.date:
        return self.now.date()

    @property
    def midnight(self) -> dt.datetime:
        return dt.datetime.combine(self.today, dt.time(0), tzinfo=dt.timezone.utc)

    def now_col(self) -> Column:
        return F.lit(self.now)

    def today_col(self) -> Column:
        return F.lit(self.today)

    def midnight_col(self) -> Column:
        return F.lit(self.midnight)
