"""Column masks that depend on the reader's group.

A mask is a projection: stored rows and the schema never change, only what a
reader sees. Readers outside the allowed group see ``REDACTED`` names and NULL
dates. Masks are not access control - whoever can read the files can bypass
them - so publish masked views or copies and keep raw tables restricted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REDACTED = "REDACTED"
ADMIN_GROUP = "admin"


def reader_in_group(group_members: DataFrame, reader: str | None = None, group: str = ADMIN_GROUP) -> Column:
    """A boolean scalar-subquery column: is ``reader`` a member of ``group``?

    Names compare exactly. ``reader=None`` means the session's current user.
    Spark runs the subquery once per query, so the member table is never joined
    to the data.
    """
    who = F.current_user() if reader is None else F.lit(reader)
    return group_members.where((F.col("user_name") == who) & (F.col("group_name") == F.lit(group))).exists()


def mask_text(c: Column, allowed: Column) -> Column:
    return F.when(allowed, c).otherwise(F.lit(REDACTED))


def mask_date(c: Column, allowed: Column) -> Column:
    return F.when(allowed, c).otherwise(F.lit(None).cast("date"))


# The personal fields of patient rows and the mask each one gets.
PATIENT_MASKS: dict[str, Callable[[Column, Column], Column]] = {
    "first_name": mask_text,
    "last_name": mask_text,
    "birth_date": mask_date,
}


def apply_column_masks(df: DataFrame, masks: dict[str, Callable[[Column, Column], Column]], allowed: Column) -> DataFrame:
    """Mask the named columns, keeping column order and names."""
    lowered = {k.lower(): v for k, v in masks.items()}
    out = []
    for name in df.columns:
        fn = lowered.get(name.lower())
        out.append(fn(df[name], allowed).alias(name) if fn else df[name])
    return df.select(*out)


# SQL bodies of the masks, for catalog views that check the current user.
MASK_NAME_SQL = "CASE WHEN {allowed} THEN {col} ELSE 'REDACTED' END"
MASK_DATE_SQL = "CASE WHEN {allowed} THEN {col} ELSE CAST(NULL AS DATE) END"
